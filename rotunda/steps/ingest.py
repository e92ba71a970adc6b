"""Ingestion steps: parse landed responses into flat rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.functions.display import repair_image_url
from rotunda.keys import CHAMBER_KEY, SCOPE_KEY
from rotunda.operators.joins import skew_join
from rotunda.operators.screening import filter_accepted, take_through_first_reject
from rotunda.plans import staging
from rotunda.settings import IMAGE_HOST
from rotunda.sources import batches, committees, masterlists, rosters, searches
from rotunda.sources.responses import (
    get_current_and_failed,
    get_latest_responses,
    union_responses,
    is_success_status,
)
from rotunda.sources.tables import LANDED_TABLES, read_landed, read_table


def all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the responses from all five sources, keeping duplicates and dropping the bodies."""
    return union_responses(read_landed(spark, data_dir)).drop("body")


def ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses whose HTTP status counts as a success for their source."""
    ok_by_source = {
        source: read_table(spark, data_dir, source).filter(is_success_status(source))
        for source in LANDED_TABLES
    }
    return union_responses(ok_by_source).select(
        "source", "response_id", *SCOPE_KEY, "http_status"
    )


def masterlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry of the current master lists, both bills and session metadata."""
    parsed = masterlists.parse_masterlists(
        read_table(spark, data_dir, masterlists.SOURCE)
    )
    entries = masterlists.explode_entries(get_current_and_failed(parsed)).na.drop(
        subset="entry"
    )
    field_names = ("bill_id", "number", "title", "session_id", "session_name")
    return entries.select(
        *SCOPE_KEY, *(F.col("fields")[name].alias(name) for name in field_names)
    )


def bill_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that have a ``bill_id``, with known fields cast to their types."""
    return _read_source_bills(spark, data_dir).select(
        *SCOPE_KEY, *masterlists.BILL_FIELDS
    )


def unknown_bill_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's unknown pass-through fields, which never include session metadata."""
    field = F.explode("other_fields").alias("field_name", "value")
    return _read_source_bills(spark, data_dir).select(*SCOPE_KEY, "bill_id", field)


def roster_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of the current rosters."""
    files = rosters.screen_rosters(read_table(spark, data_dir, rosters.SOURCE))
    members = filter_accepted(rosters.explode_members(get_current_and_failed(files)))
    return members.select(*SCOPE_KEY, *rosters.MEMBER_COLUMNS)


def portrait_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster record's original and repaired image URL."""
    repaired_image = repair_image_url(F.col("image"), IMAGE_HOST).alias(
        "repaired_image"
    )
    return roster_records(spark, data_dir).select(
        *SCOPE_KEY, "id", "image", repaired_image
    )


def repaired_legislators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the image URL repair to the archived rosters, which were loaded without it."""
    return rosters.repair_images(read_table(spark, data_dir, "legislators"))


def paged_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committees in each page's latest response, with their seat counts."""
    seat_count = F.coalesce(F.array_size("memberships"), F.lit(0))
    return (
        _read_committees(spark, data_dir)
        .withColumn("seats", seat_count)
        .drop("memberships")
    )


def paged_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committee seats in each page's latest response, with any reject reason."""
    return committees.explode_seats(_read_committees(spark, data_dir))


def pages_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that precede each chamber's first missing, empty or failed page."""
    pages = staging.parse_latest_pages(read_table(spark, data_dir, committees.SOURCE))
    pages_with_stop = skew_join(
        pages, committees.find_pagination_stops(pages), CHAMBER_KEY
    )
    valid_pages = pages_with_stop.filter(
        F.col("page").between(1, F.col("stop_page") - 1)
    )
    return valid_pages.select(
        *CHAMBER_KEY, "page", F.array_size("committees").alias("committees")
    )


def batched_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills in each batch's latest response, with their sponsorship counts."""
    sponsorship_count = F.coalesce(F.array_size("sponsorships"), F.lit(0))
    return filter_accepted(_read_batched_bills(spark, data_dir)).withColumn(
        "sponsorships", sponsorship_count
    )


def batched_sponsorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sponsorships in each batch's latest response, with any reject reason."""
    return batches.explode_sponsorships(_read_batched_bills(spark, data_dir))


def sponsorships_before_flaw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sponsorships that precede the first malformed one in each batch."""
    sponsorships = batched_sponsorships(spark, data_dir)
    return filter_accepted(
        take_through_first_reject(
            sponsorships, batches.BATCH_KEY, batches.SPONSORSHIP_ORDER
        )
    )


def sponsorship_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sponsorships per session that have each field's default value (null or not primary)."""
    optional_columns = ("ocd_person_id", "sponsor_name", "party", "role", "district")
    return (
        batched_sponsorships(spark, data_dir)
        .groupBy(*SCOPE_KEY)
        .agg(
            F.count("*").alias("sponsorships"),
            F.count_if(~F.col("is_primary")).alias("not_primary"),
            *(
                F.count_if(F.col(name).isNull()).alias(f"no_{name}")
                for name in optional_columns
            ),
        )
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits in each search's latest response, numbered in the provider's order."""
    hits = _read_searches(spark, data_dir).select(
        "*", F.posexplode("hits").alias("index", "hit")
    )
    return hits.select(
        *SCOPE_KEY,
        "search_text",
        (F.col("index") + 1).alias("hit_position"),
        F.col("hit.billNumber").alias("bill_number"),
        F.col("hit.aiSummary").alias("ai_summary"),
    )


def first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hit's summary for each search with at least one hit."""
    summary = searches.first_summary().alias("ai_summary")
    return _read_searches(spark, data_dir).select(*SCOPE_KEY, "search_text", summary)


def _newest(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return get_latest_responses(read_table(spark, data_dir, source), source)


def _read_source_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(
        masterlists.source_bills(read_table(spark, data_dir, masterlists.SOURCE))
    )


def _read_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = committees.parse_pages(_newest(spark, data_dir, committees.SOURCE))
    return committees.explode_committees(pages)


def _read_batched_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = batches.parse_batches(_newest(spark, data_dir, batches.SOURCE))
    return batches.explode_batch_bills(parsed).filter(
        F.col("bill_position").isNotNull()
    )


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(
        searches.screen_hits(_newest(spark, data_dir, searches.SOURCE))
    )
