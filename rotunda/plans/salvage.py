"""Best-effort recovery of landed data that the refresh drops by stopping at the first error.

These plans fall back to a request's latest *successful* response, and keep all bills and
committees instead of filtering by topic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_key
from rotunda.keys import CHAMBER_KEY, FETCH_ORDER, PERSON_KEY, SCOPE_KEY
from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import latest_per_key, top_n_per_key
from rotunda.operators.screening import (
    REJECT_REASON,
    filter_accepted,
    has_prior_reject,
    is_rejected,
    filter_rejected,
)
from rotunda.plans import staging
from rotunda.plans.reports import PROFILE_COLUMNS, SPONSOR_KEY, select_profiles
from rotunda.settings import TOP_SPONSORS_LIMIT
from rotunda.sources import batches, committees, masterlists, rosters, searches
from rotunda.sources.responses import get_latest_responses, union_responses

# Per-source validators that flag failed or empty responses.
VALIDATORS = {
    masterlists.SOURCE: masterlists.parse_masterlists,
    rosters.SOURCE: rosters.screen_rosters,
    committees.SOURCE: committees.parse_pages,
    batches.SOURCE: batches.parse_batches,
    searches.SOURCE: searches.screen_hits,
}


def sponsorships(responses_df: DataFrame) -> DataFrame:
    """Validate every sponsorship independently, so a malformed row never affects another."""
    parsed_df = batches.parse_batches(responses_df).filter(~is_rejected())
    latest_df = get_latest_responses(parsed_df, batches.SOURCE)
    return batches.explode_sponsorships(batches.explode_batch_bills(latest_df))


def find_undercounted_sponsors(
    responses_df: DataFrame, passed_df: DataFrame
) -> DataFrame:
    """Return the sponsors who would have more passed bills if the refresh skipped malformed rows."""
    sponsorships_df = staging.sponsors(responses_df, passed_df, skip_malformed=True)
    flagged_df = sponsorships_df.withColumn(
        "is_lost", has_prior_reject(batches.BATCH_KEY, batches.SPONSORSHIP_ORDER)
    )
    return (
        filter_accepted(flagged_df)
        .groupBy(*SPONSOR_KEY)
        .agg(
            F.count_if(~F.col("is_lost")).alias("counted_bills"),
            F.count_if("is_lost").alias("lost_bills"),
        )
        .filter(F.col("lost_bills") > 0)
    )


def rank_champions_by_person(
    responses_df: DataFrame,
    passed_df: DataFrame,
    roster_df: DataFrame,
    limit: int = TOP_SPONSORS_LIMIT,
) -> DataFrame:
    """Rank each session's top sponsors of passed bills by the provider's person ID instead of name.

    People who share a name are counted separately, and a misspelled name or party change does not
    split a count. Each bill counts once per person, and a malformed sponsorship does not affect
    other rows. The result has one row per person.
    """
    sponsorships_df = staging.sponsors(responses_df, passed_df, skip_malformed=True)
    counts_df = (
        sponsorships_df.filter(F.col("ocd_person_id").isNotNull())
        .groupBy(*PERSON_KEY)
        .agg(
            F.count_distinct(bill_key("bill_number")).alias("climate_bills_passed"),
            F.min("sponsor_name").alias("signed_as"),
        )
    )
    top_sponsors_df = top_n_per_key(
        counts_df, SCOPE_KEY, [F.desc("climate_bills_passed"), "ocd_person_id"], limit
    )
    profiles_df = select_profiles(
        roster_df, "name", ocd_person_id="id", party="current_party"
    )
    # Duplicate roster rows have no ordering, so keep the maximum, which prefers non-null values.
    deduplicated_df = latest_per_key(
        profiles_df, PERSON_KEY, ["name", "party", *PROFILE_COLUMNS]
    )
    sponsor_name = F.coalesce("name", "signed_as").alias("sponsor_name")
    return skew_join(top_sponsors_df, deduplicated_df, PERSON_KEY, "left").select(
        *SCOPE_KEY,
        "position",
        "ocd_person_id",
        sponsor_name,
        "party",
        "climate_bills_passed",
        *PROFILE_COLUMNS,
    )


def committee_seats(responses_df: DataFrame, allowlist_df: DataFrame) -> DataFrame:
    """Validate every committee seat, continuing past missing, failed and empty pages."""
    parsed_df = committees.parse_pages(responses_df).filter(~is_rejected())
    committees_df = committees.explode_committees(
        get_latest_responses(parsed_df, committees.SOURCE)
    )
    return committees.explode_seats(
        committees.with_listed_flag(committees_df, allowlist_df)
    ).select(
        *CHAMBER_KEY,
        *committees.SEAT_ORDER,
        "committee_name",
        "member_name",
        "seat_role",
        "is_listed",
        REJECT_REASON,
    )


def get_verified_summaries(responses_df: DataFrame) -> DataFrame:
    """Return, per search, the summary of the first hit whose bill key matches the search text."""
    parsed_df = searches.parse_searches(
        responses_df.filter(F.col("search_text").isNotNull())
    )
    hit_keys = F.transform("hits", lambda hit: bill_key(hit["billNumber"]))
    match_position = F.array_position(hit_keys, bill_key("search_text")).cast("int")
    matched_df = parsed_df.filter(~is_rejected()).withColumn("match", match_position)
    hit_count = F.array_size("hits")
    results_df = matched_df.select(
        *SCOPE_KEY,
        "search_text",
        *FETCH_ORDER,
        hit_count.alias("hits"),
        F.nullif("match", F.lit(0)).alias("match_position"),
        F.get("hits", F.col("match") - 1)["aiSummary"].alias("ai_summary"),
        ((hit_count > 0) & (F.col("match") != 1)).alias("first_hit_wrong"),
    )
    return get_latest_responses(results_df, searches.SOURCE).drop(*FETCH_ORDER)


def get_rejected_responses(landed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the failed or empty responses, deduplicated, with their ``reason`` and raw ``body``.

    A response is ``superseded`` if the same request has a later response, valid or not.
    """
    request_columns = ["source", *SCOPE_KEY, "request_key"]
    request_key = F.coalesce(
        F.concat("chamber", F.lit("/"), F.col("page").cast("string")),
        F.col("batch_id").cast("string"),
        "search_text",
    )
    fetch_order = F.struct(*FETCH_ORDER)
    responses_df = union_responses(landed_tables).withColumn("request_key", request_key)
    latest_df = responses_df.groupBy(*request_columns).agg(
        F.max(fetch_order).alias("newest")
    )

    rejected_by_source = {
        source: filter_rejected(validate(landed_tables[source])).select(
            *landed_tables[source].columns, REJECT_REASON
        )
        for source, validate in VALIDATORS.items()
    }
    rejected_df = union_responses(rejected_by_source).withColumn(
        "request_key", request_key
    )
    deduplicated_df = rejected_df.dropDuplicates(["source", "response_id"])
    return skew_join(
        deduplicated_df, latest_df, request_columns, match_nulls=True
    ).select(
        "source",
        "response_id",
        *SCOPE_KEY,
        "request_key",
        "http_status",
        F.col(REJECT_REASON).alias("reason"),
        (fetch_order < F.col("newest")).alias("superseded"),
        "body",
    )
