"""The staging layer: passed climate bills, their sponsors and summaries, and committee seats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import (
    PASSED_STATUS,
    bill_key,
    is_on_topic,
    matches_pattern,
)
from rotunda.keys import BILL_KEY, CHAMBER_KEY, SCOPE_KEY
from rotunda.operators.joins import skew_join, bloom_prefilter
from rotunda.operators.screening import (
    REJECT_REASON,
    is_rejected,
    take_through_first_reject,
)
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sinks.scratch import materialize
from rotunda.sources import batches, committees, searches
from rotunda.sources.responses import get_latest_responses


def passed_bills(
    bills: DataFrame,
    keywords: Sequence[str] = CLIMATE_KEYWORDS,
    pattern: str | None = None,
) -> DataFrame:
    """Filter to passed bills that contain a keyword, or that match ``pattern`` if one is given.

    Duplicate bills are preserved.
    """
    topic_filter = (
        is_on_topic(keywords) if pattern is None else matches_pattern(pattern)
    )
    return select_staging_bill_columns(
        bills.filter((F.col("status") == PASSED_STATUS) & topic_filter)
    )


def select_staging_bill_columns(bills: DataFrame) -> DataFrame:
    bill_number = F.col("number").alias("bill_number")
    return bills.select(
        *SCOPE_KEY, bill_number, "title", "status", "last_action", "last_action_date"
    )


def sponsors(
    responses: DataFrame, passed: DataFrame, skip_malformed: bool = False
) -> DataFrame:
    """Extract and validate the passed bills' sponsorships from each batch's latest response.

    Unless ``skip_malformed`` is set, a batch is truncated after the first malformed sponsorship
    of a passed bill.
    """
    sponsorships_df = batches.explode_sponsorships(
        match_passed_bills_in_batches(responses, passed)
    )
    if skip_malformed:
        return sponsorships_df
    return take_through_first_reject(
        sponsorships_df, batches.BATCH_KEY, batches.SPONSORSHIP_ORDER
    )


def match_passed_bills_in_batches(responses: DataFrame, passed: DataFrame) -> DataFrame:
    """Return the passed bills in each batch's latest response, plus the failed batches."""
    latest_df = batches.parse_batches(get_latest_responses(responses, batches.SOURCE))
    join_key = bill_key("bill_number").alias("bill_key")
    passed_keys_df = (
        passed.select(*SCOPE_KEY, join_key)
        .distinct()
        .withColumn("is_wanted", F.lit(True))
    )
    bills_df = skew_join(
        batches.explode_batch_bills(latest_df).select("*", join_key),
        passed_keys_df,
        BILL_KEY,
        "left",
    )
    return bills_df.filter(F.col("is_wanted") | is_rejected()).drop(
        "bill_key", "is_wanted"
    )


def summaries(responses: DataFrame, passed: DataFrame) -> DataFrame:
    """Return the first hit's summary, or a reject reason, for each passed bill that was searched."""
    validated_df = searches.screen_hits(join_latest_searches(responses, passed))
    return validated_df.select(
        *SCOPE_KEY,
        "bill_number",
        searches.first_summary().alias("ai_summary"),
        REJECT_REASON,
    )


def join_latest_searches(responses: DataFrame, passed: DataFrame) -> DataFrame:
    """Join each passed bill row to the latest search whose text exactly matches its bill number."""
    join_key = [*SCOPE_KEY, "search_text"]
    requests_df = passed.select(
        *SCOPE_KEY, "bill_number", F.col("bill_number").alias("search_text")
    )
    latest_df = get_latest_responses(
        bloom_prefilter(responses, requests_df, join_key), searches.SOURCE
    )
    # Duplicate bill numbers only occur within one master list, so no skew handling is needed.
    # A plain join shuffles the bodies only once, for both deduplication and the join.
    return requests_df.join(latest_df, join_key).drop("search_text")


def committee_members(
    responses: DataFrame, allowlist: DataFrame, skip_malformed: bool = False
) -> DataFrame:
    """Return validated seats on allowlisted committees, plus the pages where pagination failed.

    Unless ``skip_malformed`` is set, a chamber is truncated after the first malformed seat on an
    allowlisted committee.
    """
    pages_df = parse_latest_pages(responses)
    allowlisted_df = committees.filter_by_allowlist(
        committees.explode_committees(pages_df), allowlist
    )
    seats_df = committees.explode_seats(allowlisted_df).filter(F.col("page") >= 1)
    stops_df = committees.find_pagination_stops(pages_df).select(
        *CHAMBER_KEY,
        F.col("stop_page").alias("page"),
        F.concat(F.lit("page_"), "stop_reason").alias(REJECT_REASON),
    )
    # A pagination stop row has null positions, so it sorts before the seats on the same page.
    combined_df = seats_df.unionByName(stops_df, allowMissingColumns=True)
    sort_key = F.struct(*committees.SEAT_ORDER)
    is_cutoff = F.col("seat_position").isNull() if skip_malformed else is_rejected()
    # A chamber can span any number of responses, so find its cutoff by aggregation, not a window.
    cutoffs_df = (
        combined_df.filter(is_cutoff)
        .groupBy(*CHAMBER_KEY)
        .agg(F.min(sort_key).alias("end"))
    )
    truncated_df = skew_join(combined_df, cutoffs_df, CHAMBER_KEY).filter(
        sort_key <= F.col("end")
    )
    return truncated_df.filter(~F.col(REJECT_REASON).eqNullSafe("page_empty")).select(
        *SCOPE_KEY, "committee_name", "member_name", "chamber", "page", REJECT_REASON
    )


def parse_latest_pages(responses: DataFrame) -> DataFrame:
    """Parse each page's latest response and materialize the result for reuse downstream."""
    pages_df = committees.parse_pages(
        get_latest_responses(responses, committees.SOURCE)
    )
    return materialize(
        pages_df.select(*CHAMBER_KEY, "page", "kind", "max_page", "committees")
    )
