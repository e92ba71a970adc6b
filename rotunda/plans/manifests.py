"""Request manifests that tell the external fetcher what to fetch next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.keys import BILL_KEY, SCOPE_KEY
from rotunda.operators.sequences import sequence_rows
from rotunda.sources.archive import with_bill_key

BILLS_PER_REQUEST = 5


def build_sponsor_requests(
    passed_df: DataFrame, batch_size: int = BILLS_PER_REQUEST
) -> DataFrame:
    """Sort each session's passed bill numbers and group them into batches of ``batch_size``."""
    identifiers = F.sort_array(F.collect_list("bill_key")).alias("identifiers")
    return (
        assign_batches(passed_df, batch_size)
        .groupBy(*SCOPE_KEY, "batch_id")
        .agg(identifiers)
    )


def assign_batches(
    passed_df: DataFrame, batch_size: int = BILLS_PER_REQUEST
) -> DataFrame:
    """Assign each distinct ``bill_key`` a zero-based ``batch_id`` within its session."""
    keys_df = sequence_rows(
        with_bill_key(passed_df).select(*BILL_KEY).distinct(), SCOPE_KEY, ["bill_key"]
    )
    return keys_df.select(
        *BILL_KEY, F.floor((F.col("position") - 1) / batch_size).alias("batch_id")
    )


def build_refetch_requests(
    passed_df: DataFrame,
    sponsors_df: DataFrame,
    summaries_df: DataFrame,
    searches_df: DataFrame,
) -> DataFrame:
    """Return one row per passed bill and ``need``: missing sponsors, or a missing or empty summary.

    For summaries, ``attempts`` counts the searches made so far, so the fetcher can cap its retries.
    """
    join_key = [*SCOPE_KEY, "bill_number"]
    bills_df = with_bill_key(passed_df.select(*join_key).distinct())
    sponsored_df = with_bill_key(sponsors_df).select(*BILL_KEY).distinct()
    summarized_df = (
        summaries_df.filter(F.col("ai_summary") != "").select(*join_key).distinct()
    )
    attempts_df = searches_df.groupBy(
        *SCOPE_KEY, F.col("search_text").alias("bill_number")
    ).agg(F.count_distinct("response_id").alias("attempts"))
    sponsor_requests_df = bills_df.join(
        sponsored_df, list(BILL_KEY), "left_anti"
    ).select(
        *join_key,
        F.lit("sponsors").alias("need"),
        F.col("bill_key").alias("request_text"),
    )
    unsummarized_df = bills_df.join(summarized_df, join_key, "left_anti").join(
        attempts_df, join_key, "left"
    )
    summary_requests_df = unsummarized_df.select(
        *join_key,
        F.lit("summary").alias("need"),
        F.col("bill_number").alias("request_text"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
    )
    return sponsor_requests_df.unionByName(
        summary_requests_df, allowMissingColumns=True
    )
