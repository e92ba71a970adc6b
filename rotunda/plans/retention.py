"""Retention for the landed tables: prune old responses without changing the refresh output."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.times import utc_literal
from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.joins import bloom_prefilter
from rotunda.operators.ranking import deduplicate
from rotunda.operators.screening import is_rejected
from rotunda.plans.salvage import VALIDATORS
from rotunda.sinks.scratch import materialize
from rotunda.sources.responses import union_responses
from rotunda.sources.tables import REQUEST_COLUMNS


def apply_retention(
    responses_df: DataFrame, source: str, cutoff: datetime
) -> DataFrame:
    """Retain responses since ``cutoff``, plus each request's latest and latest valid response.

    The result is deduplicated. Rows are selected by ID to avoid shuffling the bodies of pruned
    responses.
    """
    id_columns = ["response_id"]
    fetch_order = F.struct(*FETCH_ORDER)
    latest_ids = [
        F.max(order)["response_id"]
        for order in (fetch_order, F.when(~is_rejected(), fetch_order))
    ]
    by_request = VALIDATORS[source](responses_df).groupBy(
        *SCOPE_KEY, *REQUEST_COLUMNS[source]
    )
    latest_ids_df = by_request.agg(F.array(*latest_ids).alias("ids")).select(
        F.explode("ids")
    )
    recent_ids_df = responses_df.filter(
        F.col("fetched_at") >= utc_literal(cutoff)
    ).select(*id_columns)
    retained_ids_df = materialize(recent_ids_df.union(latest_ids_df).distinct())
    deduplicated_df = deduplicate(
        bloom_prefilter(responses_df, retained_ids_df, id_columns), id_columns
    )
    return deduplicated_df.join(retained_ids_df, id_columns, "left_semi")


def count_pruned_rows(
    landed_tables: Mapping[str, DataFrame], pruned_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``kept_rows`` and ``dropped_rows`` counts for each ``source``."""
    before_df, after_df = (
        union_responses(tables).groupBy("source").agg(F.count("*").alias(count_column))
        for tables, count_column in (
            (landed_tables, "rows"),
            (pruned_tables, "kept_rows"),
        )
    )
    dropped_rows = (F.col("rows") - F.col("kept_rows")).alias("dropped_rows")
    return before_df.join(after_df, "source").select(
        "source", "kept_rows", dropped_rows
    )


def build_inventory(landed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per response, with its metadata and body length instead of the body."""
    body_chars = F.length("body").cast("bigint").alias("body_chars")
    metadata_columns = [
        "source",
        "response_id",
        *SCOPE_KEY,
        "fetched_at",
        "http_status",
    ]
    return union_responses(landed_tables).select(*metadata_columns, body_chars)
