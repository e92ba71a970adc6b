"""Streaming jobs over landed responses: current bills, their summaries and fetcher health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotunda.functions.text import empty_to_null
from rotunda.functions.times import truncate_to_hour
from rotunda.history.upserts import drop_stale_rows
from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.screening import (
    REJECT_REASON,
    filter_accepted,
    is_rejected,
    quarantine_table_name,
    filter_rejected,
)
from rotunda.sinks.scratch import materialize
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.masterlists import parse_masterlists, extract_validated_bills
from rotunda.sources.responses import get_current_and_failed, union_responses
from rotunda.sources.searches import first_summary, parse_searches
from rotunda.streaming.runner import deduplicate_stream, start, start_upserting

BILLS_TABLE = "live_bills"
CURRENT_LISTS_TABLE = "live_masterlists"
SUMMARIES_TABLE = "live_summaries"
REQUEST_HEALTH_TABLE = "request_health"

MONITORED_SOURCES = ("committee_pages", "bill_batches", "summary_searches")


def keep_bills(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Overwrite a session's stored bills whenever a newer valid master list arrives.

    Stale and duplicate responses are ignored. Failed responses are only quarantined.
    """

    def overwrite_sessions(batch: DataFrame, batch_label: str) -> None:
        parsed = parse_masterlists(batch).withColumn(
            "body", F.when(is_rejected(), F.col("body"))
        )
        masterlists = get_current_and_failed(parsed)
        masterlists = materialize(
            drop_stale_rows(
                masterlists, warehouse, CURRENT_LISTS_TABLE, SCOPE_KEY, FETCH_ORDER
            )
        )
        failures = filter_rejected(masterlists).select(*batch.columns, REJECT_REASON)
        warehouse.patch(
            quarantine_table_name(BILLS_TABLE), failures, ["response_id"], batch_label
        )

        latest_list_files = warehouse.write(
            CURRENT_LISTS_TABLE,
            filter_accepted(masterlists).select(*SCOPE_KEY, *FETCH_ORDER),
        )
        bills = filter_accepted(extract_validated_bills(masterlists)).drop("fetched_at")
        # Commit the bills first: until the current lists are updated, a replay selects the same lists.
        warehouse.patch(
            BILLS_TABLE, bills, SCOPE_KEY, batch_label, covering=latest_list_files
        )
        warehouse.patch(CURRENT_LISTS_TABLE, latest_list_files, SCOPE_KEY, batch_label)

    return start(responses, warehouse, BILLS_TABLE, overwrite_sessions, every)


def keep_summaries(
    searches: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each searched bill's latest non-empty summary, so a failed retry never erases it."""
    key = [*SCOPE_KEY, "search_text"]
    parsed = parse_searches(searches.filter(F.col("search_text").isNotNull()))
    attempts = parsed.select(
        *key, *FETCH_ORDER, empty_to_null(first_summary()).alias("summary")
    )
    has_summary = F.col("summary").isNotNull()
    summaries = (
        deduplicate_stream(attempts, "response_id")
        .groupBy(*key)
        .agg(
            F.max_by("summary", F.when(has_summary, F.struct(*FETCH_ORDER))).alias(
                "ai_summary"
            ),
            F.max(F.when(has_summary, F.col("fetched_at"))).alias("summary_at"),
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )
    return start_upserting(summaries, warehouse, SUMMARIES_TABLE, key, every)


def keep_request_health(
    pages: DataFrame,
    batches: DataFrame,
    searches: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of total, throttled and failed requests per source and state."""
    streams_by_source = dict(zip(MONITORED_SOURCES, (pages, batches, searches)))
    responses = union_responses(streams_by_source, MONITORED_SOURCES).select(
        "source", "state", "http_status", *FETCH_ORDER
    )
    status = F.col("http_status")
    key = ["source", "state", "hour_start"]
    hourly_counts = (
        deduplicate_stream(responses, "source", "response_id")
        .withColumn("hour_start", truncate_to_hour(F.col("fetched_at")))
        .groupBy(*key)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status.isNull()).alias("no_connection"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if((status >= 400) & (status != 429)).alias("other_errors"),
        )
    )
    failure_count = F.col("no_connection") + F.col("throttled") + F.col("other_errors")
    hourly_metrics = hourly_counts.withColumn(
        "failure_rate", failure_count / F.col("requests")
    )
    return start_upserting(hourly_metrics, warehouse, REQUEST_HEALTH_TABLE, key, every)
