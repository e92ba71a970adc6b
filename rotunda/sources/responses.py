"""Shared helpers for validating, deduplicating and combining landed responses.

Daily runs and retries land several responses per request, in no particular order, and any of
them may be delivered twice.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.json_text import parse_json_object
from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.ranking import latest_per_key
from rotunda.operators.screening import REJECT_REASON, get_latest_and_rejected
from rotunda.sources.tables import LANDED_TABLES, REQUEST_COLUMNS


def is_success_status(source: str) -> Column:
    """Return whether the HTTP status is a success. Searches must be complete, so they require 200."""
    status = F.col("http_status")
    return status == 200 if source == "summary_searches" else status < 400


def failure_reason(source: str, is_body_valid: Column) -> Column:
    """Return a response's reject reason based on its status and body, or null if it is valid."""
    return (
        F.when(F.col("http_status").isNull(), "no_connection")
        .when(~is_success_status(source), "http_error")
        .when(~is_body_valid.eqNullSafe(True), "bad_body")
    )


def with_payload(responses: DataFrame, source: str, payload_schema: str) -> DataFrame:
    """Validate JSON responses and add the parsed ``payload`` of the successful ones."""
    body = F.when(is_success_status(source), F.col("body"))
    parsed = responses.withColumn("payload", parse_json_object(body, payload_schema))
    return parsed.withColumn(
        REJECT_REASON, failure_reason(source, F.col("payload").isNotNull())
    )


def get_latest_responses(responses: DataFrame, source: str) -> DataFrame:
    """Return the latest response for each request."""
    return latest_per_key(
        responses, [*SCOPE_KEY, *REQUEST_COLUMNS[source]], FETCH_ORDER
    )


def get_current_and_failed(validated_df: DataFrame) -> DataFrame:
    """Return each scope's latest valid response, plus deduplicated failures for reporting."""
    return get_latest_and_rejected(validated_df, SCOPE_KEY, FETCH_ORDER)


def union_responses(
    landed_tables: Mapping[str, DataFrame], sources: Sequence[str] = LANDED_TABLES
) -> DataFrame:
    """Union the given sources' tables and add a ``source`` column. Duplicates are kept."""
    source_dfs = [
        landed_tables[source].select(F.lit(source).alias("source"), "*")
        for source in sources
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
