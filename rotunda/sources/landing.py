"""Incrementally ingest the fetcher's JSON Lines files into a single response log table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.functions.json_text import STRICT_JSON_OPTIONS
from rotunda.functions.text import any_of
from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.screening import (
    REJECT_REASON,
    is_rejected,
    quarantine_table_name,
)
from rotunda.sinks.folders import Location
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.responses import union_responses
from rotunda.sources.tables import LANDED_TABLES, REQUEST_COLUMNS, SCHEMAS, schema_of
from rotunda.streaming.runner import UNLIMITED_FILE_AGE_OPTIONS, start

RESPONSE_LOG = "response_log"


def read_landing_folder(
    spark: SparkSession, landing_dir: str, source: str
) -> DataFrame:
    """Stream and validate one source's files. Rejected lines keep their text in ``raw_line``."""
    reader = spark.readStream.schema(f"{SCHEMAS[source]}, unreadable string")
    reader = reader.options(**STRICT_JSON_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS)
    # Braces make the path a glob, which may match nothing until the source's first file lands.
    lines = reader.json(f"{landing_dir}/{{{source}}}", recursiveFileLookup=True)
    request_cols = [name for name in REQUEST_COLUMNS[source] if name != "search_text"]
    is_incomplete = any_of(
        F.col(name).isNull() for name in (*SCOPE_KEY, *FETCH_ORDER, *request_cols)
    )
    reason = F.when(F.col("unreadable").isNotNull(), "unreadable").when(
        is_incomplete, "incomplete"
    )
    fields = schema_of(source).names
    raw_line = F.when(
        is_rejected(), F.coalesce("unreadable", F.to_json(F.struct(*fields)))
    )
    return lines.withColumn(REJECT_REASON, reason).select(
        *fields, REJECT_REASON, raw_line.alias("raw_line")
    )


def load_landing(landing_dir: str, warehouse: Warehouse) -> DataFrame:
    """Append new files in ``<landing_dir>/<source>/`` to the response log, and return the log.

    Files seen by an earlier call are not read again, so the fetcher must write each atomically.
    Responses in the log and rejected lines in its quarantine table are deduplicated across
    files. Bodies are stored unchanged. A source without a folder is skipped.
    """
    spark = warehouse.spark
    if not any(
        (Location(spark, landing_dir) / source).exists() for source in LANDED_TABLES
    ):
        raise FileNotFoundError(
            f"{landing_dir} has none of the folders {', '.join(LANDED_TABLES)}"
        )
    lines = union_responses(
        {s: read_landing_folder(spark, landing_dir, s) for s in LANDED_TABLES}
    )
    start(
        lines, warehouse, RESPONSE_LOG, partial(_append_to_log, warehouse)
    ).awaitTermination()
    if not warehouse.exists(RESPONSE_LOG):
        raise FileNotFoundError(f"nothing has landed in {landing_dir} yet")
    return warehouse.read(RESPONSE_LOG)


def _append_to_log(warehouse: Warehouse, lines: DataFrame, label: str) -> None:
    quarantine_table = quarantine_table_name(RESPONSE_LOG)
    dedup_keys = {
        quarantine_table: F.sha2("raw_line", 256),
        RESPONSE_LOG: F.col("response_id").cast("string"),
    }
    lines = lines.withColumn("_identity", F.coalesce(*dedup_keys.values()))
    lines = lines.dropDuplicates(["source", "_identity"])
    for table, dedup_key in dedup_keys.items():
        if warehouse.exists(table):
            existing_keys = warehouse.read(table).select(
                "source", dedup_key.alias("_identity")
            )
            lines = lines.join(existing_keys, ["source", "_identity"], "left_anti")
    lines = lines.drop("_identity")
    accepted, rejected = warehouse.write_screened(
        RESPONSE_LOG, lines, ["raw_line"], partition_by=["source"]
    )
    warehouse.append(quarantine_table, rejected, label)
    warehouse.append(RESPONSE_LOG, accepted, label)


def split_log_by_source(response_log: DataFrame) -> dict[str, DataFrame]:
    """Split the response log into the five landed tables that the refresh takes as input."""
    return {
        source: response_log.filter(F.col("source") == source).select(
            *schema_of(source).names
        )
        for source in LANDED_TABLES
    }


def compute_daily_volumes(response_log: DataFrame) -> DataFrame:
    """Aggregate response counts, body sizes and the last fetch time per source, state and day."""
    return response_log.groupBy(
        "source", "state", F.to_date("fetched_at").alias("fetch_date")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("http_status").isNull()).alias("without_status"),
        F.count_if(F.col("body").isNull()).alias("without_body"),
        F.sum(F.coalesce(F.length("body"), F.lit(0))).alias("body_chars"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
