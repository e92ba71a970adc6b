"""Read directories as streams and apply their micro-batches to warehouse tables exactly once."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotunda.operators.joins import bloom_prefilter
from rotunda.operators.ranking import latest_per_key
from rotunda.sinks.scratch import scratch_scope
from rotunda.sinks.warehouse import DataFiles, Warehouse
from rotunda.sources.tables import SCHEMAS

MAX_FILES_PER_BATCH = 1000
# By default Spark ignores files more than a week older than the newest one it has seen, which
# could skip backfilled files that preserve their modification times.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in the directory ``<data_dir>/<name>.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
        f"{data_dir}/{name}.parquet"
    )


def deduplicate_stream(stream: DataFrame, *id_columns: str) -> DataFrame:
    """Deduplicate a stream on ``id_columns``, however far apart the duplicates arrive.

    Streaming deduplication shuffles every row, so exact duplicates within each Arrow batch are
    dropped first. Otherwise a heavily duplicated row would skew the shuffle onto a single task.
    """

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        list(id_columns)
    )


def write_unseen_rows(
    batch: DataFrame, warehouse: Warehouse, table: str, id_column: str
) -> DataFiles:
    """Write one row per batch ID not yet in the table, returning files for the caller to append.

    This is a stateless alternative to ``deduplicate_stream`` for streams that persist their rows.
    """
    rows = batch.withColumn("_is_stored", F.lit(False))
    if warehouse.exists(table):
        stored_ids = bloom_prefilter(
            warehouse.read(table).select(id_column), batch, [id_column]
        )
        rows = stored_ids.withColumn("_is_stored", F.lit(True)).unionByName(
            rows, allowMissingColumns=True
        )
    new_rows = latest_per_key(rows, [id_column], ["_is_stored"]).filter(
        ~F.col("_is_stored")
    )
    return warehouse.write(table, new_rows.select(batch.columns))


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its commit label.

    With a trigger interval in ``every``, such as ``"5 minutes"``, the query keeps running;
    otherwise it stops after processing the available data. The checkpoint is stored with the
    table, so a restart resumes from it. A batch replayed after a crash gets the same label, and
    ``batch_handler`` must fully consume it again so that Spark commits its state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch, f"{table} batch {batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
    checkpoint_dir = warehouse.root / table / "_progress"
    return (
        writer.option("checkpointLocation", checkpoint_dir.uri)
        .foreachBatch(process_batch)
        .start()
    )


def start_upserting(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting only the changed rows."""

    def upsert_batch(updates: DataFrame, batch_label: str) -> None:
        warehouse.patch(table, warehouse.write(table, updates), key, batch_label)

    return start(aggregates, warehouse, table, upsert_batch, every)
