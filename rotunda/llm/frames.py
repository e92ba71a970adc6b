"""Shared Spark utilities for the operators: document keys, Arrow batching, sampling and storage."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotunda.llm.arrays import bounded_slices
from rotunda.operators.ranking import top_n_per_key
from rotunda.sinks.scratch import new_scratch_folder, scratch_scope

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Process texts in chunks of about this many bytes so that the arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
# With Spark's 64 MB default, every running task holds several times that much off-heap memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Columns = dict[str, object]
Model = TypeVar("Model")


def doc_key() -> Column:
    """Return a document key that tolerates null or reused ids. Duplicate rows share a key."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key().alias("doc_key"), _to_valid_utf8("text").alias("text"))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``limit`` bytes. A longer text gets its own slice."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, limit
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of arrays matching ``schema_ddl``."""
    _configure_arrow_batch_size(df.sparkSession)
    schema = ddl_to_arrow_schema(schema_ddl)

    def map_partition(batches):
        return (pa.RecordBatch.from_pydict(result, schema) for result in func(batches))

    return df.mapInArrow(map_partition, schema_ddl)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows bounded by ``text`` size. It may return any number of rows."""

    def map_chunks(batches):
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], chunk_bytes):
                yield func(batch[chunk])

    return map_batches(df, map_chunks, schema_ddl)


def with_text_annotations(
    df: DataFrame,
    text_col: str,
    annotate: Callable[[pa.Array], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``annotate`` to ``text_col``.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    _configure_arrow_batch_size(df.sparkSession)
    schema = ddl_to_arrow_schema(schema_ddl)

    @F.arrow_udf(StructType.fromDDL(schema_ddl))
    def annotate_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(annotate(texts[chunk]), schema)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result_col = temp_column_name()
    # Mark the UDF nondeterministic so that a filter on the new columns does not evaluate it twice.
    df = df.withColumn(
        result_col, annotate_udf.asNondeterministic()(_to_valid_utf8(text_col))
    )
    return df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays and return a function that rebuilds it inside a task.

    Only the fields are broadcast, since executors could not import the class to unpickle it.
    """
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def sample_per_label(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct (``doc_id``, ``label``) rows, with equal quotas per label.

    Sampling depends only on the ids. ``weight`` is the number of rows each sampled row represents.
    """
    labels = labels.select("doc_id", "label").na.drop().distinct()
    label_counts = dict(labels.groupBy("label").count().limit(max_rows + 1).collect())
    if len(label_counts) > max_rows:
        raise ValueError(
            f"there are more labels than the {max_rows} rows to be sampled"
        )
    if not label_counts:
        return labels.withColumn("weight", F.lit(1.0))
    quota = max_rows // len(label_counts)
    label_count = F.create_map(
        *(F.lit(value) for pair in label_counts.items() for value in pair)
    )[F.col("label")]
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    # Downsample first so that a single task never has to rank all the rows of a large label.
    candidates = labels.where(sample_key * label_count < 2 * quota + 50)
    sampled = top_n_per_key(candidates, ["label"], [sample_key, "doc_id"], quota)
    return sampled.select(
        "doc_id", "label", F.greatest(label_count / quota, F.lit(1.0)).alias("weight")
    )


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write megabyte-sized rows to a new Parquet directory, with a few rows per row group."""
    options = {
        "compression": "zstd",
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.enable.dictionary": False,
    }
    df.write.options(**options).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    output_dir = new_scratch_folder(spark)
    with scratch_scope():
        result = compute()
        result.write.parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_valid_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark accepts them but Arrow does not."""
    return F.make_valid_utf8(F.col(column).cast("string"))
