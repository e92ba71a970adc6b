"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rotunda.sinks.folders import Location

# At this row count, a broadcast hash table of a few key columns takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scratch_folders", default=None
)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch folder path that is accessible to all executors."""
    folder = Location(spark, _get_shared_root(spark)) / f"rotunda-{uuid4().hex}"
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.uri


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a shared Parquet folder and read it back, so it is computed once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also enables
    downstream column pruning, and broadcast joins if the result is small.
    """
    folder = new_scratch_folder(df.sparkSession)
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return prevent_broadcast_if_large(stored_df, observation.get["rows"])


def prevent_broadcast_if_large(stored_df: DataFrame, row_count: int) -> DataFrame:
    """Prevent a DataFrame with many rows from being broadcast just because its files are small.

    Spark estimates size from the files, but highly compressible rows can be 100x larger in memory.
    A union with an empty DataFrame of unknown size forces it to use runtime statistics instead.
    Unlike a join hint, this still allows a small table on the other side to be broadcast.
    """
    if row_count <= MAX_BROADCAST_KEYS:
        return stored_df
    spark = stored_df.sparkSession
    return stored_df.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), stored_df.schema)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block.

    DataFrames built in the block must be written or collected before it exits.
    """
    tracked_folders: list[Location] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, path = folder.hadoop()
            fs.delete(path, True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        return _get_local_root()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="rotunda-")
