"""Deduplication, top-N selection and ranking per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating nulls as lowest.

    Rows that tie on ``order`` must be duplicates. Each task shuffles only one row per key, and
    only the columns that are used downstream.
    """
    return top_n_per_key(df, key, [F.desc(name) for name in order], 1, "_newest").drop(
        "_newest"
    )


def deduplicate(df: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Drop duplicate rows by ``row_id``, first within each partition and then across partitions."""
    return latest_per_key(df, row_id, row_id)


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key (overall if ``key`` is empty), numbered from 1.

    Spark keeps only ``limit`` rows per key in each task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    if not key:
        df = df.orderBy(*order).limit(limit)
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(output_col, position).filter(F.col(output_col) <= limit)


def with_rank(
    df: DataFrame, key: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add a rank per key: 1 plus the number of rows with a higher, non-null ``score_col``.

    The window runs only over each key's distinct scores, which are few when scores are counts.
    """
    df = materialize(df)
    window = Window.partitionBy(*key).orderBy(F.desc(score_col))
    rank = F.sum("_ties").over(window) - F.col("_ties") + 1
    histogram_df = df.groupBy(*key, score_col).agg(F.count("*").alias("_ties"))
    return skew_join(
        df,
        histogram_df.select(*key, score_col, rank.cast("int").alias(output_col)),
        [*key, score_col],
    )
