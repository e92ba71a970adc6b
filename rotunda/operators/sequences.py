"""Row numbers and lag/lead values for ordered groups of any size.

Null keys are grouped like any other value. ``order`` must not have ties.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotunda.operators.groups import dispatch_by_group_size
from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize

SortOrder = Sequence[Column | str]


def with_row_number(
    rows: DataFrame, key: Sequence[str], order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each key, or overall if ``key`` is empty.

    Range partitioning spreads even a single key over many tasks. Each task numbers its own
    partition, and only the per-partition row counts are combined to compute the offsets.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*key, *order).withColumns(id_cols))
    partition_stats_df = sorted_df.groupBy(*key, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    last_position = F.sum("_rows").over(Window.partitionBy(*key).orderBy("_slice"))
    offsets_df = partition_stats_df.select(
        *key, "_slice", (last_position - F.col("_last_serial")).alias("_shift")
    )
    joined_df = skew_join(sorted_df, offsets_df, [*key, "_slice"], match_nulls=True)
    return joined_df.select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def sequence_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, plus lag and lead values as ``previous_<name>`` and ``next_<name>``."""
    kwargs = {"key": key, "order": order, "previous": previous, "following": following}
    return dispatch_by_group_size(
        rows,
        key,
        partial(_sequence_with_window, **kwargs),
        partial(_sequence_distributed, **kwargs),
    )


def collapse_runs(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_col: str,
    following: Sequence[str] = (),
) -> DataFrame:
    """Collapse each run of consecutive rows with the same non-null ``value_col`` to its first row.

    Duplicate rows count once. Adds a 1-based ``run_number``, the run length ``run_rows``, and
    ``next_<name>`` with the ``following`` columns of the next run.
    """

    def collapse(sequence_fn: Callable[..., DataFrame], df: DataFrame) -> DataFrame:
        # In reverse order, the position of a run's first row equals the total number of rows in
        # that run and all later runs.
        reversed_df = sequence_fn(
            df.distinct(), key, [F.desc(name) for name in order], [], [value_col]
        )
        run_starts_df = reversed_df.filter(
            ~F.equal_null(value_col, f"next_{value_col}")
        )
        run_starts_df = run_starts_df.select(
            *rows.columns, F.col("position").alias("remaining")
        )
        return sequence_fn(
            run_starts_df, key, order, [], ["remaining", *following]
        ).select(
            *rows.columns,
            F.col("position").alias("run_number"),
            (F.col("remaining") - F.coalesce("next_remaining", F.lit(0))).alias(
                "run_rows"
            ),
            *(f"next_{name}" for name in following),
        )

    return dispatch_by_group_size(
        rows,
        key,
        partial(collapse, _sequence_with_window),
        partial(collapse, _sequence_distributed),
    )


def _sequence_with_window(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        *(F.lag(name).over(window).alias(f"previous_{name}") for name in previous),
        *(F.lead(name).over(window).alias(f"next_{name}") for name in following),
    )


def _sequence_distributed(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    numbered_df = result_df = with_row_number(rows, key, order)
    for prefix, offset, names in (("previous", 1, previous), ("next", -1, following)):
        if names:
            value_cols = [F.col(name).alias(f"{prefix}_{name}") for name in names]
            shifted_position = (F.col("position") + offset).alias("position")
            shifted_df = numbered_df.select(*key, shifted_position, *value_cols)
            result_df = skew_join(
                result_df, shifted_df, [*key, "position"], "left", match_nulls=True
            )
    return result_df
