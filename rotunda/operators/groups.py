"""Dispatch each group to a single-task or distributed implementation based on its size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize

# Spark config key for the maximum number of rows per group that a single task may process.
MAX_GROUP_ROWS = "spark.rotunda.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def dispatch_by_group_size(
    df: DataFrame,
    key_cols: Sequence[str],
    small_fn: Transform,
    large_fn: Transform,
    also_large: Column | bool = False,
) -> DataFrame:
    """Apply ``small_fn`` to groups that fit in one task and ``large_fn`` to the rest.

    Both functions must produce equivalent results. ``also_large`` is an additional aggregate
    predicate that marks a group as large. Computing group sizes takes an extra pass over ``df``,
    so materialize it first if it is expensive to compute.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
    )
    is_large = ((F.count("*") > max_rows) | also_large).alias("_is_large")
    large_keys = (
        df.groupBy(*key_cols).agg(is_large).filter("_is_large").select(*key_cols)
    )
    if large_keys.isEmpty():
        return small_fn(df)
    large_keys = materialize(large_keys)
    small_groups = skew_join(df, large_keys, key_cols, "left_anti", match_nulls=True)
    large_groups = skew_join(df, large_keys, key_cols, "left_semi", match_nulls=True)
    return small_fn(small_groups).unionByName(large_fn(materialize(large_groups)))


def apply_per_group(
    links: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    func: Callable,
    output_schema: str,
) -> DataFrame:
    """Apply a NumPy function to each group of ``member``-``item`` links known to fit in one task.

    ``func`` receives the group's sorted distinct members, each link's zero-based member and item
    indices, and then the ``value_cols`` arrays. It returns a dict of columns matching
    ``output_schema`` (DDL), and the key columns are prepended to the output. Define ``func`` as a
    nested function so that it is serialized with the job and executors do not need this package
    installed.
    """

    def process_group(key_values, group):
        members = pc.unique(group["member"]).sort()
        member_idx = pc.index_in(group["member"], members).to_numpy()
        item_idx = pc.index_in(group["item"], pc.unique(group["item"])).to_numpy()
        result = pa.table(
            func(
                members,
                member_idx,
                item_idx,
                *(group[c].to_numpy() for c in value_cols),
            )
        )
        for name, value in zip(key_cols, key_values):
            result = result.append_column(name, pa.repeat(value, len(result)))
        return result

    schema = f"{links.select(*key_cols).schema.toNullable().toDDL()}, {output_schema}"
    grouped = links.select(*key_cols, "member", "item", *value_cols).groupBy(*key_cols)
    return grouped.applyInArrow(process_group, schema)
