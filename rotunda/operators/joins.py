"""Skew-resistant equi-joins for inputs with a hot key on one side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rotunda.sinks.scratch import MAX_BROADCAST_KEYS, materialize

# Bloom filter size in 64-bit words. The false positive rate is about 1 in 12 at ten million keys.
FILTER_WORDS = 1 << 20


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``table`` so that adaptive query execution (AQE) can split hot keys in ``df``.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle and no
    downstream operator relies on the join's output partitioning. Neither holds for a plain join
    adjacent to an aggregation on the same key. Adding the key's hash to the join condition restores
    both. No broadcast hint is applied: Spark broadcasts ``table`` only if it is small enough.

    ``how`` must be an inner join or any type of left join. Join key types must match.
    """
    _check_join_key_types(df, table, on)
    right_aliases = {name: f"_their_{name}" for name in on}
    conditions = [F.xxhash64(*right_aliases) == F.xxhash64(*right_aliases.values())]
    for left, right in right_aliases.items():
        conditions.append(
            F.equal_null(left, right) if match_nulls else F.col(left) == F.col(right)
        )
    return df.join(table.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the much larger side of a join. Above ``max_rows``, joins shuffle
    as usual.
    """
    observation = Observation()
    materialized_keys = materialize(
        keys.observe(observation, F.count("*").alias("rows"))
    )
    return (
        F.broadcast(materialized_keys)
        if observation.get["rows"] <= max_rows
        else materialized_keys
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` to rows matching ``keys``, plus some false positives, without shuffling it.

    The broadcast Bloom filter has a fixed size, so more keys only raise the false positive rate.
    Use it to prune wide rows before the exact join. Join key types must match.
    """
    _check_join_key_types(df, keys, on)
    key_hash = F.xxhash64(*on)
    word_idx = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    bit_positions = (F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = [
        word_idx == F.col("_word"),
        F.col("_bits").bitwiseAND(mask) == mask,
    ]
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def left_join_skewed_right(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a ``table`` that may have a hot key.

    Spark cannot split skewed partitions on the right side of a left join, so this unions an inner
    join with the unmatched rows from an anti join against the distinct keys.
    """
    df = materialize(df)
    unmatched = skew_join(df, table.select(*on).distinct(), on, "left_anti")
    return skew_join(df, table, on).unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    salts: int = 16,
) -> DataFrame:
    """Inner join with salting to distribute each key of ``df`` across ``salts`` tasks.

    Intended for stateful streaming queries, where AQE is disabled. ``table`` is replicated once per
    salt, so it should be much smaller than ``df``.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def _check_join_key_types(df: DataFrame, table: DataFrame, on: Sequence[str]) -> None:
    left_types = dict(df.dtypes)
    right_types = dict(table.dtypes)
    mismatched_cols = [name for name in on if left_types[name] != right_types[name]]
    if mismatched_cols:
        raise TypeError(f"the two sides differ in the type of {mismatched_cols}")
