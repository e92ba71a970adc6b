"""Corpus-wide totals for keys too numerous to explode into one row each, such as all tokens.

Each batch of rows pre-aggregates its keys and shuffles the partial sums, as arrays, to the reducers
(``counters``) that own those keys. Each reducer merges the partial sums and returns the totals to
the batches that sent them. Even a hot key reaches its reducer only once per batch, limiting skew.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import to_list_array, from_list_array, row_sums, find_runs

# Minimum and maximum batch size. Within these bounds, entries are split evenly across tasks.
BATCH_ENTRIES = (2_000, 250_000)

_MESSAGE_SCHEMA = "batch bigint, keys array<bigint>, sums array<bigint>"


class Entries(NamedTuple):
    """Hashed ``keys``, each with a row of ``values`` and a reducer id in ``counters``.

    All are 64-bit integers, and sums wrap on overflow. Equal keys must map to the same reducer.
    """

    keys: np.ndarray
    values: np.ndarray
    counters: np.ndarray


def plan_batches(df: DataFrame) -> tuple[int, int]:
    """Return the batch count and entries per batch, given each row's entry count in ``size``."""
    n_entries = df.agg(F.sum("size")).first()[0] or 0
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_size = int(np.clip(n_entries // n_tasks, *BATCH_ENTRIES))
    return n_entries // batch_size + 1, batch_size


def apply_with_totals(
    df: DataFrame,
    build_entries: Callable[[pa.Table], Entries],
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    shares_keys: Column | str = "true",
) -> DataFrame:
    """Call ``finalize`` with each ``batch`` of rows and the global totals for each entry's key.

    Only rows matching the ``shares_keys`` predicate may have keys in common with another batch.
    """

    def compute_partial_sums(batch: pa.Table) -> pa.Table:
        entries = build_entries(batch)
        keys, sums, key_idx = _sum_by_key(entries.keys, entries.values)
        reducer_ids = np.empty(len(keys), np.int64)
        reducer_ids[key_idx] = entries.counters
        order = np.argsort(reducer_ids)
        starts, sizes = find_runs(reducer_ids[order])
        messages = _build_messages(
            pa.repeat(batch["batch"][0], len(sizes)), keys[order], sums[order], sizes
        )
        return messages.append_column("counter", pa.array(reducer_ids[order[starts]]))

    def merge_partial_sums(messages: pa.Table) -> pa.Table:
        keys, sizes = from_list_array(messages["keys"])
        sums = from_list_array(messages["sums"])[0].reshape(len(keys), -1)
        _, totals, key_idx = _sum_by_key(keys, sums)
        is_changed = (totals[key_idx] != sums).any(axis=1)
        updates = (
            keys[is_changed],
            totals[key_idx[is_changed]],
            row_sums(is_changed, sizes),
        )
        return _build_messages(messages["batch"], *updates)

    def finalize_batch(batch: pa.Table, updates: pa.Table) -> pa.Table:
        entries = build_entries(batch)
        keys, totals, key_idx = _sum_by_key(entries.keys, entries.values)
        updated_idx = np.searchsorted(keys, from_list_array(updates["keys"])[0])
        totals[updated_idx] = from_list_array(updates["sums"])[0].reshape(
            -1, totals.shape[1]
        )
        return finalize(batch, totals[key_idx])

    shared_batches = df.filter(shares_keys).groupBy("batch")
    partial_sums = shared_batches.applyInArrow(
        compute_partial_sums, f"{_MESSAGE_SCHEMA}, counter bigint"
    ).groupBy("counter")
    updates = partial_sums.applyInArrow(merge_partial_sums, _MESSAGE_SCHEMA).groupBy(
        "batch"
    )
    # Re-alias the columns so Spark does not treat the two uses of df as an ambiguous self-join.
    batches = df.toDF(*df.columns).groupBy("batch")
    return batches.cogroup(updates).applyInArrow(finalize_batch, schema)


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their sums, and each entry's index into those keys."""
    distinct_keys, key_idx = np.unique(keys, return_inverse=True)
    sums = np.zeros((values.shape[1], len(distinct_keys)), np.int64)
    for column_sums, column in zip(sums, values.T):
        np.add.at(column_sums, key_idx, column)
    return distinct_keys, sums.T, key_idx


def _build_messages(
    batch_ids: pa.Array, keys: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    flat_sums = to_list_array(sums.ravel(), sizes * sums.shape[1])
    return pa.table(
        {"batch": batch_ids, "keys": to_list_array(keys, sizes), "sums": flat_sums}
    )
