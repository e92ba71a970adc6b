"""Count the items shared by pairs of group members, using blocked matrix multiplication.

A self-join on the item would produce a row for every member pair on every item. Instead, members
are partitioned into blocks, and the member-item links of two blocks form a *tile*, which is
multiplied within one task. A tile with too many links is split into parts whose matrices are
summed. Pair rows are emitted only after that, and only if they pass the filters.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.operators.groups import dispatch_by_group_size
from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import top_n_per_key
from rotunda.operators.sequences import with_row_number
from rotunda.sinks.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = """member_a string, member_b string, items_a bigint, items_b bigint,
    shared bigint, weighted bigint"""
_PAIR_COUNTS_SCHEMA = (
    "members array<struct<member: string, block: bigint, items: bigint>>, totals binary"
)


@dataclass(frozen=True)
class TileSize:
    """Per-task size limits: ``members`` per block, ``links`` per tile part, ``items`` per matrix
    multiplication, and ``parts`` per merge."""

    members: int = 512
    links: int = 1_000_000
    items: int = 4096
    parts: int = 8


def count_shared_items(
    links_df: DataFrame,
    group: Sequence[str],
    at_least: int = 2,
    tile: TileSize = TileSize(),
    closest: int | None = None,
    min_overlap: Fraction = Fraction(0),
) -> DataFrame:
    """Return the member pairs in each group that share ``at_least`` items (minimum 2).

    ``links_df`` has one row per group, ``member`` (string) and ``item``, with a ``weight`` of -1,
    0 or 1. It is read several times, so materialize it first. The result has ``member_a`` <
    ``member_b``, their item counts ``items_a`` and ``items_b``, the number of ``shared`` items,
    and ``weighted``: the dot product of the two members' weights.

    Pairs must also have a Jaccard similarity of at least ``min_overlap``. If ``closest`` is set,
    each tile prunes the pairs that are in neither member's top ``closest`` within that tile, using
    the ordering of ``find_closest_partners``.
    """
    if at_least < 2:
        raise ValueError(
            "pairs that share a single item are all pairs; ask for two or more"
        )
    select_pairs = partial(
        _select_pairs, at_least=at_least, closest=closest, min_overlap=min_overlap
    )
    single_block_cols = {
        "block": F.lit(0).cast("bigint"),
        "items": F.lit(None).cast("bigint"),
    }

    def compute_single_tile(df: DataFrame) -> DataFrame:
        cells_df = df.withColumns(single_block_cols)
        return _apply_per_key(
            cells_df,
            group,
            lambda table: select_pairs(_compute_pair_counts(table, tile)),
            _PAIR_SCHEMA,
        )

    has_too_many_members = F.approx_count_distinct("member", 0.1) > tile.members
    return dispatch_by_group_size(
        links_df.select(*group, "member", "item", "weight"),
        group,
        compute_single_tile,
        lambda df: _compute_tiled_pairs(df, group, at_least, tile, select_pairs).drop(
            "low", "high"
        ),
        also_large=has_too_many_members | (F.count("*") > tile.links),
    )


def find_closest_partners(
    links_df: DataFrame,
    group: Sequence[str],
    limit: int,
    at_least: int,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return the top ``limit`` partners per ``member``, with ``position``, ``shared`` and ``weighted``.

    Partners are ordered by ``weighted / shared``, then ``shared`` (both descending), then ``partner``.
    """
    both_directions = F.stack(F.lit(2), "member_a", "member_b", "member_b", "member_a")
    pairs_df = count_shared_items(links_df, group, at_least, tile, closest=limit)
    pairs_df = pairs_df.select(
        *group, both_directions.alias("member", "partner"), "shared", "weighted"
    )
    order = [F.desc(F.col("weighted") / F.col("shared")), F.desc("shared"), "partner"]
    return top_n_per_key(pairs_df, [*group, "member"], order, limit)


def _compute_tiled_pairs(
    links_df: DataFrame,
    group: Sequence[str],
    at_least: int,
    tile: TileSize,
    select_pairs: Callable,
) -> DataFrame:
    tile_key = [*group, "low", "high"]
    route_key = [*group, "item", "block"]
    cells_df = materialize(_assign_blocks(links_df, group, at_least, tile))
    routes_df = materialize(_build_tile_routes(cells_df, group))
    num_parts = F.ceil(F.sum("links") / tile.links).alias("parts")
    tile_sizes_df = materialize(routes_df.groupBy(*tile_key).agg(num_parts))
    routes_df = skew_join(routes_df, tile_sizes_df, tile_key).withColumn(
        "part", F.pmod(F.xxhash64("item"), "parts")
    )

    single_part_df = skew_join(
        cells_df, routes_df.filter(F.col("parts") == 1), route_key
    )
    pairs_df = _apply_per_key(
        single_part_df,
        tile_key,
        lambda table: select_pairs(_compute_pair_counts(table, tile)),
        _PAIR_SCHEMA,
    )
    max_parts = tile_sizes_df.agg(F.max("parts")).first()[0] or 1
    if max_parts == 1:
        return pairs_df
    multi_part_df = skew_join(cells_df, routes_df.filter(F.col("parts") > 1), route_key)
    counts_df = _apply_per_key(
        multi_part_df,
        [*tile_key, "part"],
        lambda table: _compute_pair_counts(table, tile).row(),
        _PAIR_COUNTS_SCHEMA,
    )
    while max_parts > tile.parts:
        regrouped_df = counts_df.withColumn("part", F.floor(F.col("part") / tile.parts))
        counts_df = _apply_per_key(
            regrouped_df,
            [*tile_key, "part"],
            lambda table: _add(table).row(),
            _PAIR_COUNTS_SCHEMA,
        )
        max_parts = ceil(max_parts / tile.parts)
    return pairs_df.union(
        _apply_per_key(
            counts_df, tile_key, lambda table: select_pairs(_add(table)), _PAIR_SCHEMA
        )
    )


def _assign_blocks(
    links_df: DataFrame, group: Sequence[str], at_least: int, tile: TileSize
) -> DataFrame:
    """Return the links on shared items, with the member's ``block``, ``items`` and most popular item.

    Members with items in common tend to have the same MinHash over their rare items. Assigning
    blocks in that order confines each item to few blocks, and therefore each link to few tiles.
    """
    item_key = [*group, "item"]
    member_key = [*group, "member"]
    # Materialize both small tables, or Spark overestimates their size and broadcasts the links.
    counted_df = materialize(
        skew_join(links_df, materialize(links_df.groupBy(*item_key).count()), item_key)
    )
    is_shared = F.col("count") > 1
    members_df = counted_df.groupBy(*member_key).agg(
        F.count("*").alias("items"),
        F.count_if(is_shared).alias("shareable"),
        F.max(F.struct("count", "item"))["item"].alias("popular"),
        F.min(
            F.when(is_shared, F.struct(F.floor(F.log2("count")), F.hash("item")))
        ).alias("rare"),
    )
    ordered_df = with_row_number(
        members_df.filter(F.col("shareable") >= at_least), group, ["rare", "member"]
    )
    block = F.ceil(F.col("position") / tile.members).alias("block")
    member_blocks_df = materialize(
        ordered_df.select(*member_key, "items", "popular", block)
    )
    return skew_join(
        counted_df.filter(is_shared).drop("count"), member_blocks_df, member_key
    )


def _build_tile_routes(cells_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Map each ``block`` and ``item`` to the tiles (``low``, ``high``) that need its ``links``.

    Of any two shared items, the rarer is neither member's most popular one. Two blocks therefore
    need a tile only if they share such an item, which keeps the cost of very common items linear.
    """
    item_key = [*group, "item"]
    block_pair_key = [*group, "block", "partner"]
    is_rare = F.bool_or(F.col("item") != F.col("popular")).alias("is_rare")
    block_items_df = materialize(
        cells_df.groupBy(*item_key, "block").agg(F.count("*").alias("links"), is_rare)
    )
    partner_items_df = block_items_df.drop("links").withColumnsRenamed(
        {"block": "partner", "is_rare": "rare_too"}
    )
    candidates_df = skew_join(
        block_items_df.filter("is_rare"), partner_items_df.filter("rare_too"), item_key
    )
    tiles_df = materialize(candidates_df.select(*block_pair_key).distinct())

    # Join via the item's blocks or the block's partners, whichever has the smaller fan-out.
    fanout_df = skew_join(
        block_items_df,
        block_items_df.groupBy(*item_key).agg(F.count("*").alias("n_blocks")),
        item_key,
    )
    fanout_df = skew_join(
        fanout_df, tiles_df.groupBy(*group, "block").count(), [*group, "block"]
    )
    use_item_join = F.col("n_blocks") <= F.col("count")
    columns = [*block_pair_key, "item", "links"]
    by_item_df = skew_join(
        skew_join(fanout_df.filter(use_item_join), partner_items_df, item_key),
        tiles_df,
        block_pair_key,
        "left_semi",
    )
    by_partner_df = skew_join(
        fanout_df.filter(~use_item_join), tiles_df, [*group, "block"]
    )
    by_partner_df = skew_join(
        by_partner_df, partner_items_df, [*item_key, "partner"], "left_semi"
    )
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        by_item_df.select(*columns)
        .union(by_partner_df.select(*columns))
        .withColumns(tile_cols)
    )


def _apply_per_key(
    df: DataFrame, key: Sequence[str], func: Callable, result_schema: str
) -> DataFrame:
    def apply_with_key(key_values, table):
        result = func(table)
        for name, value in zip(key, key_values):
            result = result.append_column(name, pa.repeat(value, len(result)))
        return result

    schema = f"{df.select(*key).schema.toNullable().toDDL()}, {result_schema}"
    input_df = df.drop("popular", "partner", "links", "parts")
    return input_df.groupBy(*key).applyInArrow(apply_with_key, schema)


@dataclass(frozen=True)
class _PairCounts:
    """Sorted ``members``, with their shared-item and weight-product matrices stacked in ``totals``."""

    members: pa.StructArray
    totals: np.ndarray

    def row(self) -> pa.Table:
        member_list = pa.ListArray.from_arrays([0, len(self.members)], self.members)
        return pa.table({"members": member_list, "totals": [self.totals.tobytes()]})


def _factorize_members(members: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the sorted distinct members and each input element's index into them."""
    names = members.field("member")
    codes = pc.index_in(names, pc.unique(names).sort()).to_numpy()
    unique_idx = np.empty(codes.max() + 1, np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return members.take(unique_idx), codes


def _compute_pair_counts(cells: pa.Table, tile: TileSize) -> _PairCounts:
    member_structs = (
        cells.select(["member", "block", "items"]).to_struct_array().combine_chunks()
    )
    members, member_idx = _factorize_members(member_structs)
    item_codes = pc.index_in(cells["item"], pc.unique(cells["item"])).to_numpy()
    chunk_ids, item_idx = np.divmod(item_codes, tile.items)
    weights = cells["weight"].to_numpy()
    totals = np.zeros((2, len(members), len(members)), np.int64)
    for chunk_id in range(chunk_ids.max() + 1):
        row_idx = np.flatnonzero(chunk_ids == chunk_id)
        for total, values in zip(totals, (1, weights[row_idx])):
            matrix = np.zeros((item_idx[row_idx].max() + 1, len(members)), np.float32)
            matrix[item_idx[row_idx], member_idx[row_idx]] = values
            total += (matrix.T @ matrix).astype(np.int64)
    return _PairCounts(members, totals)


def _add(partial_counts: pa.Table) -> _PairCounts:
    member_lists = partial_counts["members"].combine_chunks()
    members, codes = _factorize_members(member_lists.flatten())
    totals = np.zeros((2, len(members), len(members)), np.int64)
    for member_idx, serialized in zip(
        np.split(codes, np.cumsum(member_lists.value_lengths())),
        partial_counts["totals"],
    ):
        matrices = np.frombuffer(serialized.as_buffer(), np.int64).reshape(
            2, len(member_idx), len(member_idx)
        )
        totals[:, member_idx[:, None], member_idx] += matrices
    return _PairCounts(members, totals)


def _select_pairs(
    tally: _PairCounts, at_least: int, closest: int | None, min_overlap: Fraction
) -> pa.Table:
    (shared, weighted), (names, blocks, item_counts) = (
        tally.totals,
        tally.members.flatten(),
    )
    item_counts = (
        shared.diagonal() if item_counts.null_count else item_counts.to_numpy()
    )
    # Pair members from different blocks only. In a single-block tile, pair all distinct members.
    labels = blocks.to_numpy() if len(blocks.unique()) > 1 else np.arange(len(names))
    union_size = item_counts[:, None] + item_counts - shared
    mask = (labels[:, None] != labels) & (shared >= at_least)
    mask &= shared * min_overlap.denominator >= union_size * min_overlap.numerator
    if closest:
        similarity = weighted / np.maximum(shared, 1)
        is_top_n = np.lexsort((-shared, -similarity, ~mask)).argsort() < closest
        mask &= is_top_n | is_top_n.T
    a, b = np.nonzero(np.triu(mask))
    member_cols = {"member_a": names.take(a), "member_b": names.take(b)}
    count_cols = {
        "items_a": item_counts[a],
        "items_b": item_counts[b],
        "shared": shared[a, b],
    }
    return pa.table({**member_cols, **count_cols, "weighted": weighted[a, b]})
