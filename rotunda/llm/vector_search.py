"""Exact top-k maximum inner product search using norm-bucketed retrieval.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product",
2015. Spark partitions the vectors into shards by descending norm. An initial search of the
highest-norm vectors gives each query a score threshold. Queries are then routed, in blocks, only to
shards whose norms are large enough to reach that threshold. Each task splits its shard into buckets
and converts the threshold to a minimum cosine, which determines whether a bucket is skipped, pruned
by coordinates or pruned by norm. The remaining candidates are verified by exact inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    find_runs,
)
from rotunda.operators.ranking import top_n_per_key
from rotunda.sinks.scratch import materialize

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
SEED_ROWS = 2_048

# Norms within this ratio form a band. Vectors of 64-bit integers span at most about 1,000 bands.
_NORM_BAND_RATIO = 1.05
_BUCKET_RATIO, _BUCKET_ROWS = 0.9, (32, 1_024)
# At or above this minimum cosine, coordinate ranges are narrow enough to outperform a matrix product.
_COORDINATE_PRUNING_MIN_COSINE = 0.95
_FOCUS_COORDINATES = 4
_BOUND_TOLERANCE = 1e-6
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_MATCH_SCHEMA = "row_hash bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is not a finite number."""

    def quantize_component(x):
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed_rows: int = SEED_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Vectors with
    the query's own id are excluded, and ties are broken by the smaller id. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded. Queries are deduplicated, but
    candidates are not. Scores saturate at the 64-bit integer limits.
    """
    vectors = materialize(_prepare_vectors(vectors))
    queries = materialize(_prepare_vectors(queries).distinct())
    bands = _Bands.of(vectors, shard_rows)
    seeds = vectors.orderBy(F.desc("norm"), "vec_id").limit(seed_rows).toArrow()
    n_blocks = max(1, ceil(queries.count() / block_rows))

    def route_queries(block: pa.Table) -> pa.Table:
        query_vectors = _Vectors.of(block)
        thresholds = _search_top_k(
            query_vectors, _Vectors.of(seeds), np.full(len(block), _LOWEST), k
        ).to_beat
        min_norm = (
            _to_pruning_bound(thresholds)
            / np.maximum(query_vectors.norms, _BOUND_TOLERANCE)
            / (1 + _BOUND_TOLERANCE)
        )
        routed = block.append_column("to_beat", pa.array(thresholds))
        return routed.append_column(
            "n_shards", pa.array(bands.shards_reaching(min_norm))
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_vectors = _Vectors.of(block)
        top_k = _search_top_k(
            query_vectors, _Vectors.of(shard), block["to_beat"].to_numpy().copy(), k
        )
        matches = {
            "query_id": query_vectors.ids[top_k.query],
            "vec_id": top_k.ids,
            "score": top_k.scores,
        }
        return pa.table({"row_hash": block["row_hash"].take(top_k.query), **matches})

    blocks_df = queries.withColumn("block", F.pmod("row_hash", F.lit(n_blocks)))
    routed_schema = f"{blocks_df.schema.toDDL()}, to_beat bigint, n_shards bigint"
    blocks_df = (
        blocks_df.groupBy("block")
        .applyInArrow(route_queries, routed_schema)
        .filter("n_shards > 0")
    )
    blocks_df = blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    shards_df = vectors.withColumn("shard", bands.shard_of_row())
    shards_df = shards_df.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)"))
    )
    cogrouped = blocks_df.groupBy("shard", "block").cogroup(
        shards_df.groupBy("shard", "block")
    )
    matches_df = cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)
    ranked_df = top_n_per_key(
        matches_df, ["query_id", "row_hash"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    derived_columns = {
        "norm": F.sqrt(squared_norm),
        "row_hash": F.xxhash64("vec_id", "vector"),
    }
    return typed_df.withColumns(derived_columns).na.drop()


def _norm_band() -> Column:
    return F.floor(F.log(_NORM_BAND_RATIO, F.col("norm") + 1)).cast("int")


@dataclass(frozen=True)
class _Bands:
    """Layout of the vectors, ordered by descending norm band and partitioned into shards.

    Band ``n`` ends at row offset ``ends[n]``. ``longest[n]`` is the maximum norm in bands 0 to ``n``.
    """

    ends: np.ndarray
    longest: np.ndarray
    shard_rows: int

    @classmethod
    def of(cls, vectors: DataFrame, shard_rows: int) -> "_Bands":
        band_stats = (
            vectors.groupBy(_norm_band()).agg(F.count("*"), F.max("norm")).collect()
        )
        n_bands = max((band for band, _, _ in band_stats), default=0) + 1
        sizes = np.zeros(n_bands, np.int64)
        max_norms = np.zeros(n_bands)
        for band, size, norm in band_stats:
            sizes[band], max_norms[band] = size, norm
        return cls(
            lengths_to_offsets(sizes[::-1])[::-1],
            np.maximum.accumulate(max_norms),
            shard_rows,
        )

    def shard_of_row(self) -> Column:
        """Assign a shard from a pseudorandom position in the band, which also spreads duplicates."""
        ends = F.lit(self.ends.tolist()).cast("array<bigint>")
        start = ends[_norm_band() + 1]
        end = ends[_norm_band()]
        salted_hash = F.xxhash64("row_hash", F.monotonically_increasing_id())
        return F.floor((start + F.pmod(salted_hash, end - start)) / self.shard_rows)

    def shards_reaching(self, min_norms: np.ndarray) -> np.ndarray:
        """Return how many leading shards cover all vectors with at least each given norm."""
        return -(
            -self.ends[np.searchsorted(self.longest, min_norms)] // self.shard_rows
        )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Vectors":
        flat_values, lengths = from_list_array(rows["vector"])
        values = np.zeros((len(rows), lengths.max(initial=1)), np.int64)
        values[np.arange(values.shape[1]) < lengths[:, None]] = flat_values
        return cls(rows["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1))

    def __getitem__(self, index) -> "_Vectors":
        return _Vectors(self.ids[index], self.values[index], self.norms[index])

    def widened(self, width: int, kind: type) -> "_Vectors":
        values = np.pad(self.values, [(0, 0), (0, width - self.values.shape[1])])
        return _Vectors(self.ids, values.astype(kind), self.norms)

    def directions(self) -> np.ndarray:
        return self.values.astype(float) / np.maximum(self.norms, 1)[:, None]


class _TopK:
    """Running top ``k`` per query, with the score threshold and tie-breaking id for new candidates."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.k = k
        self.to_beat = thresholds
        self.id_to_beat = np.full(len(thresholds), _HIGHEST)
        self.query, self.ids, self.scores = np.empty((3, 0), np.int64)

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        wins_tie = (scores == self.to_beat[query]) & (ids <= self.id_to_beat[query])
        candidates = np.stack([query, ids, scores])[
            :, wins_tie | (scores > self.to_beat[query])
        ]
        merged = np.hstack([np.stack([self.query, self.ids, self.scores]), candidates])
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        rank = concat_ranges(1, find_runs(merged[0])[1])
        self.query, self.ids, self.scores = merged[:, rank <= self.k]
        query, self.id_to_beat[query], self.to_beat[query] = merged[:, rank == self.k]


def _search_top_k(
    queries: _Vectors, probes: _Vectors, thresholds: np.ndarray, k: int
) -> _TopK:
    # Doubles represent integers exactly below 2**53; use Python integers for larger products.
    dtype = (
        float
        if queries.norms.max(initial=0) * probes.norms.max(initial=0) < 2**52
        else object
    )
    width = max(queries.values.shape[1], probes.values.shape[1])
    queries = queries.widened(width, dtype)
    top_k = _TopK(thresholds, k)
    for bucket in _iter_norm_buckets(probes):
        bound = _to_pruning_bound(top_k.to_beat)
        max_score = queries.norms * bucket.norms[0] * (1 + _BOUND_TOLERANCE)
        active = np.flatnonzero(max_score >= bound)
        if not len(active):
            break
        bucket = bucket.widened(width, dtype)
        cosine = bound / np.maximum(max_score, _BOUND_TOLERANCE)
        use_coordinates = cosine[active] >= _COORDINATE_PRUNING_MIN_COSINE
        strategies = {
            _by_coordinates: active[use_coordinates],
            _by_length: active[~use_coordinates],
        }
        for prune, subset in strategies.items():
            if len(subset):
                query_idx, probe_idx, scores = prune(
                    queries[subset], bucket, cosine[subset], bound[subset]
                )
                not_self = queries.ids[subset[query_idx]] != bucket.ids[probe_idx]
                scores = np.clip(scores[not_self], _LOWEST, _HIGHEST).astype(np.int64)
                top_k.offer(
                    subset[query_idx[not_self]], bucket.ids[probe_idx[not_self]], scores
                )
    return top_k


def _to_pruning_bound(thresholds: np.ndarray) -> np.ndarray:
    return np.where(
        thresholds == _LOWEST,
        -np.inf,
        thresholds - _BOUND_TOLERANCE * np.abs(thresholds.astype(float)),
    )


def _iter_norm_buckets(probes: _Vectors) -> Iterator[_Vectors]:
    """Yield buckets of vectors with similar norms, in descending norm order."""
    order = np.lexsort((probes.ids, -probes.norms))
    negated_norms, start = -probes.norms[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_RATIO, "right"
            )
            - start
        )
        stop = start + np.clip(n_similar, *_BUCKET_ROWS)
        yield probes[order[start:stop]]
        start = stop


def _by_length(
    queries: _Vectors, bucket: _Vectors, cosine: np.ndarray, bound: np.ndarray
):
    """Prune by norm, scoring only the leading vectors that could reach some query's bound."""
    n_candidates = np.count_nonzero(
        bucket.norms >= max(cosine.min(), 0) * bucket.norms[0]
    )
    products = queries.values @ bucket.values[:n_candidates].T
    query_idx, probe_idx = np.nonzero(products >= bound[:, None])
    return query_idx, probe_idx, products[query_idx, probe_idx]


def _by_coordinates(
    queries: _Vectors, bucket: _Vectors, cosine: np.ndarray, bound: np.ndarray
):
    """Prune by direction, scoring only vectors that are close to a query in its largest coordinates.

    The angle between two directions is at least the difference between their angles to any axis.
    """
    query_dirs = queries.directions()
    probe_dirs = bucket.directions()
    focus = np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES]
    angle = np.arccos(np.clip(np.take_along_axis(query_dirs, focus, axis=1), -1, 1))
    max_angle = np.arccos(np.minimum(cosine, 1))[:, None]
    low = np.cos(np.minimum(angle + max_angle, np.pi)) - _BOUND_TOLERANCE
    high = np.cos(np.maximum(angle - max_angle, 0)) + _BOUND_TOLERANCE

    # One sorted list per coordinate, offset into disjoint ranges so one binary search covers all.
    order = np.argsort(probe_dirs.T, axis=1)
    sorted_coords = (
        np.take_along_axis(probe_dirs.T, order, axis=1)
        + 4 * np.arange(len(order))[:, None]
    )
    first, stop = np.searchsorted(
        sorted_coords.ravel(), [low[:, 0], high[:, 0]] + 4 * focus[:, 0]
    )
    query_idx = parent_row_indices(stop - first)
    probe_idx = order.ravel()[concat_ranges(first, stop - first)]
    for column in range(1, focus.shape[1]):
        value = probe_dirs[probe_idx, focus[query_idx, column]]
        feasible = (low[query_idx, column] <= value) & (
            value <= high[query_idx, column]
        )
        query_idx = query_idx[feasible]
        probe_idx = probe_idx[feasible]
    products = np.empty(len(query_idx), queries.values.dtype)
    for start, count in zip(*find_runs(query_idx)):
        run = slice(start, start + count)
        products[run] = bucket.values[probe_idx[run]] @ queries.values[query_idx[start]]
    meets_bound = products >= bound[query_idx]
    return query_idx[meets_bound], probe_idx[meets_bound], products[meets_bound]
