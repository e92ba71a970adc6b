"""Near-duplicate clustering by the weighted Jaccard similarity of word shingles.

Each text is represented as a bag (multiset) of shingles, and identical bags form one *node*. Two
nodes share an edge if their exact similarity meets the threshold, and clusters are the connected
components. Nodes whose BagMinHash signatures match in a band share an LSH bucket, whose *pivot* is
its node with the most collisions. Buckets with the same pivot form a *candidate group*. The result
is the same as comparing all pairs in each group, but those pairs are never materialized:

1. Every node is verified against the pivot, which resolves most groups.
2. In groups that still span several clusters, nodes with too little cross-cluster overlap are
   pruned.
3. The remaining nodes are compared in tiles of bounded size, skipping pairs within the group's
   largest cluster. Each tile returns only the clusters to merge.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    parent_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    sort_pairs,
)
from rotunda.llm.bag_minhash import compute_signatures
from rotunda.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    materialize_and_clean_up,
    select_keyed_texts,
    map_texts,
    temp_column_name,
)
from rotunda.llm.tallies import Entries, apply_with_totals, plan_batches
from rotunda.llm.words import scan_words
from rotunda.operators.graphs import label_with_min_reachable
from rotunda.operators.joins import broadcast_if_small, skew_join
from rotunda.operators.ranking import top_n_per_key
from rotunda.sinks.scratch import materialize

# Fixed cost added to each node's shingle count when sizing tiles, to bound the nodes per tile.
_NODE_COST = 500
_NODE_OVERHEAD = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection.

    With the default bands, the false negative rate is about 1 in 16,000 for pairs of similarity
    0.8, and 1 in four million at 0.85. Each side of a tile holds about ``tile_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    tile_shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``class_id`` and ``class_size`` for each row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the smallest ``doc_id`` in the cluster, and ``is_first`` marks that document.
    Ties are broken by text hash, and null ids sort last. A text shorter than a shingle counts as
    one shingle. Texts without words match only exact duplicates, with null treated as empty. Long
    texts are never truncated. Duplicate rows get identical results and each counts toward the
    cluster size. Other columns are ignored, and empty input gives an empty result.
    """
    compute_clusters = partial(_compute_clusters, select_keyed_texts(docs), similarity)
    return materialize_and_clean_up(
        docs.sparkSession, lambda: compute_clusters().drop("class_key")
    )


def assign_cluster_keys(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Map each distinct ``doc_key`` to ``class_key``, the key of its cluster's first document."""

    def compute_keys() -> DataFrame:
        return (
            _compute_clusters(select_keyed_texts(docs), similarity)
            .select("doc_key", "class_key")
            .distinct()
        )

    return materialize_and_clean_up(docs.sparkSession, compute_keys)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, even if that row is duplicated."""
    key_col = temp_column_name()
    copy_col = temp_column_name()
    representatives = (
        cluster_near_duplicates(docs, similarity)
        .filter("is_first")
        .groupBy("doc_key")
        .count()
    )
    representatives = materialize(representatives.toDF(key_col, copy_col))
    keyed = docs.withColumn(key_col, doc_key())
    deduplicated = skew_join(
        keyed, representatives.filter(F.col(copy_col) == 1), [key_col], "left_semi"
    )
    if not (duplicate_keys := representatives.filter(F.col(copy_col) > 1)).isEmpty():
        duplicates = skew_join(keyed, duplicate_keys, [key_col], "left_semi")
        order_by = [F.to_json(F.struct("*"))]
        deduplicated = deduplicated.union(
            top_n_per_key(duplicates, [key_col], order_by, 1, copy_col).drop(copy_col)
        )
    return deduplicated.drop(key_col)


def _compute_clusters(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = f"doc_key {DOC_KEY_TYPE}, node bigint, buckets array<bigint>"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, similarity), schema)
    )
    candidate_pairs = _assign_bucket_pivots(sketches)
    bags = _build_shingle_bags(candidate_pairs, sketches, texts, similarity)

    components = label_with_min_reachable(
        _verify_candidate_pairs(candidate_pairs, bags, similarity.threshold)
    )
    unresolved = materialize(
        _filter_multi_cluster_groups(_with_cluster(candidate_pairs, components))
    )
    if not unresolved.isEmpty():
        candidates = _filter_multi_cluster_groups(
            _prune_candidates(unresolved, bags, similarity.threshold)
        )
        merges = materialize(
            _compare_in_tiles(materialize(candidates), bags, similarity)
        )
        components = (
            components
            if merges.isEmpty()
            else label_with_min_reachable(components.union(merges))
        )

    clustered = _with_cluster(sketches.select("doc_key", "node"), components)
    sort_key = F.struct(F.col("doc_key.doc_id").isNull(), "doc_key")
    first_key = F.min(sort_key)["doc_key"].alias("first")
    clusters = clustered.groupBy("class").agg(
        first_key, F.count("*").alias("class_size")
    )
    return skew_join(clustered, clusters, ["class"]).select(
        "doc_key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("doc_key") == F.col("first")).alias("is_first"),
        "doc_key",
        F.col("first").alias("class_key"),
    )


def _count_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their frequencies, and the distinct count per text."""
    shingles, per_text = scan_words(texts).shingles(size)
    text_idx, shingles = sort_pairs(
        parent_row_indices(per_text), (shingles >> 15).view(np.int64)
    )
    starts, weights = find_runs(text_idx, shingles)
    per_text = np.bincount(text_idx[starts], minlength=len(texts))
    return mix64(shingles[starts].view(np.uint64)), weights, per_text


def _compute_sketches(similarity: SimilarityConfig, docs: pa.RecordBatch) -> dict:
    shingles, weights, per_text = _count_shingles(
        docs["text"], similarity.shingle_words
    )
    signatures = compute_signatures(
        shingles, weights, per_text, similarity.bands * similarity.band_size
    )
    buckets = mix64(np.arange(1, similarity.bands + 1, dtype=np.uint64))
    for band_values in np.hsplit(signatures[per_text > 0], similarity.band_size):
        buckets = mix64(buckets + band_values)
    bag_hash = row_sums(mix64(shingles + weights.view(np.uint64)), per_text).view(
        np.int64
    )
    return {
        "doc_key": docs["doc_key"],
        "node": np.where(
            per_text > 0, bag_hash, docs["doc_key"].field("text_hash").to_numpy()
        ),
        "buckets": to_list_array(
            buckets.view(np.int64).ravel(), (per_text > 0) * similarity.bands
        ),
    }


def _assign_bucket_pivots(sketches: DataFrame) -> DataFrame:
    """Pair each ``node`` with each of its buckets' ``pivot``, the node with the most collisions."""
    nodes = sketches.select("node", "buckets").distinct()
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    per_node = (
        skew_join(members, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(F.sum("count").alias("collisions"), F.collect_list("bucket").alias("own"))
    )
    members = materialize(per_node).select(
        "node", "collisions", F.explode("own").alias("bucket")
    )
    pivot = F.max(F.struct("collisions", "node"))["node"].alias("pivot")
    pivots = skew_join(members, members.groupBy("bucket").agg(pivot), ["bucket"])
    return materialize(
        pivots.select("node", "pivot").filter("node != pivot").distinct()
    )


def _build_shingle_bags(
    candidate_pairs: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build the ``bag`` of each candidate node, encoded as a set by numbering repeated shingles."""

    def to_bags(docs):
        shingles, weights, per_text = _count_shingles(
            docs["text"], similarity.shingle_words
        )
        numbered_shingles = np.repeat(shingles.view(np.int64), weights) + concat_ranges(
            0, weights
        )
        sizes = row_sums(weights, per_text)
        return {
            "node": docs["node"],
            "size": sizes,
            "bag": to_list_array(numbered_shingles, sizes),
        }

    nodes = candidate_pairs.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_sketches = skew_join(sketches, nodes, ["node"], "left_semi")
    representatives = broadcast_if_small(
        candidate_sketches.groupBy("node").agg(F.min("doc_key").alias("doc_key"))
    )
    node_texts = (
        skew_join(texts, representatives, ["doc_key"]).select("node", "text").distinct()
    )
    return materialize(
        map_texts(node_texts, to_bags, "node bigint, size bigint, bag array<bigint>")
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    pairs = skew_join(bags, broadcast_if_small(candidate_pairs), ["node"])
    pairs = skew_join(pairs, bags.toDF("pivot", "pivot_size", "pivot_bag"), ["pivot"])
    overlap = F.size(F.array_intersect("bag", "pivot_bag"))
    # Rearranges overlap / union >= threshold to intersect only once. The epsilon keeps exact ties.
    min_overlap = (F.col("size") + F.col("pivot_size")) * (
        threshold / (1 + threshold)
    ) - 1e-7
    return (
        pairs.filter(overlap >= min_overlap)
        .select("node", "pivot")
        .toDF("member", "other")
    )


def _with_cluster(df: DataFrame, components: DataFrame) -> DataFrame:
    labeled = skew_join(df, components.toDF("node", "class"), ["node"], "left")
    return labeled.withColumn("class", F.coalesce("class", "node"))


def _filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
    groups = members.groupBy("pivot").agg(
        (F.min("class") != F.max("class")).alias("is_mixed")
    )
    return skew_join(members, groups.filter("is_mixed"), ["pivot"], "left_semi")


def _prune_candidates(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Drop members that cannot reach the threshold with any other cluster's node in their group.

    Nodes in different clusters overlap only in ``public`` shingles, those found in more than one
    cluster. Their union is at least one node's ``size`` plus the larger of the other's private
    shingle count and its size minus the overlap, which gives an upper bound on their similarity.
    """
    nodes = skew_join(
        bags, broadcast_if_small(members.select("node", "class").distinct()), ["node"]
    )
    members = skew_join(
        members, materialize(_count_cross_cluster_shingles(nodes)), ["node"]
    )
    size, max_overlap = F.col("size"), F.col("public")
    min_aggs = F.min(size).alias("least_size"), F.min(size - max_overlap).alias(
        "least_private"
    )
    min_union = size + F.greatest("least_private", F.col("least_size") - max_overlap)
    with_bounds = skew_join(members, members.groupBy("pivot").agg(*min_aggs), ["pivot"])
    return with_bounds.filter(max_overlap / min_union >= threshold).select(
        "pivot", "node", "class", "size"
    )


def _count_cross_cluster_shingles(nodes: DataFrame) -> DataFrame:
    """Count each node's shingles that also occur in another cluster, as ``public``.

    A shingle is treated as private if the cluster ids of the nodes containing it sum to the number
    of those nodes times this node's cluster id.
    """
    n_batches, _ = plan_batches(nodes)

    def build_entries(batch: pa.Table) -> Entries:
        shingles, sizes = from_list_array(batch["bag"])
        cluster_ids = np.repeat(batch["class"].to_numpy(), sizes)
        return Entries(
            shingles,
            np.stack([np.ones_like(cluster_ids), cluster_ids], 1),
            shingles % n_batches,
        )

    def count_public(batch: pa.Table, totals: np.ndarray) -> pa.Table:
        sizes, (n_nodes, cluster_id_sum) = batch["size"].to_numpy(), totals.T
        is_public = cluster_id_sum != n_nodes * np.repeat(
            batch["class"].to_numpy(), sizes
        )
        return batch.select(["node", "size"]).append_column(
            "public", [row_sums(is_public, sizes)]
        )

    batched = nodes.withColumn("batch", F.pmod("node", F.lit(n_batches)))
    return apply_with_totals(
        batched, build_entries, count_public, "node bigint, size bigint, public bigint"
    )


def _compare_in_tiles(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs of clusters to merge, as ``member`` and ``other``.

    Each candidate group is partitioned into blocks: first those for its smaller (minor) clusters,
    then those for its largest (major) cluster. A tile pairs a minor block with any block.
    """
    load = (F.sum(F.col("size") + _NODE_COST) / similarity.tile_shingles).alias("load")
    minor_load = F.sum("load") - F.max("load")
    # Small minor clusters are cheap to replicate, so the major cluster can use smaller blocks.
    major_block_load = F.least(F.greatest(minor_load, F.lit(1 / 16)), F.lit(1))
    cluster_loads = members.groupBy("pivot", "class").agg(load)
    groups = cluster_loads.groupBy("pivot").agg(
        F.max(F.struct("load", "class"))["class"].alias("major"),
        F.ceil(minor_load).alias("n_minor"),
        F.ceil(F.max("load") / major_block_load).alias("n_major"),
    )
    is_major = F.col("class") == F.col("major")
    n_minor = F.col("n_minor")
    block = F.when(is_major, n_minor + F.pmod("node", "n_major")).otherwise(
        F.pmod("node", n_minor)
    )
    n_partners = F.when(is_major, n_minor).otherwise(n_minor + F.col("n_major"))
    assigned = skew_join(members, groups, ["pivot"]).select(
        "pivot", "node", "class", block.alias("block"), n_partners.alias("n_partners")
    )
    assigned = skew_join(bags, broadcast_if_small(assigned), ["node"])
    assigned = assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    )
    tiles = assigned.groupBy(
        "pivot", F.least("block", "partner"), F.greatest("block", "partner")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_cluster_merges(tile, similarity.threshold)

    return tiles.applyInArrow(compare_tile, "member bigint, other bigint")


def _find_cluster_merges(tile: pa.Table, threshold: float) -> pa.Table:
    block, partner, size = (
        tile[name].to_numpy() for name in ("block", "partner", "size")
    )
    sides = np.flatnonzero(block <= partner), np.flatnonzero(block >= partner)
    overlap = _compute_pairwise_overlaps(*from_list_array(tile["bag"]), *sides)
    union = size[sides[0], None] + size[sides[1]] - overlap
    left, right = np.nonzero(overlap / union >= threshold)
    clusters, cluster_idx = np.unique(tile["class"].to_numpy(), return_inverse=True)
    edges = np.stack([cluster_idx[sides[0][left]], cluster_idx[sides[1][right]]])
    root = np.arange(len(clusters))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_merged = root != np.arange(len(clusters))
    return pa.table({"member": clusters[is_merged], "other": clusters[root[is_merged]]})


def _compute_pairwise_overlaps(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Count the shingles shared by each pair of distinct ``left`` and ``right`` bags.

    Multiplies binary incidence matrices in chunks of ``_NODE_OVERHEAD`` shingles.
    """
    order = np.argsort(shingles)
    starts, counts = find_runs(shingles[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    bag_idx = parent_row_indices(sizes)[order]
    overlap = np.zeros((len(left), len(right)))
    for offset in range(0, len(starts), _NODE_OVERHEAD):
        chunk = slice(offset, offset + _NODE_OVERHEAD)
        incidence = np.zeros((len(sizes), len(counts[chunk])), np.float32)
        incidence[
            bag_idx[concat_ranges(starts[chunk], counts[chunk])],
            parent_row_indices(counts[chunk]),
        ] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap
