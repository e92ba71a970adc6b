"""Graph algorithms that run on many independent graphs, one per group.

Each graph is bipartite, given as links from a ``member`` to an ``item``. Members that share an item
are neighbors. The algorithms traverse through items to avoid enumerating all member pairs per item.
Links are read more than once, so callers should materialize them.

Each distributed iteration costs several shuffles, so a graph small enough for one task is solved
locally in a single pass. Larger graphs use iterative joins and aggregations, checkpointed to shared
scratch space. Both paths run to convergence.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rotunda.operators.groups import dispatch_by_group_size, apply_per_group
from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize, new_scratch_folder

# Items with at most this many leaders can be expanded into direct follower-to-leader edges.
MAX_PAIRWISE_LEADERS = 4
# Distributed PageRank checkpoints its scores to shared scratch space after this many iterations.
STEPS_PER_CHECKPOINT = 12
# A node with more outgoing edges than this has them split across relay nodes to limit skew.
EDGES_PER_NODE = 100_000


def connected_components(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Label each ``member`` with its ``component``, the smallest member ID reachable from it."""

    def solve(members, member_idx, item_idx):
        # Union-find: treat each link as an edge to one representative member of its item. Attach
        # roots to smaller neighboring roots and compress paths until both endpoints of every edge
        # share a root.
        representative = np.empty(item_idx.max() + 1, member_idx.dtype)
        representative[item_idx] = member_idx
        endpoints = np.stack([member_idx, representative[item_idx]])
        root = np.arange(len(members))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return {"member": members, "component": members.take(root)}

    member_type = dict(links.dtypes)["member"]
    return dispatch_by_group_size(
        links.select(*group, "member", "item"),
        group,
        lambda df: apply_per_group(
            df, group, [], solve, f"member {member_type}, component {member_type}"
        ),
        lambda df: _contract_to_stars(df, group),
    )


def _contract_to_stars(links: DataFrame, group: Sequence[str]) -> DataFrame:
    member_key = [*group, "member"]
    item_key = [*group, "item"]
    edges = skew_join(
        links, links.groupBy(*item_key).agg(F.min("member").alias("other")), item_key
    )
    all_members = (
        links.select(*member_key)
        .distinct()
        .join(label_with_min_reachable(edges, group), member_key, "left")
    )
    return all_members.select(
        *member_key, F.coalesce("other", "member").alias("component")
    )


def label_with_min_reachable(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Contract ``member``-``other`` edges into one star per connected component.

    Returns one row for every member except the smallest in each component, with that smallest
    member as ``other``. Alternates large-star and small-star steps, which halves long chains. See
    Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
    """
    member = F.col("member")
    other = F.col("other")
    min_neighbor = F.col("least")
    member_key = [*group, "member"]

    def symmetrize(edges: DataFrame) -> DataFrame:
        return edges.union(edges.select(*group, other, member))

    def aggregate_neighbors(edges: DataFrame) -> DataFrame:
        return edges.groupBy(*member_key).agg(
            F.min(other).alias("least"), F.count("*").alias("degree")
        )

    def with_min_neighbor(edges: DataFrame) -> DataFrame:
        return skew_join(edges, aggregate_neighbors(edges), member_key)

    endpoints = F.greatest(member, other).alias("member"), F.least(member, other).alias(
        "other"
    )
    edges_to_smaller = materialize(
        edges.filter(member != other).select(*group, *endpoints).distinct()
    )
    is_unconverged = (F.col("degree") > 1) & (min_neighbor < member)
    while (
        not aggregate_neighbors(symmetrize(edges_to_smaller))
        .filter(is_unconverged)
        .isEmpty()
    ):
        edges_to_larger = with_min_neighbor(symmetrize(edges_to_smaller)).filter(
            other > member
        )
        edges_to_smaller = edges_to_larger.select(
            *group, other.alias("member"), F.least(member, min_neighbor).alias("other")
        )
        new_member = (
            F.when(other == min_neighbor, member).otherwise(other).alias("member")
        )
        edges_to_smaller = materialize(
            with_min_neighbor(edges_to_smaller)
            .select(*group, new_member, min_neighbor.alias("other"))
            .distinct()
        )
    return edges_to_smaller


def hops_from_sources(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the minimum number of ``hops`` from any source to each reachable ``member``.

    The ``is_source`` column of each link indicates whether its member is a source.
    """

    def solve(members, member_idx, item_idx, is_source):
        hops = np.full(len(members), -1, np.int32)
        visited_items = np.zeros(item_idx.max() + 1, bool)
        frontier, depth = member_idx[is_source], 0
        while len(frontier):
            hops[frontier] = depth
            visited_items[item_idx[hops[member_idx] == depth]] = True
            is_unvisited = hops[member_idx] < 0
            member_idx = member_idx[is_unvisited]
            item_idx = item_idx[is_unvisited]
            frontier = member_idx[visited_items[item_idx]]
            depth = depth + 1
        return {"member": members.filter(hops >= 0), "hops": hops[hops >= 0]}

    return dispatch_by_group_size(
        links.select(*group, "member", "item", "is_source"),
        group,
        lambda df: apply_per_group(
            df, group, ["is_source"], solve, "member string, hops int"
        ),
        lambda df: _breadth_first_search(df, group),
    )


def _breadth_first_search(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Run a distributed BFS, writing only the newly visited members at each level.

    Links of visited members are pruned once there are enough to justify a rewrite. A level's
    neighbors lie in the previous, current or next level, so only the last two frontiers are needed
    to identify unvisited members.
    """
    spark = links.sparkSession
    member_key = [*group, "member"]
    item_key = [*group, "item"]
    scratch_dir = new_scratch_folder(spark)
    next_frontier = links.filter("is_source").select(*member_key).distinct()
    prev_frontier = next_frontier.limit(0)
    num_remaining = links.select(*member_key).distinct().count()
    num_prunable = 0
    visited_reader = spark.read.schema(
        next_frontier.withColumn("hops", F.lit(0)).schema
    )
    for hops in count():
        observation = Observation()
        next_frontier.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{scratch_dir}/hops={hops}"
        )
        if not observation.get["rows"]:
            return visited_reader.parquet(scratch_dir)
        frontier = spark.read.schema(next_frontier.schema).parquet(
            f"{scratch_dir}/hops={hops}"
        )
        frontier_items = (
            skew_join(links, frontier, member_key, "left_semi")
            .select(*item_key)
            .distinct()
        )
        num_prunable += observation.get["rows"]
        if 4 * num_prunable >= num_remaining:
            links = materialize(
                skew_join(
                    links, visited_reader.parquet(scratch_dir), member_key, "left_anti"
                )
            )
            num_remaining = num_remaining - num_prunable
            num_prunable = 0
        next_frontier = (
            skew_join(links, frontier_items, item_key, "left_semi")
            .select(*member_key)
            .distinct()
        )
        next_frontier = next_frontier.join(
            frontier.union(prev_frontier), member_key, "left_anti"
        )
        prev_frontier = frontier


def pagerank(
    links: DataFrame,
    group: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Compute each ``member``'s ``pagerank``, normalized to sum to 1 per group.

    Links must be distinct, and ``leads`` indicates whether the member leads or follows the item.
    Each item contributes an edge of weight 1 from each of its followers to each of its leaders.

    Teleportation is uniform, including from dangling nodes, so the mass lost at those nodes scales
    all scores equally and is restored by the final normalization. Scores start at 1 and are
    propagated until no relative change exceeds ``tolerance``.
    """

    def solve(members, member_idx, item_idx, is_leader, follow_count):
        out_weight = np.bincount(
            member_idx, follow_count * np.bincount(item_idx, is_leader)[item_idx]
        )
        link_weight = damping * follow_count / np.maximum(out_weight, 1)[member_idx]
        scores, prev_scores = np.ones(len(members)), 0
        while np.abs(1 - prev_scores / scores).max() > tolerance:
            item_inflow = np.bincount(item_idx, link_weight * scores[member_idx])
            scores, prev_scores = (
                1
                - damping
                + np.bincount(member_idx, is_leader * item_inflow[item_idx]),
                scores,
            )
        return {"member": members, "pagerank": scores / scores.sum()}

    def run_local(df: DataFrame) -> DataFrame:
        output_schema = "member string, pagerank double"
        return apply_per_group(df, group, ["leads", "times"], solve, output_schema)

    def merge_items_and_dispatch(df: DataFrame) -> DataFrame:
        run_distributed = partial(
            _run_power_iteration, group=group, damping=damping, tolerance=tolerance
        )
        merged_links = materialize(_merge_items_by_leader(df, group))
        return dispatch_by_group_size(merged_links, group, run_local, run_distributed)

    initial_follow_count = (~F.col("leads")).cast("bigint").alias("times")
    weighted_links = links.select(
        *group, "member", "item", "leads", initial_follow_count
    )
    return dispatch_by_group_size(
        weighted_links, group, run_local, merge_items_and_dispatch
    )


def _merge_items_by_leader(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge each leader's items into one item, summing the follow counts in ``times``.

    The graph is equivalent, but its size depends on the number of members rather than items. Items
    with many leaders are left unmerged, since every follower would be duplicated for each leader.
    """
    item_key = [*group, "item"]
    leading = links.filter("leads")
    leader_item_id = F.when(
        F.col("count") <= MAX_PAIRWISE_LEADERS, F.concat(F.lit("leader "), "member")
    )
    merged_item_id = leader_item_id.otherwise(
        F.concat(F.lit("item "), F.col("item").cast("string"))
    )
    leading = skew_join(
        leading, leading.groupBy(*item_key).count(), item_key
    ).withColumn("pool", merged_item_id)
    item_mapping = leading.select(*item_key, "pool").distinct()
    following = skew_join(links.filter(~F.col("leads")), item_mapping, item_key, "left")
    merged_links = leading.unionByName(following, allowMissingColumns=True)
    merged_links = merged_links.withColumn(
        "item", F.coalesce("pool", F.lit("no leader"))
    )
    return merged_links.groupBy(*group, "member", "item", "leads").agg(
        F.sum("times").alias("times")
    )


def _run_power_iteration(
    links: DataFrame, group: Sequence[str], damping: float, tolerance: float
) -> DataFrame:
    """Propagate scores over cached, pre-partitioned edges so each iteration costs one shuffle."""
    node_key = [*group, "node"]
    materialized_edges = materialize(_build_transition_edges(links, group, damping))
    edges = (
        materialized_edges.repartition(*node_key)
        .sortWithinPartitions(*node_key)
        .persist()
    )
    scores = materialized_edges.filter(F.col("node") == F.col("target")).select(
        *node_key, F.lit(1.0).alias("score")
    )
    propagated_score = F.sum(F.col("share") * F.col("score") + F.col("base")).alias(
        "score"
    )
    for checkpoint_idx in count():
        next_scores = scores
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = edges.hint("merge").join(next_scores, node_key)
            next_scores = contributions.groupBy(
                *group, F.col("target").alias("node")
            ).agg(propagated_score)
        joined_scores = next_scores.join(
            scores.withColumnRenamed("score", "earlier"), node_key
        )
        # The slowest error terms decay by exactly the damping factor, so they can be extrapolated
        # away once the others have decayed. See Haveliwala et al., "Computing PageRank using Power
        # Extrapolation", 2003.
        error_decay = damping ** STEPS_PER_CHECKPOINT if checkpoint_idx in (2, 4) else 0
        extrapolated_score = (F.col("score") - error_decay * F.col("earlier")) / (
            1 - error_decay
        )
        observation = Observation()
        relative_change = F.abs(1 - F.try_divide("earlier", "score"))
        joined_scores = joined_scores.observe(
            observation, F.max(relative_change).alias("most")
        )
        scores = materialize(
            joined_scores.select(*node_key, extrapolated_score.alias("score"))
        )
        if observation.get["most"] <= tolerance * STEPS_PER_CHECKPOINT:
            break
    edges.unpersist()
    member_scores = scores.filter(F.col("node").startswith("m"))
    totals = member_scores.groupBy(*group).agg(F.sum("score").alias("total"))
    member = F.substr("node", F.lit(2)).alias("member")
    rank = F.col("score") / F.col("total")
    return skew_join(member_scores, totals, group).select(
        *group, member, rank.alias("pagerank")
    )


def _build_transition_edges(
    links: DataFrame, group: Sequence[str], damping: float
) -> DataFrame:
    """Build the edges along which a ``node`` passes a ``share`` of its score to a ``target``.

    Node IDs are prefixed by type: members (m), items with multiple leaders (i), and relays (r),
    each of which handles a bounded subset of a high-degree node's edges. Every node also has a
    self-loop that contributes its ``base`` score.
    """
    member_key = [*group, "member"]
    item_key = [*group, "item"]
    node_key = [*group, "node"]
    member_node = F.concat(F.lit("m"), "member")
    item_node = F.concat(F.lit("i"), "item")
    leading = links.filter("leads")
    leader_stats = leading.groupBy(*item_key).agg(
        F.count("*").alias("count"), F.min(member_node).alias("sole")
    )
    following = skew_join(links.filter(~F.col("leads")), leader_stats, item_key)
    out_weight = F.sum(F.col("times") * F.col("count")).alias("out_weight")
    following = skew_join(
        following, following.groupBy(*member_key).agg(out_weight), member_key
    )
    target = F.when(F.col("count") == 1, F.col("sole")).otherwise(item_node)
    edge_weight = damping * F.col("times") / F.col("out_weight")
    follower_edges = following.select(*group, member_node, target, edge_weight)
    multi_leader_links = skew_join(
        leading, leader_stats.filter(F.col("count") > 1), item_key, "left_semi"
    )
    edges = follower_edges.union(
        multi_leader_links.select(*group, item_node, member_node, F.lit(1.0))
    )
    edges = materialize(edges.toDF(*node_key, "target", "share"))

    relay_counts = edges.groupBy(*node_key).agg(
        F.ceil(F.count("*") / EDGES_PER_NODE).alias("relays")
    )
    relay_node = F.concat_ws(
        " ", F.lit("r"), F.pmod(F.xxhash64("target"), "relays"), "node"
    )
    direct_edge = F.array(F.struct("node", "target", "share"))
    edge_to_relay = F.struct(
        "node", relay_node.alias("target"), F.lit(1.0).alias("share")
    )
    routed_edges = F.array(
        edge_to_relay, F.struct(relay_node.alias("node"), "target", "share")
    )
    routed_edges = F.inline(
        F.when(F.col("relays") > 1, routed_edges).otherwise(direct_edge)
    )
    share = (
        F.when(F.col("target").startswith("r"), 1.0)
        .otherwise(F.sum("share"))
        .alias("share")
    )
    edges = (
        skew_join(edges, relay_counts, node_key)
        .select(*group, routed_edges)
        .groupBy(*node_key, "target")
        .agg(share)
    )

    nodes = edges.select(*node_key).union(links.select(*group, member_node)).distinct()
    base_score = F.when(F.col("node").startswith("m"), 1 - damping).otherwise(0.0)
    return edges.withColumn("base", F.lit(0.0)).union(
        nodes.select(*node_key, "node", F.lit(0.0), base_score)
    )


def count_distinct_followers(
    links: DataFrame, group: Sequence[str], hot_item_threshold: int = 16
) -> DataFrame:
    """Count the distinct ``followers`` across all items that each ``member`` leads.

    Leader-follower pairs are enumerated only for items with at most ``hot_item_threshold`` leaders
    or at most that many followers. Followers of the remaining hot items are counted without
    enumerating the pairs.
    """
    member_key = [*group, "member"]
    item_key = [*group, "item"]
    smaller_side_count = F.least(
        F.count_if("leads"), F.count_if(~F.col("leads"))
    ).alias("fewer")
    hot_items = (
        links.groupBy(*item_key)
        .agg(smaller_side_count)
        .filter(F.col("fewer") > hot_item_threshold)
    )

    def split_by_role(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        following = df.filter(~F.col("leads")).select(
            *item_key, F.col("member").alias("follower")
        )
        return df.filter("leads").select(*member_key, "item"), following

    def build_pairs(df: DataFrame) -> DataFrame:
        leading, following = split_by_role(df)
        return (
            skew_join(following, leading, item_key)
            .select(*member_key, "follower")
            .distinct()
        )

    if hot_items.isEmpty():
        return (
            build_pairs(links).groupBy(*member_key).agg(F.count("*").alias("followers"))
        )
    hot_items = materialize(hot_items)
    pairs = materialize(build_pairs(skew_join(links, hot_items, item_key, "left_anti")))
    leading, following = split_by_role(
        materialize(skew_join(links, hot_items, item_key, "left_semi"))
    )
    duplicate_pairs = skew_join(
        skew_join(pairs, leading, member_key),
        following,
        [*item_key, "follower"],
        "left_semi",
    )
    extra_counts = skew_join(
        pairs, duplicate_pairs, [*member_key, "follower"], "left_anti"
    ).select(*member_key, F.lit(1))
    counts = _count_followers_on_hot_items(leading, following, group).union(
        extra_counts
    )
    return counts.groupBy(*member_key).agg(F.sum("followers").alias("followers"))


def _count_followers_on_hot_items(
    leading: DataFrame, following: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Count followers by joining equivalence classes of members with identical item sets."""

    def group_by_item_set(
        df: DataFrame, member_col: str, class_col: str
    ) -> tuple[DataFrame, DataFrame]:
        item_set_hash = F.concat_ws(
            " ", *(F.bit_xor(F.xxhash64("item", F.lit(salt))) for salt in (0, 1))
        )
        member_classes = materialize(
            df.groupBy(*group, member_col).agg(item_set_hash.alias(class_col))
        )
        class_items = skew_join(df, member_classes, [*group, member_col]).groupBy(
            *group, class_col, "item"
        )
        return member_classes, class_items.agg(F.count("*").alias(f"{class_col}_size"))

    leader_classes, leader_items = group_by_item_set(leading, "member", "leaders")
    _, follower_items = group_by_item_set(following, "follower", "audience")
    class_pairs = (
        skew_join(follower_items, leader_items, [*group, "item"])
        .drop("item")
        .distinct()
    )
    follower_counts = class_pairs.groupBy(*group, "leaders").agg(
        F.sum("audience_size").alias("followers")
    )
    return skew_join(leader_classes, follower_counts, [*group, "leaders"]).select(
        *group, "member", "followers"
    )
