"""Community detection on a bipartite member-item graph by modularity maximization.

Modularity is the link weight within communities minus the weight expected from the weighted
degrees of their members and items. Members and items are alternately assigned to the community
with the highest gain (Barber, "Modularity and Community Detection in Bipartite Networks", 2007).
Each iteration also merges communities where that increases modularity, so the number of
communities is not fixed in advance. No step decreases modularity, so the algorithm terminates.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import top_n_per_key
from rotunda.sinks.scratch import materialize


def bipartite_communities(
    links: DataFrame, resolution: float = 1.0, tolerance: float = 1e-4
) -> DataFrame:
    """Assign each ``member`` to a ``community``.

    ``links`` must hold distinct ``member``-``item`` pairs with an integer ``weight``. Each
    community is labeled with an item ID. Iteration stops when no communities merge and modularity,
    which is at most 1, improves by less than ``tolerance``.
    """
    total_weight = links.agg(F.sum("weight")).first()[0] or 1
    null_model_scale = resolution / total_weight
    degrees = {
        side: materialize(links.groupBy(side).agg(F.sum("weight").alias("degree")))
        for side in ("member", "item")
    }

    def assign_communities(side: str, other_side: DataFrame) -> tuple[DataFrame, float]:
        """Return the best community for each node on ``side``, and the resulting modularity."""
        candidates = (
            skew_join(links, other_side, other_side.columns[:1])
            .groupBy(side, "community")
            .sum("weight")
        )
        candidates = skew_join(
            skew_join(candidates, degrees[side], [side]),
            _sum_community_degrees(other_side, "mass"),
            ["community"],
        )
        gain = F.col("sum(weight)") - null_model_scale * F.col("degree") * F.col("mass")
        best = top_n_per_key(candidates, [side], [gain.desc(), "community"], 1)
        observation = Observation()
        best = best.observe(observation, F.sum(gain).alias("gain")).select(
            side, "degree", "community"
        )
        return materialize(best), (observation.get["gain"] or 0) / total_weight

    members, prev_modularity = assign_communities(
        "member", degrees["item"].withColumn("community", F.col("item"))
    )
    while True:
        items, _ = assign_communities("item", members)
        merges = materialize(_select_merges(links, members, items, null_model_scale))
        merged = skew_join(items, merges, ["community"], "left")
        items = merged.select(
            "item", "degree", F.coalesce("into", "community").alias("community")
        )
        members, modularity = assign_communities("member", items)
        if modularity - prev_modularity < tolerance and merges.isEmpty():
            return members.drop("degree")
        prev_modularity = modularity


def _sum_community_degrees(nodes: DataFrame, output_col: str) -> DataFrame:
    return nodes.groupBy("community").agg(
        F.sum("degree").cast("double").alias(output_col)
    )


def _select_merges(
    links: DataFrame, members: DataFrame, items: DataFrame, null_model_scale: float
) -> DataFrame:
    """Select merges (source ``community``, target ``into``) that jointly increase modularity.

    A community proposes a merge into its highest-gain neighbor if that target is larger and has no
    proposal of its own. Each target accepts its best proposal, plus any whose gain exceeds the
    penalty of also merging with all the other communities proposing to that target.
    """
    community_degrees = _sum_community_degrees(members, "members").join(
        _sum_community_degrees(items, "items"), "community"
    )
    labeled_links = skew_join(links, members.drop("degree"), ["member"])
    labeled_links = skew_join(
        labeled_links, items.select("item", F.col("community").alias("into")), ["item"]
    )
    both_directions = F.stack(F.lit(2), "community", "into", "into", "community")
    cross_links = labeled_links.filter(F.col("community") != F.col("into"))
    cross_links = cross_links.select(
        both_directions.alias("community", "into"), "weight"
    )
    pairs = skew_join(
        cross_links.groupBy("community", "into").sum("weight"),
        community_degrees,
        ["community"],
    )
    pairs = skew_join(
        pairs, community_degrees.toDF("into", "their_members", "their_items"), ["into"]
    )

    def expected_weight(other_member_degree, other_item_degree):
        return null_model_scale * (
            F.col("members") * other_item_degree + F.col("items") * other_member_degree
        )

    gain = F.col("sum(weight)") - expected_weight(
        F.col("their_members"), F.col("their_items")
    )
    source_size = F.expr("(members + items AS mass, community AS name)")
    target_size = F.expr("(their_members + their_items AS mass, `into` AS name)")
    candidates = pairs.withColumn("gain", gain).filter(F.col("gain") >= 1)
    best = top_n_per_key(
        candidates, ["community"], [F.desc("gain"), target_size.desc()], 1
    )
    proposals = materialize(best.filter(target_size > source_size))
    proposals = skew_join(
        proposals, proposals.select("community").toDF("into"), ["into"], "left_anti"
    )
    target_stats = proposals.groupBy("into").agg(
        F.sum("members").alias("all_members"),
        F.sum("items").alias("all_items"),
        F.max(F.struct("gain", "community")).alias("first"),
    )
    proposals = skew_join(proposals, target_stats, ["into"])
    penalty = expected_weight(
        F.expr("all_members - members"), F.expr("all_items - items")
    )
    is_accepted = (F.col("community") == F.col("first.community")) | (
        F.col("gain") > penalty
    )
    return proposals.filter(is_accepted).select("community", "into")
