"""Graph analytics on climate bill co-sponsorship and shared committee membership."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.keys import CHAMBER_KEY, SCOPE_KEY
from rotunda.operators import graphs
from rotunda.operators.joins import skew_join
from rotunda.operators.pairs import count_shared_items
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import (
    get_bill_sponsors,
    filter_climate,
    filter_passed_climate,
)
from rotunda.sources.committees import with_listed_flag

STATE_KEY = ("state",)
MIN_SHARED_BILLS = 2
MIN_COALITION_OVERLAP = Fraction(1, 5)


def find_cosponsor_pairs(
    bills: DataFrame, sponsorships: DataFrame, min_shared: int = MIN_SHARED_BILLS
) -> DataFrame:
    """Find pairs of legislators who co-sponsor at least ``min_shared`` climate bills in a session."""
    edges = materialize(
        _build_sponsor_bill_edges(filter_climate(bills), sponsorships).drop("leads")
    )
    union_size = F.col("items_a") + F.col("items_b") - F.col("shared")
    return count_shared_items(edges, SCOPE_KEY, min_shared).select(
        *SCOPE_KEY,
        F.col("member_a").alias("person_a"),
        F.col("member_b").alias("person_b"),
        F.col("shared").alias("shared_bills"),
        F.col("weighted").alias("shared_passed"),
        (F.col("shared") / union_size).alias("overlap"),
    )


def find_coalitions(
    bills: DataFrame,
    sponsorships: DataFrame,
    min_shared: int = MIN_SHARED_BILLS,
    min_overlap: Fraction = MIN_COALITION_OVERLAP,
) -> DataFrame:
    """Group each state's sponsors into connected components of frequent co-sponsors."""
    edges = materialize(_build_sponsor_bill_edges(filter_climate(bills), sponsorships))
    frequent_pairs = count_shared_items(
        edges, STATE_KEY, min_shared, min_overlap=min_overlap
    )
    # Represent each pair as an item with two members in the bipartite graph.
    pairs_with_id = frequent_pairs.withColumn("item", F.monotonically_increasing_id())
    member = F.explode(F.array("member_a", "member_b")).alias("member")
    pair_edges = materialize(pairs_with_id.select("state", "item", member))

    member_key = ["state", "member"]
    members = materialize(
        edges.select(*member_key)
        .distinct()
        .join(pair_edges.groupBy(*member_key).count(), member_key, "left")
        .join(graphs.connected_components(pair_edges, STATE_KEY), member_key, "left")
        .withColumn("coalition_id", F.coalesce("component", "member"))
    )
    coalition_sizes = members.groupBy("state", "coalition_id").agg(
        F.count("*").alias("coalition_size")
    )
    return skew_join(members, coalition_sizes, ["state", "coalition_id"]).select(
        "state",
        F.col("member").alias("ocd_person_id"),
        "coalition_id",
        "coalition_size",
        F.coalesce("count", F.lit(0)).alias("links"),
    )


def compute_sponsor_pagerank(bills: DataFrame, sponsorships: DataFrame) -> DataFrame:
    """Compute PageRank per state, with rank flowing from co-sponsors to primary sponsors."""
    edges = materialize(_build_sponsor_bill_edges(filter_climate(bills), sponsorships))
    ranks = graphs.pagerank(edges, STATE_KEY)
    return ranks.join(
        graphs.count_distinct_followers(edges, STATE_KEY), ["state", "member"], "left"
    ).select(
        "state",
        F.col("member").alias("ocd_person_id"),
        F.coalesce("followers", F.lit(0)).alias("followers"),
        "pagerank",
    )


def compute_champion_distances(bills: DataFrame, sponsorships: DataFrame) -> DataFrame:
    """Count co-sponsorship hops from each state's top sponsor of passed climate bills."""
    edges = materialize(
        _build_sponsor_bill_edges(filter_passed_climate(bills), sponsorships)
    )
    bill_counts = edges.groupBy("state", "member").count()
    champion_id = F.min_by("member", F.struct(-F.col("count"), "member")).alias(
        "champion_id"
    )
    champions = materialize(bill_counts.groupBy("state").agg(champion_id))
    is_champion = F.col("member") == F.col("champion_id")
    flagged_edges = materialize(
        skew_join(edges, champions, STATE_KEY).withColumn("is_source", is_champion)
    )
    distances = bill_counts.join(
        graphs.hops_from_sources(flagged_edges, STATE_KEY), ["state", "member"], "left"
    )
    return skew_join(distances, champions, STATE_KEY).select(
        "state", F.col("member").alias("ocd_person_id"), "champion_id", "hops"
    )


def compute_committee_overlap(seats: DataFrame, allowlist: DataFrame) -> DataFrame:
    """For each climate committee, find other committees in its chamber that share members with it.

    Each seat is joined only to the same member's climate seats, so the small allowlist bounds the
    join fan-out.
    """
    committee_key = [*CHAMBER_KEY, "committee_name"]
    distinct_seats = seats.select(*committee_key, "member_name").na.drop().distinct()
    members = materialize(with_listed_flag(distinct_seats, allowlist))
    other_aliases = {
        "committee_name": "other_committee",
        "is_listed": "other_is_climate",
        "size": "other_size",
    }
    climate_seats = members.filter("is_listed").drop("is_listed")
    shared_counts = (
        skew_join(
            members.withColumnsRenamed(other_aliases),
            climate_seats,
            [*CHAMBER_KEY, "member_name"],
        )
        .filter(F.col("committee_name") != F.col("other_committee"))
        .groupBy(*committee_key, "other_committee", "other_is_climate")
        .agg(F.count("*").alias("shared_members"))
    )
    committee_sizes = members.groupBy(*committee_key).agg(F.count("*").alias("size"))
    pairs = skew_join(shared_counts, committee_sizes, committee_key)
    pairs = skew_join(
        pairs,
        committee_sizes.withColumnsRenamed(other_aliases),
        [*CHAMBER_KEY, "other_committee"],
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared_members")
    overlap = (F.col("shared_members") / union_size).alias("overlap")
    return pairs.select(
        *committee_key, "other_committee", "shared_members", overlap, "other_is_climate"
    )


def _build_sponsor_bill_edges(bills: DataFrame, sponsorships: DataFrame) -> DataFrame:
    """Build bipartite sponsor (member) to bill (item) edges. Assumes bill keys contain no spaces."""
    return get_bill_sponsors(bills, sponsorships, "is_passed").select(
        *SCOPE_KEY,
        F.col("ocd_person_id").alias("member"),
        F.concat_ws(" ", "session", "bill_key").alias("item"),
        F.col("is_primary").alias("leads"),
        F.col("is_passed").cast("int").alias("weight"),
    )
