"""Legislator analytics based on floor votes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotunda.keys import BILL_KEY, PERSON_KEY, SCOPE_KEY
from rotunda.operators.joins import skew_join, bloom_prefilter
from rotunda.operators.pairs import find_closest_partners
from rotunda.operators.ranking import latest_per_key, deduplicate, with_rank
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import (
    filter_climate,
    get_current_members,
    current_positions,
    deduplicate_roll_calls,
    explode_votes,
    join_to_bills,
    with_bill_key,
    with_ayes_and_noes,
)
from rotunda.sources.committees import filter_by_allowlist

# Legislators with a score in this range are considered swing voters.
MIXED_RECORD_RANGE = (0.25, 0.75)


def build_scorecard(roll_calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Rank legislators by how often their votes align with the organization's position.

    Only a chamber's last passage vote on a bill that the organization supports or opposes counts.
    """
    preferred_vote = F.when(F.col("stance") == "support", 1).when(
        F.col("stance") == "oppose", -1
    )
    stances = (
        current_positions(positions)
        .select(*BILL_KEY, preferred_vote.alias("wanted"))
        .na.drop()
    )
    passage_calls = roll_calls.filter(F.col("motion") == "passage")
    call_key = ["roll_call_id"]
    # Select the final roll calls using narrow columns, then fetch the votes for those calls only.
    latest_calls = latest_per_key(
        with_bill_key(passage_calls), [*BILL_KEY, "chamber"], ["voted_at", *call_key]
    )
    scored_calls = materialize(
        skew_join(latest_calls, stances, BILL_KEY).select(*call_key, "wanted")
    )
    prefiltered = bloom_prefilter(
        passage_calls.select(*call_key, *SCOPE_KEY, "votes"), scored_calls, call_key
    )
    votes = deduplicate(prefiltered, call_key)
    vote_counts = (
        explode_votes(
            with_ayes_and_noes(votes.join(scored_calls, call_key)), *SCOPE_KEY, "wanted"
        )
        .groupBy(*PERSON_KEY)
        .agg(
            F.count("*").alias("scored_votes"),
            F.count_if(F.col("vote") == F.col("wanted")).alias("aligned_votes"),
        )
    )
    scores = vote_counts.withColumn(
        "score", F.col("aligned_votes") / F.col("scored_votes")
    )
    return with_rank(scores, SCOPE_KEY, "score", "score_rank")


def build_outreach_list(
    scores: DataFrame, legislators: DataFrame, seats: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Return climate committee members with a mixed voting record, and their contact details."""
    committees = (
        filter_by_allowlist(seats, allowlist)
        .groupBy(*SCOPE_KEY, F.col("member_name").alias("name"))
        .agg(F.sort_array(F.collect_set("committee_name")).alias("climate_committees"))
    )
    mixed_scores = scores.filter(F.col("score").between(*MIXED_RECORD_RANGE))
    swing_voters = mixed_scores.join(get_current_members(legislators), list(PERSON_KEY))
    return skew_join(swing_voters, committees, [*SCOPE_KEY, "name"]).select(
        *PERSON_KEY,
        "name",
        F.col("current_party").alias("party"),
        "email",
        "district_voice",
        "scored_votes",
        "score",
        "climate_committees",
    )


def compute_defection_rates(
    roll_calls: DataFrame, bills: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Compute how often each legislator votes against their party's majority on climate bills."""
    climate_calls = deduplicate_roll_calls(
        join_to_bills(roll_calls, filter_climate(bills))
    )
    parties = get_current_members(legislators).select(
        *PERSON_KEY, F.col("current_party").alias("party")
    )
    votes = skew_join(
        explode_votes(climate_calls, *SCOPE_KEY, "roll_call_id"),
        parties.na.drop(),
        PERSON_KEY,
    )
    # Window partitions are bounded: each is a subset of one roll call, which fit in one input row.
    party_margin = F.sum("vote").over(Window.partitionBy("roll_call_id", "party"))
    vote_counts = (
        votes.withColumn("margin", party_margin)
        .filter(F.col("margin") != 0)
        .groupBy(*PERSON_KEY, "party")
        .agg(
            F.count("*").alias("line_votes"),
            F.count_if(F.col("vote") * F.col("margin") < 0).alias("defections"),
        )
    )
    return vote_counts.withColumn(
        "defection_rate", F.col("defections") / F.col("line_votes")
    )


def find_voting_allies(
    roll_calls: DataFrame, limit: int = 3, min_common_votes: int = 3
) -> DataFrame:
    """Find each legislator's most similar colleagues in the same session by voting record."""
    votes = explode_votes(
        deduplicate_roll_calls(roll_calls), *SCOPE_KEY, "roll_call_id"
    )
    edges = materialize(votes.toDF(*SCOPE_KEY, "item", "member", "weight"))
    # The product of two votes is 1 if they agree and -1 if they differ.
    same_votes = F.shiftright(F.col("shared") + F.col("weighted"), 1)
    return find_closest_partners(edges, SCOPE_KEY, limit, min_common_votes).select(
        *SCOPE_KEY,
        F.col("member").alias("ocd_person_id"),
        "position",
        F.col("partner").alias("ally_id"),
        F.col("shared").alias("common_votes"),
        same_votes.alias("same_votes"),
        (same_votes / F.col("shared")).alias("agreement"),
    )
