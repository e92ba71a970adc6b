"""One-dimensional ideal point estimation for each chamber's legislators, using only their votes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.keys import CHAMBER_KEY
from rotunda.operators.joins import skew_join
from rotunda.operators.scaling import principal_axis
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import deduplicate_roll_calls, explode_votes

MIN_ROLL_CALLS = 5


def estimate_ideal_points(
    roll_calls: DataFrame, min_roll_calls: int = MIN_ROLL_CALLS
) -> DataFrame:
    """Score each legislator on the first principal component of their chamber's contested votes.

    Scores have zero mean and unit variance within a chamber. Similar scores indicate similar voting
    records; the sign is arbitrary. Chambers with too few contested roll calls are excluded.
    """
    num_ayes = F.array_size("ayes")
    num_noes = F.array_size("noes")
    deduplicated = deduplicate_roll_calls(
        roll_calls.filter(F.col("chamber").isNotNull())
    )
    contested = materialize(
        deduplicated.filter((num_ayes > 0) & (num_noes > 0)).select(
            *CHAMBER_KEY, "roll_call_id", "ayes", "noes"
        )
    )
    eligible_chambers = (
        contested.groupBy(*CHAMBER_KEY).count().filter(F.col("count") >= min_roll_calls)
    )
    eligible_calls = skew_join(
        contested, materialize(eligible_chambers), CHAMBER_KEY, "left_semi"
    )
    with_mean = eligible_calls.withColumn(
        "mean", (num_ayes - num_noes) / (num_ayes + num_noes)
    )
    residuals = explode_votes(with_mean, *CHAMBER_KEY, "roll_call_id", "mean").select(
        *CHAMBER_KEY,
        F.col("ocd_person_id").alias("member"),
        F.col("roll_call_id").alias("item"),
        (F.col("vote") - F.col("mean")).alias("value"),
    )
    voter_key = [*CHAMBER_KEY, "member"]
    vote_counts = residuals.groupBy(*voter_key).agg(F.count("*").alias("votes_cast"))
    points = vote_counts.join(principal_axis(residuals, CHAMBER_KEY), voter_key)
    return points.withColumnsRenamed(
        {"member": "ocd_person_id", "coordinate": "ideal_point"}
    )
