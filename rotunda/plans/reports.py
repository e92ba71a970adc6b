"""The reporting layer: the three tables behind the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.keys import SCOPE_KEY
from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import top_n_per_key
from rotunda.settings import TOP_SPONSORS_LIMIT

SPONSOR_KEY = (*SCOPE_KEY, "sponsor_name", "party")
MEMBER_KEY = (*SCOPE_KEY, "member_name")

# Legislator profile columns, mapped from report column to source roster column.
PROFILE_COLUMNS = {
    "district": "current_district",
    "chamber": "current_chamber",
    "gender": "gender",
    "email": "email",
    "birth_date": "birth_date",
    "image": "image",
    "district_address": "district_address",
    "district_voice": "district_voice",
}


def champions(
    sponsors: DataFrame, roster: DataFrame, limit: int = TOP_SPONSORS_LIMIT
) -> DataFrame:
    """Return each session's top sponsors of passed bills, with their profiles.

    The limit is applied before the join, so duplicate roster names can produce extra rows.
    """
    top_sponsors_df = rank_top_sponsors(count_sponsorships(sponsors), limit).drop(
        "position"
    )
    return with_profiles(top_sponsors_df, "sponsor_name", roster)


def count_sponsorships(sponsors: DataFrame) -> DataFrame:
    """Count sponsorships per name and party.

    Sponsors who share a name and party are counted together. Null keys form their own groups.
    """
    return sponsors.groupBy(*SPONSOR_KEY).agg(
        F.count("*").alias("climate_bills_passed")
    )


def rank_top_sponsors(
    counts_df: DataFrame, limit: int = TOP_SPONSORS_LIMIT
) -> DataFrame:
    """Return each session's top sponsors with their ``position``, breaking ties by name, then party."""
    return top_n_per_key(
        counts_df,
        SCOPE_KEY,
        [F.desc("climate_bills_passed"), "sponsor_name", "party"],
        limit,
    )


def passed_bills(passed: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join the passed bills to their summaries on scope and bill number."""
    join_key = [*SCOPE_KEY, "bill_number"]
    bills_df = passed.select(*join_key, "title", "last_action_date")
    return skew_join(
        bills_df, summaries.select(*join_key, "ai_summary"), join_key, "left"
    )


def influence(seats: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each committee member's influence score, committee list, party and profile."""
    return with_profiles(
        compute_influence_scores(seats), "member_name", roster, party="current_party"
    )


def compute_influence_scores(seats: DataFrame) -> DataFrame:
    """Return the seat count and sorted committee list per member name. A null name gets a null list.

    Seats are pre-aggregated per committee, so the list collected per name is bounded by the
    number of committees, regardless of duplicate seats.
    """
    committee_counts = F.sort_array(F.collect_list(F.struct("committee_name", "count")))
    repeated_names = F.transform(
        committee_counts,
        lambda entry: F.array_repeat(
            entry["committee_name"], entry["count"].cast("int")
        ),
    )
    committee_names = F.when(
        F.col("member_name").isNotNull(), F.flatten(repeated_names)
    )
    seat_counts_df = seats.groupBy(*MEMBER_KEY, "committee_name").count()
    return seat_counts_df.groupBy(*MEMBER_KEY).agg(
        F.sum("count").alias("climate_influence_score"),
        committee_names.alias("climate_committees"),
    )


def with_profiles(
    people_df: DataFrame, name: str, roster: DataFrame, **extra_columns: str
) -> DataFrame:
    """Left join roster profiles on scope and exact name. Unmatched rows get null profile columns.

    Each matching roster row yields an output row. This is intended for landed rosters, where
    duplicate names can only occur within a single file.
    """
    return skew_join(
        people_df,
        select_profiles(roster, name, **extra_columns),
        [*SCOPE_KEY, name],
        "left",
    )


def select_profiles(roster: DataFrame, name: str, **extra_columns: str) -> DataFrame:
    """Project the roster to the report schema, aliasing the member name column to ``name``.

    ``extra_columns`` maps additional report columns to their source roster columns.
    """
    columns = [
        F.col(source).alias(target)
        for target, source in {**extra_columns, **PROFILE_COLUMNS}.items()
    ]
    return roster.select(*SCOPE_KEY, F.col("name").alias(name), *columns)
