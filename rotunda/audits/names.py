"""Entity resolution. Reports join people on exact name; these jobs find and resolve mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.text import empty_to_null, normalize_name
from rotunda.keys import SCOPE_KEY
from rotunda.operators.fuzzy import find_fuzzy_matches
from rotunda.operators.graphs import connected_components
from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize

NAME_KEY = (*SCOPE_KEY, "name")
MAX_NAME_EDIT_DISTANCE = 2


def find_profile_mismatches(
    sponsorships: DataFrame, seats: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Find names that match no roster row (and so get no profile) or match multiple rows."""
    sponsors = sponsorships.select(
        *SCOPE_KEY,
        F.lit("sponsorships").alias("source"),
        F.col("sponsor_name").alias("name"),
    )
    mentions = sponsors.union(
        seats.select(*SCOPE_KEY, F.lit("committee_seats"), "member_name")
    )
    name_counts = mentions.groupBy(*mentions.columns).agg(
        F.count("*").alias("source_rows")
    )
    roster_counts = legislators.groupBy(*NAME_KEY).agg(
        F.count("*").alias("roster_matches"),
        F.count_distinct("ocd_person_id").alias("distinct_people"),
    )
    match_count = F.col("roster_matches")
    mismatch_type = F.when(match_count == 0, "unmatched").otherwise("ambiguous")
    joined = skew_join(name_counts, roster_counts, NAME_KEY, "left").na.fill(0)
    return joined.filter(match_count != 1).withColumn("problem", mismatch_type)


def fuzzy_match_members(
    seats: DataFrame, legislators: DataFrame, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Match committee member names missing from the roster to the closest name by edit distance.

    Case and spacing are ignored. ``tied_candidates`` above 1 means that the match is ambiguous.
    """
    names = (
        seats.select(*SCOPE_KEY, F.col("member_name").alias("name"))
        .na.drop()
        .distinct()
    )
    unmatched = names.join(
        legislators.select(*NAME_KEY).distinct(), list(NAME_KEY), "left_anti"
    )
    unmatched = materialize(unmatched.withColumn("query", normalize_name("name")))
    roster_name = F.col("name").alias("roster_name")
    first_row = F.min(F.struct("roster_row_id", "ocd_person_id", roster_name))
    candidates = materialize(
        legislators.filter(F.col("name").isNotNull())
        .groupBy(*SCOPE_KEY, normalize_name("name").alias("candidate"))
        .agg(first_row.alias("best"), F.count("*").alias("ties"))
    )
    matches = find_fuzzy_matches(unmatched, candidates, SCOPE_KEY, max_edits)
    best_matches = (
        skew_join(matches, candidates, [*SCOPE_KEY, "candidate"])
        .groupBy(*SCOPE_KEY, "query", "distance")
        .agg(F.min("best").alias("best"), F.sum("ties").alias("ties"))
        .groupBy(*SCOPE_KEY, "query")
        .agg(F.min(F.struct("distance", "best", "ties")).alias("nearest"))
    )
    return skew_join(unmatched, best_matches, [*SCOPE_KEY, "query"], "left").select(
        *SCOPE_KEY,
        F.col("name").alias("member_name"),
        "nearest.best.*",
        "nearest.distance",
        F.coalesce("nearest.ties", F.lit(0)).alias("tied_candidates"),
    )


def resolve_identities(legislators: DataFrame) -> DataFrame:
    """Assign one ``identity_id`` to a state's roster rows transitively linked by id or email.

    Rows are never linked by name, since different people often share one. The id is the minimum
    row id in the connected component.
    """
    person_id = F.concat(F.lit("id:"), empty_to_null("ocd_person_id"))
    email = F.concat(F.lit("email:"), empty_to_null(F.lower(F.trim("email"))))
    roster = legislators.withColumn("member", F.col("roster_row_id"))
    edges = roster.select(
        "state", "member", F.explode(F.array(person_id, email)).alias("item")
    )
    components = connected_components(edges.na.drop(), ["state"])

    identity_id = F.coalesce("component", "roster_row_id").alias("identity_id")
    detail_cols = ["roster_row_id", *SCOPE_KEY, "name", "ocd_person_id"]
    labelled = roster.join(components, ["state", "member"], "left")
    roster = materialize(labelled.select(*detail_cols, identity_id))
    name_order = F.when(F.col("name").isNotNull(), F.struct("session", "roster_row_id"))
    identities = roster.groupBy("identity_id").agg(
        F.count_distinct("session").alias("sessions"),
        F.count_distinct(empty_to_null("ocd_person_id")).alias("person_ids"),
        F.max_by("name", name_order).alias("latest_name"),
    )
    return skew_join(
        roster.select("roster_row_id", "state", "identity_id"),
        identities,
        ["identity_id"],
    )
