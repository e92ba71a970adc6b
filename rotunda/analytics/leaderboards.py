"""Climate sponsor rankings by session, topic and career, and rank changes between sessions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import is_on_topic, is_passed
from rotunda.keys import BILL_KEY, PERSON_KEY, SCOPE_KEY
from rotunda.operators.joins import left_join_skewed_right, skew_join
from rotunda.operators.ranking import top_n_per_key, with_rank
from rotunda.operators.sequences import sequence_rows
from rotunda.plans import reports
from rotunda.settings import TOP_SPONSORS_LIMIT, TOPICS
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import (
    get_bill_sponsors,
    filter_climate,
    current_bills,
    current_positions,
    join_to_bills,
    filter_passed_climate,
)
from rotunda.sources.committees import filter_by_allowlist

CAREER_KEY = ("state", "ocd_person_id")


def rank_session_champions(
    bills: DataFrame,
    sponsorships: DataFrame,
    legislators: DataFrame,
    limit: int = TOP_SPONSORS_LIMIT,
) -> DataFrame:
    """Build the dashboard's top-sponsor report for every archived session. Duplicates count once."""
    sponsorship_count = F.count_distinct("sponsorship_id").alias("climate_bills_passed")
    counts = (
        join_to_bills(sponsorships, filter_passed_climate(bills))
        .groupBy(*reports.SPONSOR_KEY)
        .agg(sponsorship_count)
    )
    profiles = reports.select_profiles(
        legislators, "sponsor_name", roster_row_id="roster_row_id"
    )
    top_sponsors = reports.rank_top_sponsors(counts, limit)
    enriched = left_join_skewed_right(
        top_sponsors, profiles, [*SCOPE_KEY, "sponsor_name"]
    )
    summary_columns = [
        "position",
        "roster_row_id",
        "sponsor_name",
        "party",
        "climate_bills_passed",
    ]
    return enriched.select(*SCOPE_KEY, *summary_columns, *reports.PROFILE_COLUMNS)


def rank_session_influence(
    seats: DataFrame, allowlist: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Build the dashboard's influence report for every archived session.

    A seat may have any number of duplicate rows, so each committee is listed once and
    ``seats_per_committee`` holds the row counts in the same order.
    """
    climate_seats = filter_by_allowlist(seats, allowlist)
    seat_counts = climate_seats.groupBy(*reports.MEMBER_KEY, "committee_name").count()
    committee_counts = F.sort_array(F.collect_list(F.struct("committee_name", "count")))
    committee_counts = F.when(F.col("member_name").isNotNull(), committee_counts)
    scores = seat_counts.groupBy(*reports.MEMBER_KEY).agg(
        F.sum("count").alias("climate_influence_score"),
        committee_counts["committee_name"].alias("climate_committees"),
        committee_counts["count"].alias("seats_per_committee"),
    )
    profiles = reports.select_profiles(
        legislators, "member_name", party="current_party"
    )
    return left_join_skewed_right(scores, profiles, reports.MEMBER_KEY)


def rank_sponsors_by_bills_introduced(
    bills: DataFrame, sponsorships: DataFrame, max_rank: int = TOP_SPONSORS_LIMIT
) -> DataFrame:
    """Return each session's top sponsors by number of climate bills, passed or not, including ties."""
    bill_sponsors = get_bill_sponsors(filter_climate(bills), sponsorships, "is_passed")
    totals = bill_sponsors.groupBy(*PERSON_KEY).agg(
        F.count("*").alias("climate_bills"),
        F.count_if("is_primary").alias("primary_bills"),
        F.count_if("is_passed").alias("passed_bills"),
    )
    ranked = with_rank(totals, SCOPE_KEY, "climate_bills", "sponsor_rank")
    return ranked.filter(F.col("sponsor_rank") <= max_rank).select(
        *PERSON_KEY,
        "sponsor_rank",
        "climate_bills",
        "primary_bills",
        "passed_bills",
        (F.col("passed_bills") / F.col("climate_bills")).alias("pass_rate"),
    )


def rank_sponsors_by_stance(
    bills: DataFrame, sponsorships: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count each sponsor's passed climate bills by our stance, and rank by total and net support."""
    bills_with_stance = filter_passed_climate(bills).join(
        current_positions(positions), list(BILL_KEY), "left"
    )
    supported, opposed = (
        F.count_if(F.col("stance") == stance) for stance in ("support", "oppose")
    )
    totals = get_bill_sponsors(bills_with_stance, sponsorships, "stance").groupBy(
        *PERSON_KEY
    )
    totals = totals.agg(
        F.count("*").alias("passed_bills"),
        supported.alias("supported_bills"),
        opposed.alias("opposed_bills"),
        (F.count("*") - supported - opposed).alias("unrated_bills"),
        (supported - opposed).alias("net_bills"),
    )
    ranked_by_count = with_rank(totals, SCOPE_KEY, "passed_bills", "count_rank")
    return with_rank(ranked_by_count, SCOPE_KEY, "net_bills", "net_rank")


def rank_sponsors_by_topic(
    versions: DataFrame,
    sponsorships: DataFrame,
    topics: Mapping[str, Sequence[str]] = TOPICS,
    limit: int = TOP_SPONSORS_LIMIT,
) -> DataFrame:
    """Return each state's top sponsors of passed bills per topic, in a single pass over the bills."""
    topic_tags = [
        F.when(is_on_topic(keywords), topic) for topic, keywords in topics.items()
    ]
    tagged_versions = versions.withColumn(
        "topics", F.when(is_passed(), F.array(*topic_tags))
    )
    bill_topics = (
        current_bills(tagged_versions)
        .select(*BILL_KEY, F.explode("topics").alias("topic"))
        .na.drop()
    )
    bill_sponsors = get_bill_sponsors(bill_topics, sponsorships, "topic")
    totals = bill_sponsors.groupBy(*CAREER_KEY, "topic").agg(
        F.count("*").alias("passed_bills")
    )
    top_sponsors = top_n_per_key(
        totals, ["state", "topic"], [F.desc("passed_bills"), "ocd_person_id"], limit
    )
    return top_sponsors.select(
        "state", "topic", "position", "ocd_person_id", "passed_bills"
    )


def compute_career_totals(bills: DataFrame, sponsorships: DataFrame) -> DataFrame:
    """Total each legislator's passed climate bills across sessions; sponsors split credit equally."""
    identified_sponsorships = sponsorships.filter(F.col("ocd_person_id").isNotNull())
    mention_counts = materialize(
        join_to_bills(identified_sponsorships, filter_passed_climate(bills))
        .groupBy(*BILL_KEY, "ocd_person_id", "sponsor_name")
        .agg(F.count_distinct("sponsorship_id").alias("mentions"))
    )
    most_frequent_names = (
        mention_counts.filter(F.col("sponsor_name").isNotNull())
        .groupBy(*CAREER_KEY, "sponsor_name")
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy(*CAREER_KEY)
        .agg(F.min(F.struct(-F.col("mentions"), "sponsor_name")).alias("usual"))
    )
    bill_sponsors = mention_counts.select(*BILL_KEY, "ocd_person_id").distinct()
    totals = (
        skew_join(
            bill_sponsors,
            bill_sponsors.groupBy(*BILL_KEY).agg(F.count("*").alias("sponsors")),
            BILL_KEY,
        )
        .groupBy(*PERSON_KEY)
        .agg(F.count("*").alias("bills"), F.sum(1 / F.col("sponsors")).alias("credit"))
        .groupBy(*CAREER_KEY)
        .agg(
            F.sum("bills").alias("passed_bills"),
            F.sum("credit").alias("credit"),
            F.count("*").alias("sessions"),
            F.min("session").alias("first_session"),
            F.max("session").alias("last_session"),
        )
    )
    named_totals = totals.join(most_frequent_names, list(CAREER_KEY), "left")
    named_totals = named_totals.select(
        *CAREER_KEY, "usual.sponsor_name", *totals.columns[len(CAREER_KEY) :]
    )
    return with_rank(named_totals, ["state"], "passed_bills", "state_rank")


def compute_rank_changes(
    bills: DataFrame, sponsorships: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compare each sponsor's passed climate bill count and rank with the previous session's.

    ``sessions`` must cover all scopes, so that sessions with no such bills are not skipped.
    """
    bill_sponsors = get_bill_sponsors(filter_passed_climate(bills), sponsorships)
    ranked = with_rank(
        bill_sponsors.groupBy(*PERSON_KEY).count(), SCOPE_KEY, "count", "rank"
    )
    session_sequence = materialize(sessions.select(*SCOPE_KEY).distinct())
    session_sequence = sequence_rows(
        session_sequence, ["state"], ["session"], previous=["session"]
    )
    session_pairs = session_sequence.filter(F.col("position") > 1).withColumn(
        "ranked_in", F.explode(F.array("session", "previous_session"))
    )

    def get_session_value(session_col: str, value_col: str):
        return F.max(F.when(F.col("ranked_in") == F.col(session_col), F.col(value_col)))

    comparison = (
        skew_join(
            ranked.withColumnRenamed("session", "ranked_in"),
            session_pairs,
            ["state", "ranked_in"],
        )
        .groupBy(*PERSON_KEY, "previous_session")
        .agg(
            F.coalesce(get_session_value("session", "count"), F.lit(0)).alias(
                "passed_bills"
            ),
            get_session_value("session", "rank").alias("sponsor_rank"),
            F.coalesce(get_session_value("previous_session", "count"), F.lit(0)).alias(
                "previous_bills"
            ),
            get_session_value("previous_session", "rank").alias("previous_rank"),
        )
    )
    return comparison.withColumn(
        "rank_gain", F.col("previous_rank") - F.col("sponsor_rank")
    )


def compare_sponsorships_to_seats(
    bills: DataFrame, sponsorships: DataFrame, seats: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Compare sponsorships of passed climate bills with climate committee seats, joined by name."""
    named_sponsorships = sponsorships.filter(F.col("sponsor_name").isNotNull())
    sponsorship_counts = (
        join_to_bills(named_sponsorships, filter_passed_climate(bills))
        .groupBy(*SCOPE_KEY, F.col("sponsor_name").alias("name"))
        .agg(F.count_distinct("sponsorship_id").alias("climate_bills_passed"))
    )
    seat_counts = (
        filter_by_allowlist(seats.filter(F.col("member_name").isNotNull()), allowlist)
        .groupBy(*SCOPE_KEY, F.col("member_name").alias("name"))
        .agg(F.count("*").alias("climate_influence_score"))
    )
    standing = (
        F.when(F.col("climate_influence_score") == 0, "sponsor_only")
        .when(F.col("climate_bills_passed") == 0, "seat_only")
        .otherwise("both")
    )
    joined = sponsorship_counts.join(seat_counts, [*SCOPE_KEY, "name"], "full").na.fill(
        0
    )
    return joined.withColumn("standing", standing)
