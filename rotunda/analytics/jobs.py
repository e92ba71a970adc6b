"""Job entry points that run the archive analytics on a directory of input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rotunda.analytics import (
    estimates,
    keywords,
    leaderboards,
    networks,
    parties,
    trends,
    votes,
)
from rotunda.settings import TOPICS
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.archive import read_bills
from rotunda.sources.tables import read_table, read_tables


def keyword_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each climate keyword's contribution and the effect of case and word boundaries."""
    return keywords.compute_keyword_contribution(read_bills(spark, data_dir))


def keyword_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the keyword filter and three variants."""
    return keywords.evaluate_keyword_rules(
        *_read_bills_and_tables(spark, data_dir, "bill_positions")
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 new terms most strongly associated with bills that match the keywords."""
    return keywords.find_candidate_keywords(read_bills(spark, data_dir))


def climate_relevance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bills by BM25 relevance to the climate keywords."""
    return keywords.compute_bm25_scores(read_bills(spark, data_dir))


def champions_all_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the top-ten sponsor report for every archived session to the warehouse."""
    inputs = _read_bills_and_tables(spark, data_dir, "sponsorships", "legislators")
    report = leaderboards.rank_session_champions(*inputs)
    return Warehouse(spark, warehouse_dir).replace("champions_all_sessions", report)


def influence_all_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the climate committee influence report for every archived session to the warehouse."""
    inputs = read_tables(
        spark, data_dir, "committee_seats", "committee_allowlist", "legislators"
    )
    report = leaderboards.rank_session_influence(*inputs)
    return Warehouse(spark, warehouse_dir).replace("influence_all_sessions", report)


def champions_introduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's top sponsors of climate bills, passed or not, with their pass rate."""
    return leaderboards.rank_sponsors_by_bills_introduced(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def sponsor_stance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sponsor's passed climate bills by the organization's stance."""
    return leaderboards.rank_sponsors_by_stance(
        *_read_bills_and_tables(spark, data_dir, "sponsorships", "bill_positions")
    )


def champions_by_topic(
    spark: SparkSession, data_dir: str, topics: Mapping[str, Sequence[str]] = TOPICS
) -> DataFrame:
    """Return each state's top sponsors of passed bills for each policy topic."""
    inputs = read_tables(spark, data_dir, "bill_versions", "sponsorships")
    return leaderboards.rank_sponsors_by_topic(*inputs, topics)


def career_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each legislator's passed climate bills and fractional credit across all sessions."""
    return leaderboards.compute_career_totals(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def sponsor_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare climate sponsor ranks between sessions, including new and dropped sponsors."""
    return leaderboards.compute_rank_changes(
        *_read_bills_and_tables(spark, data_dir, "sponsorships", "bill_versions")
    )


def sponsorship_versus_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sponsorships of passed climate bills with climate committee seats."""
    inputs = _read_bills_and_tables(
        spark, data_dir, "sponsorships", "committee_seats", "committee_allowlist"
    )
    return leaderboards.compare_sponsorships_to_seats(*inputs)


def party_climate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's share of climate sponsorships with its share of seats."""
    return parties.compute_party_shares(
        *_read_bills_and_tables(spark, data_dir, "sponsorships", "legislators")
    )


def bipartisan_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party composition of each climate bill's sponsors and whether the bill passed."""
    return parties.compute_party_composition(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def cosponsor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of legislators who repeatedly co-sponsor climate bills."""
    return networks.find_cosponsor_pairs(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def cosponsor_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's coalitions of legislators who frequently co-sponsor climate bills."""
    return networks.find_coalitions(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def cosponsor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each legislator's PageRank in the climate co-sponsorship graph."""
    return networks.compute_sponsor_pagerank(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def champion_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-sponsorship hops from each state's top climate sponsor to every other sponsor."""
    return networks.compute_champion_distances(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def committee_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the committees that share members with each climate committee."""
    inputs = read_tables(spark, data_dir, "committee_seats", "committee_allowlist")
    return networks.compute_committee_overlap(*inputs)


def climate_bill_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, climate and passed climate bills by state and session, with subtotals."""
    return trends.rollup(read_bills(spark, data_dir))


def monthly_passage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed climate bills per state and month, with running and trailing-year totals."""
    return trends.count_monthly_passages(read_bills(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of bill status transitions."""
    return trends.compute_status_transitions(
        read_table(spark, data_dir, "bill_versions")
    )


def stalled_climate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undecided climate bills idle for at least 180 days, with their primary sponsors."""
    return trends.find_stalled_bills(
        *_read_bills_and_tables(spark, data_dir, "sponsorships")
    )


def climate_scorecard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a scorecard ranking legislators by how often their votes match the organization's stance."""
    scores = votes.build_scorecard(
        *read_tables(spark, data_dir, "roll_calls", "bill_positions")
    )
    return Warehouse(spark, warehouse_dir).replace("climate_scorecard", scores)


def committee_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List climate committee members who have a mixed voting record, with contact details."""
    scores = votes.build_scorecard(
        *read_tables(spark, data_dir, "roll_calls", "bill_positions")
    )
    member_tables = read_tables(
        spark, data_dir, "legislators", "committee_seats", "committee_allowlist"
    )
    return votes.build_outreach_list(scores, *member_tables)


def party_line_defections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each legislator votes against their own party on climate bills."""
    roll_calls = read_table(spark, data_dir, "roll_calls")
    return votes.compute_defection_rates(
        roll_calls, *_read_bills_and_tables(spark, data_dir, "legislators")
    )


def voting_allies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three colleagues with the most similar voting record to each legislator."""
    return votes.find_voting_allies(read_table(spark, data_dir, "roll_calls"))


def approx_distinct_sponsors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write per-session sketches to the warehouse and estimate distinct sponsors and bills from them."""
    sketches = estimates.build_distinct_sketches(
        read_table(spark, data_dir, "sponsorships")
    )
    stored_sketches = Warehouse(spark, warehouse_dir).replace(
        "sponsorship_sketches", sketches
    )
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_days_to_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 number of days that bills take to pass."""
    return estimates.estimate_days_to_passage(
        read_table(spark, data_dir, "bill_versions")
    )


def approx_frequent_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent sponsor names in the archive, with approximate counts."""
    return estimates.find_frequent_sponsors(read_table(spark, data_dir, "sponsorships"))


def _read_bills_and_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return [read_bills(spark, data_dir), *read_tables(spark, data_dir, *tables)]
