"""Reporting steps: build reports and display values from staged rows without persisting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.functions import display
from rotunda.keys import SCOPE_KEY
from rotunda.operators.screening import filter_accepted
from rotunda.plans import dashboard, reports, staging
from rotunda.sources.rosters import repair_images
from rotunda.sources.tables import read_table, read_tables
from rotunda.steps.ingest import roster_records
from rotunda.steps.selection import bills_as_staged, passed_climate_bills


def sponsor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed climate bills per sponsor."""
    responses = read_table(spark, data_dir, "bill_batches")
    sponsors = staging.sponsors(responses, passed_climate_bills(spark, data_dir))
    return reports.count_sponsorships(filter_accepted(sponsors))


def leading_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's top ten sponsors by bill count, with their rank."""
    return reports.rank_top_sponsors(sponsor_counts(spark, data_dir))


def leading_sponsor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the top sponsors to the roster. A duplicate rank indicates a duplicate name."""
    top_sponsors = leading_sponsors(spark, data_dir)
    return reports.with_profiles(
        top_sponsors, "sponsor_name", _read_roster(spark, data_dir)
    )


def bills_with_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passed climate bills with their summaries."""
    passed_bills = passed_climate_bills(spark, data_dir)
    summaries = staging.summaries(
        read_table(spark, data_dir, "summary_searches"), passed_bills
    )
    return reports.passed_bills(passed_bills, filter_accepted(summaries))


def member_scores_and_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's climate committee seat count and committee list."""
    inputs = read_tables(spark, data_dir, "committee_pages", "committee_allowlist")
    return reports.compute_influence_scores(
        filter_accepted(staging.committee_members(*inputs))
    )


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's climate committee seat count."""
    return member_scores_and_lists(spark, data_dir).drop("climate_committees")


def member_committee_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's climate committees, including duplicates."""
    return member_scores_and_lists(spark, data_dir).drop("climate_influence_score")


def members_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members sorted by descending score."""
    sort_order = [F.desc("climate_influence_score"), *reports.MEMBER_KEY]
    return member_scores(spark, data_dir).orderBy(*sort_order)


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scored members to the roster."""
    members = member_scores_and_lists(spark, data_dir)
    roster = _read_roster(spark, data_dir)
    return reports.with_profiles(members, "member_name", roster, party="current_party")


def shown_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster record's profile fields, formatted for the dashboard."""
    profile_fields = (
        "current_party",
        "current_district",
        "gender",
        "email",
        "birth_date",
    )
    display_columns = [display.or_fallback(name).alias(name) for name in profile_fields]
    return roster_records(spark, data_dir).select(*SCOPE_KEY, "name", *display_columns)


def shown_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's display heading."""
    heading = display.format_bill_heading("bill_number", "title").alias("heading")
    return bills_as_staged(spark, data_dir).select(*SCOPE_KEY, heading)


def shown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster record's email and map URLs."""
    return roster_records(spark, data_dir).select(
        *SCOPE_KEY,
        "name",
        display.email_url("email").alias("email_url"),
        display.map_url("district_address").alias("map_url"),
    )


def shown_committee_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's committee list, formatted for the dashboard."""
    formatted_list = display.list_or_fallback(F.col("climate_committees"))
    return member_committee_lists(spark, data_dir).withColumn(
        "climate_committees", formatted_list
    )


def shown_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each session's influencer view, formatted as dashboard cards."""
    top_members = dashboard.view(
        member_profiles(spark, data_dir), dashboard.FEEDS["influencers"], SCOPE_KEY
    )
    return dashboard.influencer_cards(top_members)


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_images(roster_records(spark, data_dir))
