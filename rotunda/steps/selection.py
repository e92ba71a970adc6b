"""Selection steps: filter bills and committees to the climate-related ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_key, is_on_topic, is_passed
from rotunda.functions.text import contains_any
from rotunda.keys import SCOPE_KEY
from rotunda.operators.screening import filter_accepted
from rotunda.plans import manifests, staging
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sinks.scratch import materialize
from rotunda.sources.committees import filter_by_allowlist
from rotunda.sources.tables import read_table
from rotunda.steps.ingest import bill_entries, paged_committees


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bill's title and description contain a keyword. Null text gives null."""
    match_flags = [
        F.when(F.col(column).isNotNull(), contains_any(column, CLIMATE_KEYWORDS)).alias(
            f"in_{column}"
        )
        for column in ("title", "description")
    ]
    return bill_entries(spark, data_dir).select(*SCOPE_KEY, "bill_id", *match_flags)


def bills_on_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills that match a keyword, regardless of status."""
    return bill_entries(spark, data_dir).filter(is_on_topic(CLIMATE_KEYWORDS))


def bills_that_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills that passed, regardless of topic."""
    return bill_entries(spark, data_dir).filter(is_passed())


def bills_as_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bills in the staging schema."""
    return staging.select_staging_bill_columns(bill_entries(spark, data_dir))


def bill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's number and the join key used to look up its sponsors."""
    join_key = bill_key("number").alias("bill_key")
    return bill_entries(spark, data_dir).select(
        *SCOPE_KEY, "bill_id", "number", join_key
    )


def passed_climate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills that match both the topic and status filters."""
    return staging.passed_bills(bill_entries(spark, data_dir))


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passed climate bill to a sponsor request batch."""
    return manifests.assign_batches(materialize(passed_climate_bills(spark, data_dir)))


def passed_bills_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each passed climate bill in the landed batch responses."""
    responses = read_table(spark, data_dir, "bill_batches")
    matched = staging.match_passed_bills_in_batches(
        responses, passed_climate_bills(spark, data_dir)
    )
    return filter_accepted(matched).drop("sponsorships")


def passed_bill_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search response that supplies each passed climate bill's summary."""
    responses = read_table(spark, data_dir, "summary_searches")
    return staging.join_latest_searches(
        responses, passed_climate_bills(spark, data_dir)
    ).drop("body")


def listed_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed committees that are on their chamber's allowlist."""
    allowlist = read_table(spark, data_dir, "committee_allowlist")
    return filter_by_allowlist(paged_committees(spark, data_dir), allowlist)
