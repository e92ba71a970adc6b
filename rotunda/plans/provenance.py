"""Data lineage from reported metrics back to the landed responses, for auditing disputed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_key, is_on_topic, is_passed
from rotunda.keys import BILL_KEY, SCOPE_KEY
from rotunda.operators.joins import skew_join
from rotunda.operators.screening import filter_accepted
from rotunda.plans import reports, staging
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sinks.scratch import materialize
from rotunda.sources import batches
from rotunda.sources.masterlists import source_bills
from rotunda.sources.responses import get_latest_responses
from rotunda.sources.rosters import source_legislators


def build_champion_lineage(
    masterlists_df: DataFrame, batches_df: DataFrame, rosters_df: DataFrame
) -> DataFrame:
    """Return one row per top sponsor and bill, with its sponsorship count (``counted``) and lineage.

    Each row lists the master list entries and keywords that qualified the bill, and the response
    IDs of the master list, the sponsorships and, if one matched, the sponsor's profile.
    """
    passed_df = filter_accepted(source_bills(masterlists_df)).filter(
        is_passed() & is_on_topic(CLIMATE_KEYWORDS)
    )
    keyword_matches = F.array(
        *(F.when(is_on_topic([keyword]), keyword) for keyword in CLIMATE_KEYWORDS)
    )
    passed_df = materialize(
        passed_df.withColumn("found", F.array_compact(keyword_matches)).drop(
            "description"
        )
    )
    bills_df = passed_df.groupBy(*SCOPE_KEY, bill_key("number").alias("bill_key")).agg(
        _sorted_distinct(F.collect_set("bill_id")).alias("bill_ids"),
        _sorted_distinct(F.flatten(F.collect_set("found"))).alias("keywords"),
        F.max("response_id").alias("masterlist_response_id"),
    )

    staged_df = staging.select_staging_bill_columns(passed_df)
    sponsorships_df = materialize(
        filter_accepted(staging.sponsors(batches_df, staged_df))
    )
    top_sponsors_df = reports.rank_top_sponsors(
        reports.count_sponsorships(sponsorships_df)
    )
    top_sponsorships_df = skew_join(
        sponsorships_df,
        top_sponsors_df,
        reports.SPONSOR_KEY,
        "left_semi",
        match_nulls=True,
    )
    latest_df = get_latest_responses(batches_df, batches.SOURCE).select(
        *batches.BATCH_KEY, "response_id"
    )
    counts_df = (
        skew_join(top_sponsorships_df, latest_df, batches.BATCH_KEY)
        .groupBy(*reports.SPONSOR_KEY, bill_key("bill_number").alias("bill_key"))
        .agg(
            F.count("*").alias("counted"),
            _sorted_distinct(F.collect_set("response_id")).alias("batch_response_ids"),
        )
    )

    profile_key = [*SCOPE_KEY, "sponsor_name"]
    members_df = (
        filter_accepted(source_legislators(rosters_df))
        .select(*SCOPE_KEY, "name", "response_id")
        .distinct()
    )
    profiles_df = members_df.toDF(*profile_key, "roster_response_id")
    lineage_df = skew_join(
        skew_join(counts_df, bills_df, BILL_KEY), profiles_df, profile_key, "left"
    )
    lineage_columns = [
        "masterlist_response_id",
        "batch_response_ids",
        "roster_response_id",
    ]
    return lineage_df.select(
        *reports.SPONSOR_KEY,
        "bill_key",
        "counted",
        "bill_ids",
        "keywords",
        *lineage_columns
    )


def _sorted_distinct(values: Column) -> Column:
    return F.sort_array(F.array_distinct(values))
