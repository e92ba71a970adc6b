"""Check the physical plan properties that let the jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from rotunda.analytics import jobs as analytics
from rotunda.keys import BILL_KEY, VERSION_ORDER
from rotunda.operators.joins import left_join_skewed_right, skew_join
from rotunda.plans import reports, salvage, staging
from rotunda.sources.masterlists import source_bills
from rotunda.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and lower AQE thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(300_000, numPartitions=8).select(
        key.alias("key"), F.rand(1).alias("value")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed, plan_of):
    joined = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    totals = joined.groupBy("key").agg(F.sum(F.col("value") / F.col("count")))
    totals.collect()
    assert "skew=true" in plan_of(totals)


def test_left_join_splits_hot_key_on_right_side(spark, skewed, plan_of):
    keys = spark.range(-3, 3).toDF("key")
    counts = F.count("*"), F.count("value")
    joined = left_join_skewed_right(keys, skewed, ["key"]).agg(*counts)
    assert joined.collect() == keys.join(skewed, "key", "left").agg(*counts).collect()
    assert "skew=true" in plan_of(joined)


def test_response_body_is_parsed_once(spark, sample_dir, plan_of):
    sponsorships = salvage.sponsorships(read_table(spark, sample_dir, "bill_batches"))
    assert plan_of(sponsorships).count("from_json") == 1


def test_masterlist_and_its_entries_are_each_parsed_once(spark, sample_dir, plan_of):
    bills = source_bills(read_table(spark, sample_dir, "masterlist_responses"))
    assert plan_of(staging.passed_bills(bills)).count("from_json") == 2


def test_unrelated_searches_are_filtered_before_shuffle(spark, sample_dir, plan_of):
    passed_bills = staging.passed_bills(read_table(spark, sample_dir, "bill_versions"))
    plan = plan_of(
        staging.summaries(
            read_table(spark, sample_dir, "summary_searches"), passed_bills
        )
    )
    patterns = (
        r"Exchange hashpartitioning.*search_text",
        r"Join .*LeftSemi",
        r"FileScan.*body",
    )
    shuffle_pos, semi_join_pos, scan_pos = (
        re.search(pattern, plan).start() for pattern in patterns
    )
    assert shuffle_pos < semi_join_pos < scan_pos


def test_top_sponsors_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    counts = reports.count_sponsorships(read_table(spark, sample_dir, "sponsorships"))
    plan = plan_of(reports.rank_top_sponsors(counts))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert (
        "struct<state:string,session:string,sponsor_name:string,party:string>" in plan
    )


def test_influence_scores_scan_committee_seats_once(spark, sample_dir, plan_of):
    scores = reports.compute_influence_scores(
        read_table(spark, sample_dir, "committee_seats")
    )
    assert plan_of(scores).count("FileScan") == 1


def test_bill_text_and_older_versions_are_pruned_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(analytics.climate_bill_rollup(spark, sample_dir), "formatted")
    shuffle_input = re.search(r"\) Exchange\nInput \[\d+\]: (.*)", plan)[1]
    flag_columns = {"is_climate", "is_passed"}
    assert set(re.findall(r"(\w+)#", shuffle_input)) == {
        *BILL_KEY,
        *VERSION_ORDER,
        *flag_columns,
    }
    assert "row_number(), 1, Partial" in plan
    assert "PushedFilters: [IsNotNull(number)]" in plan
