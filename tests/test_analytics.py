"""Tests for analytics with no exact SQL spec: graph algorithms and approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from rotunda.analytics import estimates, jobs, leaderboards
from rotunda.sources.tables import read_table
from rotunda.specs import load_spec_sql
from tests import brute_force
from tests.compare import assert_same_rows, connect
from tests.rows import make_climate_bill, table


def load_sponsor_graphs(data_dir: str, columns: str, condition: str = "true") -> dict:
    edges_sql = f"SELECT state, {columns} FROM ({load_spec_sql('climate_sponsors')}) WHERE {condition}"
    return brute_force.group_rows(connect(data_dir).sql(edges_sql).fetchall())


def test_pagerank_matches_reference_solution(spark, data_dir):
    graphs = load_sponsor_graphs(
        data_dir, "ocd_person_id, session || ' ' || bill_key, is_primary"
    )
    expected = [
        (*state, *row)
        for state in graphs
        for row in brute_force.pagerank(graphs[state])
    ]
    assert_same_rows(jobs.cosponsor_pagerank(spark, data_dir), expected)


def test_champion_distance_matches_reference_search(spark, data_dir):
    graphs = load_sponsor_graphs(
        data_dir, "ocd_person_id, session || ' ' || bill_key", "is_passed"
    )
    expected = []
    for state, edges in graphs.items():
        bill_counts = Counter(person for person, _ in edges)
        champion = max(sorted(bill_counts), key=bill_counts.get)
        hops = brute_force.hop_distances(edges, champion)
        expected += [
            (*state, person, champion, hops.get(person)) for person in bill_counts
        ]
    assert_same_rows(jobs.champion_distance(spark, data_dir), expected)


def test_rank_sponsors_by_topic_accepts_custom_topics(spark):
    versions_df = table(
        spark, "bill_versions", make_climate_bill(1, "AB1", title="Bees and boats")
    )
    sponsorship = {"bill_number": "AB 1", "ocd_person_id": "p"}
    sponsorships_df = table(spark, "sponsorships", sponsorship, sponsorship)
    topics = {"farming": ["Bees", "cows"], "harbors": ["boats"], "space": ["rockets"]}
    assert_same_rows(
        leaderboards.rank_sponsors_by_topic(versions_df, sponsorships_df, topics),
        [("XA", "farming", 1, "p", 1), ("XA", "harbors", 1, "p", 1)],
    )


def test_small_distinct_counts_are_exact(spark, data_dir):
    exact_counts = connect(data_dir).sql("""SELECT state, session, count(*),
                  count(DISTINCT ocd_person_id), count(DISTINCT ocd_bill_id)
           FROM sponsorships GROUP BY ROLLUP (state, session)""")
    assert_same_rows(
        jobs.approx_distinct_sponsors(spark, data_dir).drop("level"),
        exact_counts.fetchall(),
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "'XA' AS state",
        "string(id % 3) AS session",
        "string(id % 100000) AS ocd_person_id",
        "string(NULL) AS ocd_bill_id",
    )
    counts_df, counts_with_duplicates_df = (
        estimates.estimate_distinct_counts(
            estimates.build_distinct_sketches(input_df)
        ).drop("sponsorship_rows")
        for input_df in (df, df.union(df).repartition(5))
    )
    assert_same_rows(counts_df, counts_with_duplicates_df)
    level_counts = Counter(row.level for row in counts_df.collect())
    assert level_counts == {"state_session": 3, "state": 1, "all": 1}
    assert all(
        abs(row.sponsors - 100_000) < 5_000 and not row.bills
        for row in counts_df.collect()
    )


def test_days_to_passage_quantiles_are_within_rank_error(spark, data_dir):
    durations = connect(data_dir).sql(
        """SELECT first(state ORDER BY seen_at, version_id),
                  (min(seen_at) FILTER (status = 4))::DATE - min(seen_at)::DATE AS days
           FROM bill_versions WHERE bill_id IS NOT NULL
           GROUP BY bill_id HAVING days IS NOT NULL ORDER BY days"""
    )
    durations = durations.fetchall()
    results = jobs.approx_days_to_passage(spark, data_dir).collect()
    assert {row.state for row in results} == {None, *(state for state, _ in durations)}
    for row in results:
        days = [duration for state, duration in durations if row.state in (None, state)]
        assert row.bills == len(days)
        tolerance = 0.005 * len(days) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[-3:]):
            min_rank = bisect_left(days, value) + 1
            max_rank = bisect_right(days, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(days) <= max_rank + tolerance
            )


def test_frequent_sponsors_are_within_error_bounds(spark, data_dir):
    assert_frequent_name_estimates(read_table(spark, data_dir, "sponsorships"))


def test_frequent_sponsors_are_within_error_bounds_when_sketch_overflows(spark):
    name = F.when(F.col("id") % 2 == 0, F.floor(F.pow(5000, F.rand(1)))).otherwise(
        -F.col("id")
    )
    assert_frequent_name_estimates(
        spark.range(1_000_000).select(name.cast("string").alias("sponsor_name"))
    )


def assert_frequent_name_estimates(sponsorships_df) -> None:
    non_null_df = sponsorships_df.filter("sponsor_name IS NOT NULL")
    total_rows = non_null_df.count()
    exact_counts_df = (
        non_null_df.groupBy("sponsor_name")
        .count()
        .filter(F.col("count") >= 0.0008 * total_rows)
    )
    allowed_counts = dict(exact_counts_df.collect())
    results = estimates.find_frequent_sponsors(sponsorships_df).collect()
    required_names = {
        name for name, count in allowed_counts.items() if count >= 0.001 * total_rows
    }
    assert (
        required_names
        and required_names
        <= {row.sponsor_name for row in results}
        <= allowed_counts.keys()
    )
    for row in results:
        assert (
            abs(row.estimated_rows - allowed_counts[row.sponsor_name])
            <= 0.0001 * total_rows
        )
        assert row.total_rows == total_rows
