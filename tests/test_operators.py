from fractions import Fraction
from itertools import combinations, groupby, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rotunda.operators import graphs, scaling
from rotunda.operators.fuzzy import find_fuzzy_matches
from rotunda.operators.groups import MAX_GROUP_ROWS, dispatch_by_group_size
from rotunda.operators.joins import (
    broadcast_if_small,
    skew_join,
    bloom_prefilter,
    salted_join,
)
from rotunda.operators.pairs import TileSize, find_closest_partners, count_shared_items
from rotunda.operators.ranking import latest_per_key, top_n_per_key, with_rank
from rotunda.operators.scaling import principal_axis
from rotunda.operators.sequences import collapse_runs, with_row_number, sequence_rows
from rotunda.sinks.scratch import materialize
from tests import brute_force
from tests.compare import assert_same_rows

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TILE_SIZES = {
    "whole": TileSize(),
    "blocks": TileSize(members=6),
    "parts": TileSize(members=6, links=12, items=2, parts=2),
}


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [
        ("a", 1, 1, "old"),
        ("a", 2, 2, None),
        ("a", None, 9, "undated"),
        (None, 1, 3, "x"),
    ]
    df = spark.createDataFrame(rows * 2, "key string, at int, id int, value string")
    assert_same_rows(latest_per_key(df, ["key"], ["at", "id"]), [rows[1], rows[3]])


def test_top_n_per_key_and_overall(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 3), ("b", 2)], "key string, n int"
    )
    order_by = [F.desc("n")]
    assert_same_rows(
        top_n_per_key(df, ["key"], order_by, 1), [("a", 3, 1), ("b", 2, 1)]
    )
    assert_same_rows(
        top_n_per_key(df, [], order_by, 3), [("a", 3, 1), ("a", 3, 2), ("b", 2, 3)]
    )


def test_ties_share_a_rank(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", 1), ("b", 1)], "key string, n int"
    )
    expected = [("a", 5, 1), ("a", 5, 1), ("a", 1, 3), ("b", 1, 1)]
    assert_same_rows(with_rank(df, ["key"], "n", "rank"), expected)


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    left = spark.createDataFrame([("a",), (None,)], "key string")
    right = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "key string, n int")
    assert_same_rows(
        skew_join(left, right, ["key"], "left"), [("a", 1), ("a", 2), (None, None)]
    )
    assert_same_rows(skew_join(left, right, ["key"], match_nulls=True), right)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(spark.range(1), spark.createDataFrame([(0,)], "id int"), ["id"])


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 200_000, 10).union(spark.sql("SELECT bigint(NULL)"))
    filtered = bloom_prefilter(
        spark.range(200_000).union(keys.filter("id IS NULL")), keys, ["id"]
    )
    assert keys.subtract(filtered).isEmpty() and filtered.count() < 20_100


def test_broadcast_if_small_respects_row_limit(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n_keys in (5, 6):
        skew_join(
            spark.range(99), broadcast_if_small(spark.range(n_keys), 5), ["id"]
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == (n_keys == 5)


def test_large_materialized_table_with_small_file_size_is_not_broadcast(spark, capsys):
    large_df = materialize(spark.range(600_000).select((F.col("id") % 10).alias("id")))
    joined = skew_join(large_df, spark.range(2_000_000), ["id"])
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    skew_join(large_df, materialize(spark.range(5)), ["id"]).explain()
    assert "BuildRight" in capsys.readouterr().out
    assert_same_rows(joined.groupBy("id").count(), [(n, 60_000) for n in range(10)])


def test_salted_join_matches_plain_join(spark):
    left = spark.range(200).withColumn("key", F.least("id", F.lit(3)))
    right = spark.createDataFrame(
        [(1, "x"), (3, "y"), (3, "z")], "key bigint, value string"
    )
    assert_same_rows(salted_join(left, right, ["key"], "id"), left.join(right, "key"))


def test_dispatch_routes_each_group_by_size(spark, configure):
    configure({MAX_GROUP_ROWS: "2"})
    df = spark.createDataFrame([("a",)] * 2 + [("b",), (None,)] * 3, "key string")
    tag_small, tag_large = (
        lambda subset, tag=tag: subset.withColumn("way", F.lit(tag)) for tag in "SL"
    )
    actual = dispatch_by_group_size(df, ["key"], tag_small, tag_large)
    assert_same_rows(actual, [("a", "S")] * 2 + [("b", "L"), (None, "L")] * 3)


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCING_CONF)
    df = spark.range(3000).withColumn("key", F.col("id") >= 10).repartition(5)
    by_key = with_row_number(df, ["key"], ["id"]).select("id", "position")
    assert_same_rows(by_key, [(n, n + 1 if n < 10 else n - 9) for n in range(3000)])
    overall = with_row_number(df, [], [F.desc("id")]).select("id", "position")
    assert_same_rows(overall, [(n, 3000 - n) for n in range(3000)])


def test_lag_and_lead_do_not_cross_keys(spark, either_way):
    df = spark.createDataFrame(
        list(product(["a", None], [5, 6, 7, 8])), "key string, n int"
    )
    expected_per_key = [(5, 1, None, 6), (6, 2, 5, 7), (7, 3, 6, 8), (8, 4, 7, None)]
    actual = sequence_rows(df, ["key"], ["n"], ["n"], ["n"])
    assert_same_rows(
        actual, [(key, *row) for key in ("a", None) for row in expected_per_key]
    )


def test_collapse_runs_handles_runs_spanning_partitions(spark, configure, either_way):
    configure(NO_COALESCING_CONF)
    values = [*Random(1).choices("xy", k=60), *"x" * 200, "y", "x"]
    rows = [("hot", i, value) for i, value in enumerate(values)] + [("cold", 0, "x")]
    expected = [("cold", 0, "x", 1, 1, None)]
    start = 0
    for run_number, (value, run) in enumerate(groupby(values), start=1):
        end = start + len(list(run))
        expected.append(
            (
                "hot",
                start,
                value,
                run_number,
                end - start,
                end if values[end:] else None,
            )
        )
        start = end
    df = spark.createDataFrame(rows * 2, "key string, at int, value string")
    assert_same_rows(collapse_runs(df, ["key"], ["at"], "value", ["at"]), expected)


def generate_links_and_expected_pairs(spark, at_least: int):
    """Return random member-item links in two groups and their expected pairs, by brute force."""
    rng = Random(at_least)
    items_by_member = {
        (group, f"m{member}é"): {
            item: rng.choice([-1, 0, 1])
            for item in range(16)
            if not item or rng.random() < 0.3
        }
        for group, member in product("gh", range(20))
    }
    pairs = []
    for (group, a), (other_group, b) in combinations(sorted(items_by_member), 2):
        items_a, items_b = items_by_member[group, a], items_by_member[other_group, b]
        shared = items_a.keys() & items_b.keys()
        if group == other_group and len(shared) >= at_least:
            dot_product = sum(items_a[item] * items_b[item] for item in shared)
            pairs.append(
                (group, a, b, len(items_a), len(items_b), len(shared), dot_product)
            )
    links = [
        (*key, *link)
        for key, items in items_by_member.items()
        for link in items.items()
    ]
    df = spark.createDataFrame(links, "g string, member string, item int, weight int")
    return materialize(df), pairs


@pytest.mark.parametrize("tile", TILE_SIZES)
@pytest.mark.parametrize("at_least", [2, 3])
def test_count_shared_items_matches_brute_force(spark, tile, at_least):
    links, expected = generate_links_and_expected_pairs(spark, at_least)
    assert_same_rows(
        count_shared_items(links, ["g"], at_least, TILE_SIZES[tile]), expected
    )


@pytest.mark.parametrize("tile", TILE_SIZES)
def test_closest_partners_match_brute_force(spark, tile):
    links, pairs = generate_links_and_expected_pairs(spark, 2)
    directed_pairs = [
        (g, *pair, *totals[2:])
        for g, a, b, *totals in pairs
        for pair in ((a, b), (b, a))
    ]
    expected = []
    for member, partners in brute_force.group_rows(directed_pairs, 2).items():
        partners.sort(
            key=lambda partner: (-partner[2] / partner[1], -partner[1], partner[0])
        )
        expected += [
            (*member, *partner, rank)
            for rank, partner in enumerate(partners[:2], start=1)
        ]
    assert_same_rows(
        find_closest_partners(links, ["g"], 2, 2, TILE_SIZES[tile]), expected
    )


def test_top_k_candidates_are_bounded_for_unanimous_votes(spark):
    votes = spark.range(2000 * 4).selectExpr(
        "'g' AS g", "string(id div 4) AS member", "id % 4 AS item", "1 AS weight"
    )
    n_blocks = 4
    assert count_shared_items(votes, ["g"], closest=3).count() <= 2000 * 3 * n_blocks


def test_top_k_candidates_are_bounded_for_long_voting_records(spark, tmp_path):
    votes = np.random.default_rng(0).choice([-1, 1], (300, 4200))
    member, item = np.indices(votes.shape).reshape(2, -1)
    links = {
        "member": (member + 100).astype(str),
        "item": item,
        "weight": votes.ravel(),
    }
    pq.write_table(pa.table(links), tmp_path / "links.parquet", row_group_size=100_000)
    links = spark.read.parquet(str(tmp_path)).withColumn("g", F.lit(1))
    candidates = count_shared_items(links, ["g"], closest=3).collect()
    agreement = votes @ votes.T - 9000 * np.eye(300, dtype=int)
    top_k = np.argsort(-agreement, kind="stable")[:, :3]
    expected = {
        (*sorted((a + 100, b + 100)), agreement[a, b])
        for a in range(300)
        for b in top_k[a]
    }
    actual = {
        (int(pair.member_a), int(pair.member_b), pair.weighted) for pair in candidates
    }
    assert actual == expected
    assert len(candidates) <= 3 * 300


def test_count_shared_items_drops_pairs_below_min_overlap(spark):
    links, pairs = generate_links_and_expected_pairs(spark, 2)
    expected = [pair for pair in pairs if 3 * pair[5] >= pair[3] + pair[4]]
    actual = count_shared_items(
        links, ["g"], 2, TILE_SIZES["blocks"], min_overlap=Fraction(1, 2)
    )
    assert_same_rows(actual, expected)


def test_members_of_hot_items_pair_only_when_sharing_another_item(spark):
    members = spark.range(60_000).selectExpr("'g' AS g", "string(id) AS member", "id")
    items = F.expr("explode(array(-1 - id div 2 % 3, id div 2)) AS item")
    links = members.select("g", "member", items)
    assert (
        count_shared_items(links.withColumn("weight", F.lit(1)), ["g"]).count()
        == 30_000
    )


def test_item_shared_by_all_members_generates_no_pairs_by_itself(spark):
    hot_item_links = spark.range(200_000).selectExpr(
        "'g' AS g", "string(id) AS member", "0 AS item"
    )
    links = hot_item_links.union(spark.createDataFrame([("g", "1", 1), ("g", "2", 1)]))
    actual = count_shared_items(links.withColumn("weight", F.lit(1)), ["g"])
    assert_same_rows(actual, [("g", "1", "2", 2, 2, 2, 2)])


@pytest.mark.parametrize("crowded", [1000, 2, 0])
def test_fuzzy_matches_equal_brute_force(spark, crowded):
    rng = Random(crowded)
    queries, candidates = (
        [(rng.choice("gh"), "".join(rng.choices("abé𝒜", k=n % 10))) for n in range(300)]
        for _ in range(2)
    )
    distances = {
        (key, query, candidate): brute_force.edit_distance(query, candidate)
        for (key, query), (other_key, candidate) in product(queries, candidates)
        if key == other_key
    }
    actual = find_fuzzy_matches(
        spark.createDataFrame(queries, "key string, query string"),
        spark.createDataFrame(candidates, "key string, candidate string"),
        ["key"],
        max_distance=2,
        crowded=crowded,
    )
    assert_same_rows(
        actual, [(*pair, edits) for pair, edits in distances.items() if edits <= 2]
    )


def test_connected_components_handle_long_chains(spark, either_way):
    rng = Random(3)
    chain = rng.sample(range(60), 60)
    links = [
        ("chain", member, i + step) for i, member in enumerate(chain) for step in (0, 1)
    ]
    links += [("sparse", rng.randrange(50), rng.randrange(60)) for _ in range(70)]
    links += [("alone", 1, 1), ("alone", 1, 1)]
    expected = {
        (*group, member, min(brute_force.hop_distances(graph, member)))
        for group, graph in brute_force.group_rows(links).items()
        for member, _ in graph
    }
    df = spark.createDataFrame(links, "g string, member bigint, item int")
    assert_same_rows(graphs.connected_components(df, ["g"]), expected)


def test_hops_exclude_unreachable_members(spark, either_way):
    items = {1: "ab", 2: "bcd", 3: "de", 4: "ad", 5: "xy", 6: "ef"}
    links = [
        ("g", member, item, member == "a") for item in items for member in items[item]
    ]
    schema = "g string, member string, item int, is_source boolean"
    df = spark.createDataFrame([*links, ("h", "a", 1, False)], schema)
    actual = graphs.hops_from_sources(df, ["g"])
    assert_same_rows(
        actual, [("g", m, hops) for m, hops in zip("abcdef", [0, 1, 2, 1, 2, 3])]
    )


def test_hops_along_chain_ending_in_hot_item(spark, either_way):
    links = [(f"m{n + step}", n) for n in range(7) for step in (0, 1)]
    links += [(f"m{n}", 7) for n in range(7, 60)]
    df = spark.createDataFrame(links, "member string, item int")
    actual = graphs.hops_from_sources(
        df.selectExpr("*", "1 g", "member = 'm0' is_source"), ["g"]
    )
    assert_same_rows(actual.drop("g"), brute_force.hop_distances(links, "m0").items())


@pytest.mark.parametrize("crowd", [0, 2])
def test_followers_are_deduplicated_across_hot_items(spark, crowd):
    rng = Random(crowd)
    item_members = [
        (item, rng.sample(range(25), rng.randint(1, 12))) for item in range(15)
    ]
    links = [
        (f"m{n}", item, rng.random() < 0.4)
        for item, members in item_members
        for n in members
    ]
    df = spark.createDataFrame(links, "member string, item int, leads boolean")
    actual = graphs.count_distinct_followers(df.withColumn("g", F.lit(1)), ["g"], crowd)
    assert_same_rows(
        actual.drop("g"), [row[:2] for row in brute_force.pagerank(links) if row[1]]
    )


def test_follower_count_avoids_pair_explosion_on_two_hot_items(spark):
    members = spark.range(200_000).selectExpr(
        "1 g", "string(id) member", "id % 2 = 0 leads"
    )
    actual = graphs.count_distinct_followers(
        members.withColumn("item", F.explode(F.lit([1, 2]))), ["g"]
    )
    assert_same_rows(actual.groupBy("followers").count(), [(100_000, 100_000)])


@pytest.mark.parametrize(
    "max_rows", [1000, 50, 3], ids=["whole", "pooled", "across_tasks"]
)
def test_pagerank_matches_exact_solution(spark, configure, monkeypatch, max_rows):
    monkeypatch.setattr(graphs, "EDGES_PER_NODE", 3)
    configure({MAX_GROUP_ROWS: str(max_rows)})
    # Uppercase marks an item's leaders. The graph has a cycle, dangling nodes and leaderless items.
    items = ["Abc", "BDEFGHa", "Abd", "CXa", "Ya", "ce", "Z", "DEFGHb", *["XYab"] * 10]
    links = [
        (name.lower(), i, name.isupper())
        for i, names in enumerate(items)
        for name in names
    ]
    df = spark.createDataFrame(links, "member string, item int, leads boolean")
    df = df.withColumn("g", F.lit("g"))
    actual = graphs.count_distinct_followers(df, ["g"]).join(
        graphs.pagerank(df, ["g"]), ["g", "member"], "right"
    )
    assert_same_rows(actual.drop("g").na.fill(0), brute_force.pagerank(links))


def test_tiling_broadcasts_counts_and_blocks_but_not_links(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        if "weight" in df.columns:
            df.explain()
        return materialize(df)

    monkeypatch.setattr("rotunda.operators.pairs.materialize", explain_and_materialize)
    columns = [
        "0 AS g",
        "string(id % 20) AS member",
        "id DIV 20 AS item",
        "1 AS weight",
    ]
    links = materialize(spark.range(40_000, numPartitions=1).selectExpr(*columns))
    actual = count_shared_items(links, ["g"], tile=TileSize(links=30_000))
    assert_same_rows(actual.groupBy("shared").count(), [(2000, 190)])
    plans = capsys.readouterr().out
    assert plans.count("BuildRight") == 2 and "BuildLeft" not in plans


def test_principal_axis_reaches_optimal_fit(spark, either_way):
    rng = np.random.default_rng(5)
    rank_one = np.outer(rng.normal(size=20), rng.normal(size=12))
    matrices = {
        "rank one": rank_one,
        "noisy": (rank_one + rng.normal(size=(20, 12))) * (rng.random((20, 12)) < 0.8),
        "nearly tied": np.diag([1, 0.99, 0.98, 0.97, 0.5, 0.1]),
    }
    cells = {
        name: [
            (f"m{j}", i, float(value))
            for (i, j), value in np.ndenumerate(matrix)
            if value
        ]
        for name, matrix in matrices.items()
    }
    rows = [(name, *cell) for name in cells for cell in cells[name]]
    df = spark.createDataFrame(rows, "g string, member string, item int, value double")
    axes = brute_force.group_rows(principal_axis(df, ["g"]).collect())
    for name in matrices:
        axis = dict(axes[(name,)])
        assert np.mean(np.square(list(axis.values()))) == pytest.approx(1)
        assert brute_force.relative_fit(cells[name], axis) > 0.9999
        assert axis["m0"] > 0


def test_single_task_and_distributed_solvers_converge_after_restarts(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(scaling, "STEPS_PER_START", 3)
    cells = [("g", f"m{n}", n, 2 / (n + 1)) for n in range(8)]
    df = spark.createDataFrame(cells, "g string, member string, item int, value double")
    single_task_axis = dict(principal_axis(df, ["g"]).drop("g").collect())
    assert single_task_axis == pytest.approx(
        {f"m{n}": 8**0.5 * (n == 0) for n in range(8)}, abs=1e-5
    )
    configure({MAX_GROUP_ROWS: "3"})
    distributed_axis = dict(principal_axis(df, ["g"]).drop("g").collect())
    assert distributed_axis == pytest.approx(single_task_axis, abs=1e-8)
