import numpy as np
import pytest

from rotunda.llm import jobs, vector_search
from rotunda.llm.vector_search import quantize, top_k_inner_products
from tests.compare import assert_same_rows
from tests.llm.samples import assert_matches_spec, add_conflicting_columns


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        candidates = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in vectors if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def clustered(random: np.random.Generator, count: int) -> np.ndarray:
    """Generate tightly clustered vectors with nearly equal norms."""
    points = (
        random.choice(random.normal(size=(12, 8)), count)
        + random.normal(size=(count, 8)) / 9
    )
    return (points * 9000 / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)


def stretched(random: np.random.Generator, count: int) -> np.ndarray:
    """Generate vectors with widely varying norms."""
    return (
        random.normal(size=(count, 8)) * random.lognormal(2, 1.5, (count, 1))
    ).astype(int)


def tied(random: np.random.Generator, count: int) -> np.ndarray:
    """Generate heavily duplicated vectors, with one value in about a third of the rows."""
    return np.where(
        random.random((count, 1)) < 1 / 3, 1, random.integers(-1, 2, (count, 3))
    )


@pytest.mark.parametrize("make", [clustered, stretched, tied])
def test_top_k_matches_brute_force(spark, make):
    vectors = list(enumerate(make(np.random.default_rng(0), 900).tolist()))
    size_options = {"shard_rows": 250, "block_rows": 25, "seed_rows": 40}
    result_df = top_k_inner_products(
        table(spark, vectors[::15]), table(spark, vectors), 7, **size_options
    )
    assert_same_rows(result_df, brute_force_top_k(vectors[::15], vectors, 7))


@pytest.mark.parametrize(
    ("make", "way"), [(clustered, "_by_coordinates"), (stretched, "_by_length")]
)
def test_threshold_selects_bucket_pruning_strategy(monkeypatch, make, way):
    pair_counts = {"_by_coordinates": 0, "_by_length": 0}
    for name in pair_counts:

        def prune_spy(
            queries, bucket, *bounds, name=name, prune=getattr(vector_search, name)
        ):
            pair_counts[name] += len(queries.ids) * len(bucket.ids)
            return prune(queries, bucket, *bounds)

        monkeypatch.setattr(vector_search, name, prune_spy)
    values = make(np.random.default_rng(1), 20_000)
    vectors = vector_search._Vectors(
        np.arange(len(values)), values, np.linalg.norm(values, axis=1)
    )
    vector_search._search_top_k(
        vectors[:50], vectors, np.full(50, np.iinfo(np.int64).min), 5
    )
    assert (
        max(pair_counts, key=pair_counts.get) == way
        and pair_counts["_by_length"] < 50 * len(values) / 5
    )


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [-5]),
        (5, [1, 1, 9]),
        (6, [2**30 + 1, 2**30]),
    ]
    valid_rows += [(5, [1, 1, 9]), (7, [2**30 + 1, 1])]
    df = table(spark, [*valid_rows, (8, None), (9, [None, 1]), (None, [9, 9])])
    assert_same_rows(
        top_k_inner_products(df, df),
        brute_force_top_k(dict(valid_rows).items(), valid_rows, 20),
    )
    assert top_k_inner_products(df, df.limit(0)).isEmpty()
    assert top_k_inner_products(df.limit(0), df).isEmpty()
    overflow_df = table(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    assert_same_rows(
        top_k_inner_products(overflow_df.limit(1), overflow_df),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))],
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    vector = [0.5, -0.001, None, float("nan"), float("-inf")]
    df = spark.createDataFrame([(vector,)], "v array<float>")
    assert df.select(quantize("v")).first()[0] == [32, -1, None, None, None]


def test_nearest_embeddings_matches_sql_spec(spark, sample_dir):
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert_matches_spec(result_df, sample_dir, "nearest_embeddings")
