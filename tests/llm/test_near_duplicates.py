from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rotunda.llm import jobs, near_duplicates
from rotunda.llm.arrays import mix64
from rotunda.llm.bag_minhash import compute_signatures
from rotunda.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.samples import create_documents_df, tokenize_words, prose


def signed(*bags: dict[int, int], size: int) -> np.ndarray:
    elements, weights = np.array([pair for bag in bags for pair in bag.items()]).T
    bag_sizes = np.array([len(bag) for bag in bags])
    return compute_signatures(
        mix64(elements.astype(np.uint64)), weights, bag_sizes, size
    )


def compute_reference_components(rows) -> list[tuple[int, int]]:
    bags = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        bags[doc_id] = {
            hash((shingle, n)) for shingle in counts for n in range(counts[shingle])
        }
    component_ids = {doc_id: doc_id for doc_id in bags}
    for left_id, right_id in combinations(bags, 2):
        min_size, max_size = sorted((len(bags[left_id]), len(bags[right_id])))
        if 5 * min_size >= 4 * max_size and 9 * len(
            bags[left_id] & bags[right_id]
        ) >= 4 * (min_size + max_size):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: min_id if current_id == max_id else current_id
                for doc_id, current_id in component_ids.items()
            }
    return list(component_ids.items())


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = prose(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1, 3: 7}, {1: 6, 3: 2, 4: 1}),
        ({1: 700_000, 2: 3}, {1: 1_000_000}),
        (dict.fromkeys(range(9000), 1), dict.fromkeys(range(1000, 10_000), 1)),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(one, other):
    jaccard = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    assert np.equal(*signed(one, other, size=8192)).mean() == pytest.approx(
        jaccard, abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [{n: n, -1: 2} for n in range(1, 300)]
    batch_signatures = signed(*bags, {}, size=64)
    assert all(
        (signed(bags[n], size=64) == batch_signatures[n]).all()
        for n in range(0, 299, 7)
    )


@pytest.mark.parametrize("tile_shingles", [500_000, 3_000])
def test_clusters_match_all_pairs_comparison(spark, tile_shingles):
    rng, texts = Random(5), [prose("chain", 100)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [apply_random_edits(prose("crowd", 120), rng, 2) for _ in range(60)]
    texts += [f"{prose('passage', 100)} {prose(n, 5 + n)}" for n in range(40)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    expected = compute_reference_components(rows)
    assert 10 < len({component_id for _, component_id in expected}) < 100
    assert_same_rows(clusters_df.select("doc_id", "class_id"), expected)


def test_large_groups_of_duplicates_and_non_duplicates_skip_tiled_comparison(
    spark, monkeypatch
):
    tiled_row_counts = []

    def spy_compare_in_tiles(
        members, *args, original_fn=near_duplicates._compare_in_tiles
    ):
        tiled_row_counts.append(members.count())
        return original_fn(members, *args)

    monkeypatch.setattr(near_duplicates, "_compare_in_tiles", spy_compare_in_tiles)
    rng, original = Random(6), prose("original", 200)
    texts = [original] * 500 + [
        apply_random_edits(original, rng, 2) for _ in range(500)
    ]
    texts += [f"{prose('passage', 100)} {prose(n, 20)}" for n in range(500)]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df.groupBy("class_size").count(), [(1000, 1000), (1, 500)]
    )
    assert tiled_row_counts == [0]


def test_handles_edge_case_documents(spark):
    long_text = prose("long", 120_000)
    repeated_phrase = "tra la la la li "
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two, WORDS"),
        (6, "words two"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} more"),
        (9, repeated_phrase * 20),
        (10, repeated_phrase * 40),
    ]
    rows += [(11, prose(1, 8)), (12, prose(1, 9)), (None, prose(1, 8)), (None, "alone")]
    docs = create_documents_df(
        spark, [*rows, (13, "again"), (13, "again"), (13, "reused id")]
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 7),
        (8, 7),
        (9, 9),
        (10, 10),
    ]
    expected += [(11, 11), (12, 11), (None, 11), (None, None), *[(13, 13)] * 3]
    assert_same_rows(
        cluster_near_duplicates(docs).select("doc_id", "class_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([1, 3, 4, 6, 7, 9, 10, 11, None, 13, 13])
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    rows = (
        jobs.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    clusters_df = jobs.duplicate_classes(spark, sample_dir).select(
        "doc_id", "class_id", "keep"
    )
    assert_same_rows(
        clusters_df,
        [
            (doc_id, component_id, doc_id == component_id)
            for doc_id, component_id in compute_reference_components(rows)
        ],
    )
