from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotunda.llm import jobs
from rotunda.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.brute_force import group_rows
from tests.compare import assert_same_rows
from tests.llm.samples import prose, add_conflicting_columns

ITEM_SCHEMA = "doc_id bigint, source string, cluster bigint, n_tokens int"
LABELS = st.none() | st.integers(0, 4)


def assert_valid_bins(chunks, capacity: int) -> None:
    placements = [
        (chunk.bin_id, chunk.bin_offset, chunk) for chunk in chunks if chunk.n_tokens
    ]
    for contents in group_rows(placements).values():
        used_tokens = 0
        for offset, chunk in sorted(contents):
            assert offset == used_tokens
            used_tokens += chunk.n_tokens
        assert used_tokens <= capacity
        for column in ("source", "cluster"):
            labels = [
                chunk[column] for _, chunk in contents if chunk[column] is not None
            ]
            assert len(labels) == len(set(labels))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 12), LABELS, LABELS), min_size=1),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_compatible_bin(chunks, max_per_source):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidate_bins = [
            (-sum(item[0] for item in contents), bin_id)
            for bin_id, contents in enumerate([*bins, []])
            if sum(item[0] for item in contents) + size <= 12
            and (
                source is None
                or [item[1] for item in contents].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [item[2] for item in contents])
        ]
        negated_offset, bin_id = min(candidate_bins)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert list(pack_best_fit(*zip(*chunks), 12, max_per_source)) == expected


def test_handles_edge_case_documents(spark):
    rows = [(1, "a", 1, 25), (2, None, None, 20), (None, "b", 2, None), (3, "b", 2, -1)]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows + [(4, "c", 3, 2)] * 2, ITEM_SCHEMA)
    )
    chunks = pack_documents(docs, capacity=10).collect()
    assert_valid_bins(chunks, 10)
    expected_spans = [
        (1, 0, 10),
        (1, 10, 10),
        (1, 20, 5),
        (2, 0, 10),
        (2, 10, 10),
        (4, 0, 2),
        (4, 0, 2),
    ]
    assert_same_rows(
        [(c.doc_id, c.token_start, c.n_tokens, c.bin_id is None) for c in chunks],
        [
            *((*span, False) for span in expected_spans),
            (None, 0, 0, True),
            (3, 0, 0, True),
        ],
    )
    assert len({chunk.bin_id for chunk in chunks} - {None}) == 6
    assert pack_documents(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(docs, capacity=0)


def test_hot_key_is_spread_across_groups_regardless_of_partitioning(spark):
    skewed_df = spark.range(1500).select(F.greatest("id", F.lit(500)).alias("doc_id"))
    options = {
        "length": F.col("doc_id") * 7 % 90 + 1,
        "source": F.col("doc_id") % 11,
        "cluster": "doc_id",
        "capacity": 100,
        "group_pieces": 200,
    }
    chunks = pack_documents(skewed_df, **options).collect()
    assert_valid_bins(chunks, 100)
    assert (
        max(Counter(c.bin_id // 200 for c in chunks if c.doc_id == 500).values()) < 70
    )
    assert_same_rows(pack_documents(skewed_df.repartition(5), **options), chunks)


def test_merges_underfilled_bins_across_groups(spark):
    docs = spark.createDataFrame([(n, f"s{n}", n, 10) for n in range(110)], ITEM_SCHEMA)
    chunks = pack_documents(docs, capacity=100, group_pieces=11).collect()
    assert_valid_bins(chunks, 100)
    assert sorted(chunk.doc_id for chunk in chunks) == list(range(110))
    assert len({chunk.bin_id for chunk in chunks}) == 11


def test_assembled_sequences_preserve_chunk_order(spark):
    docs = spark.createDataFrame([(1, "a", 1, 5), (2, "b", 2, 1)], ITEM_SCHEMA)
    encoded_df = spark.createDataFrame(
        [(1, b"aaaabbbbccccddddeeee"), (2, b"zzzz")], ["doc_id", "ids"]
    )
    assert_same_rows(
        assemble_sequences(pack_documents(docs, capacity=3), encoded_df),
        [(0, [1], [0], b"aaaabbbbcccc"), (1, [1, 2], [0, 2], b"ddddeeeezzzz")],
    )


def test_job_packs_all_documents_with_high_utilization(spark, sample_dir):
    chunks = jobs.packed_documents(spark, sample_dir).collect()
    assert_valid_bins(chunks, 2048)
    n_docs = jobs.read_corpus_table(spark, sample_dir, "documents").count()
    assert len({chunk.doc_id for chunk in chunks}) == n_docs
    assert sum(c.n_tokens for c in chunks) > 0.98 * 2048 * len(
        {c.bin_id for c in chunks}
    )


def test_job_assigns_near_duplicates_to_different_bins(spark, tmp_path):
    text_a, text_b = prose(1, 100), prose(2, 100)
    texts = [
        (1, text_a),
        (2, f"{text_a} more"),
        (3, text_a.replace(" ", "  ").capitalize()),
    ]
    texts += [(None, text_b), (None, f"{text_b} more"), (None, prose(3, 100))]
    rows = [(*doc, f"s{n}") for n, doc in enumerate(texts)]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = jobs.packed_documents(spark, str(tmp_path)).orderBy("source").collect()
    bin_ids = [chunk.bin_id for chunk in chunks]
    assert len(bin_ids) == 6 and len(set(bin_ids[:3])) == 3 and bin_ids[3] != bin_ids[4]
    assert len({chunk.cluster for chunk in chunks}) == 3
