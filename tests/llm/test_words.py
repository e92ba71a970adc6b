import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotunda.llm.arrays import (
    bounded_slices,
    from_byte_planes,
    parent_row_indices,
    row_sums,
    sort_pairs,
    to_byte_planes,
)
from rotunda.llm.frames import with_text_annotations, sample_per_label
from rotunda.llm.words import WHITESPACE_TRANSLATION_TABLE, scan_words
from tests.llm.samples import tokenize_words

TEXTS = st.lists(
    st.none() | st.text("aB1é𝒜\N{KELVIN SIGN}_.\0 \n\t", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_scan_words_matches_regex_tokens_and_offsets(texts):
    words = scan_words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]
    assert words.per_text.tolist() == [len(tokenize_words(text)) for text in texts]
    text_indices = parent_row_indices(words.per_text)
    starts = words.code_points(words.starts, text_indices)
    ends = words.code_points(words.starts + words.lengths, text_indices)
    span_tokens = [
        tokenize_words(texts[index][start:end])
        for index, start, end in zip(text_indices, starts, ends)
    ]
    assert span_tokens == [[word] for word in words.strings().to_pylist()]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_map_one_to_one_to_distinct_tokens(texts):
    tokens = scan_words(
        pa.array([*texts, "x" * 40 + "a " + "x" * 40 + "b"]),
        WHITESPACE_TRANSLATION_TABLE,
    )
    strings = tokens.strings().to_pylist()
    hashes = tokens.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_shingles_do_not_cross_text_boundaries():
    shingles, counts = scan_words(
        pa.array(["a b c", None, "A, b", "b c", "c b", "b"])
    ).shingles(2)
    assert counts.tolist() == [2, 0, 1, 1, 1, 1]
    assert shingles[:2].tolist() == shingles[2:4].tolist() and len(set(shingles)) == 4


def test_ragged_array_helpers():
    assert row_sums(np.array([True, True, False]), np.array([0, 2, 1, 0])).tolist() == [
        0,
        2,
        0,
        0,
    ]
    slices = bounded_slices(np.array([2, 2, 9, 0, 1]), 4)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [(0, 2), (2, 3), (3, 5)]
    for max_key in (9, 1 << 62):
        major, minor = sort_pairs(np.array([max_key, 1, 1]), np.array([0, 7, 3]))
        assert (major.tolist(), minor.tolist()) == ([1, 1, max_key], [3, 7, 0])
    assert from_byte_planes(to_byte_planes(np.array([-5, 70_000]))).tolist() == [
        -5,
        70_000,
    ]


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # Synthetic bytes that are deliberately invalid UTF-8.
    df = spark.sql("SELECT string(X'61FF62') AS text")
    annotated_df = with_text_annotations(
        df, "text", lambda texts: {"seen": texts}, "seen string"
    )
    assert annotated_df.select(F.hex("seen")).first() == ("61EFBFBD62",)


def test_sample_per_label_caps_size_and_keeps_rare_labels(spark):
    labels_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 7).alias("label")
    )
    counts_df = (
        sample_per_label(labels_df.union(labels_df), 100)
        .groupBy("label", "weight")
        .count()
    )
    assert sorted(counts_df.collect()) == [(False, 4993 / 50, 50), (True, 1, 7)]
