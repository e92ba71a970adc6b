"""Weak word-level labels derived from document labels, for corpora without span annotations."""

from math import pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import GOLDEN_GAMMA, parent_row_indices
from rotunda.llm.frames import with_text_annotations, map_texts
from rotunda.llm.words import Words, scan_words
from rotunda.sinks.scratch import materialize

_STEM_BYTES = (4, 5, 6, 7, 8)
# Cap on the number of distinct word forms counted per stem in one text.
_MIN_WORD_FORMS = 3


def scan_lowercase_words(texts: pa.Array) -> Words:
    """Split lowercased texts into words. Code points map one to one, so their offsets are preserved."""
    return scan_words(pc.utf8_lower(texts))


def hash_word_cues(words: Words) -> list[np.ndarray]:
    """Return hashes of each word and its prefix stems, with 0 for stems longer than the word."""
    prefix = words.eight_bytes()
    stem_hashes = [
        (prefix & 256**size - 1) * (words.lengths >= size) * GOLDEN_GAMMA
        for size in _STEM_BYTES
    ]
    return [words.hashes(), *stem_hashes]


def label_toxic_spans(examples: DataFrame, min_lift: float = 8.0) -> DataFrame:
    """Add ``spans`` to a bounded sample of ``text`` and boolean ``label``, using only the labels.

    A word in a toxic text is tagged if it, or one of its stems, is at least ``min_lift`` times as
    frequent in toxic texts as in clean ones, and the difference is statistically significant after
    correcting for multiple comparisons.
    """
    toxic_cues = _select_toxic_cues(examples, min_lift)

    def tag_spans(texts: pa.Array) -> dict:
        words = scan_lowercase_words(texts)
        cues = np.array(hash_word_cues(words)).view(np.int64)
        is_toxic_cue = pc.is_in(cues.ravel(), toxic_cues).to_numpy(zero_copy_only=False)
        toxic_indices = np.flatnonzero(is_toxic_cue.reshape(cues.shape).any(axis=0))
        return {"spans": words.spans(toxic_indices, toxic_indices)}

    tagged_df = with_text_annotations(
        examples, "text", tag_spans, "spans array<struct<start: bigint, end: bigint>>"
    )
    return tagged_df.withColumn(
        "spans", F.when(F.col("label"), F.col("spans")).otherwise(F.array())
    )


def _select_toxic_cues(examples: DataFrame, min_lift: float) -> pa.Array:
    partial_counts_df = map_texts(
        examples, _count_cues, "cue bigint, texts double, toxic double, clean double"
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    counts_df = (
        partial_counts_df.groupBy("cue")
        .sum("texts", "toxic", "clean")
        .toDF(*partial_counts_df.columns)
    )
    counts_df = materialize(counts_df.filter(toxic + clean > 2))
    totals = counts_df.agg(F.count("*"), F.sum(toxic), F.sum(clean)).first()
    n_cues, total_toxic, total_clean = (1 + (total or 0) for total in totals)

    def llr_term(observed: Column, class_total: float) -> Column:
        expected = (toxic + clean) * class_total / (total_toxic + total_clean)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    # The one-sided p-value for a log-likelihood ratio (LLR) is about exp(-llr) / sqrt(4 pi llr).
    llr = F.greatest(
        llr_term(toxic, total_toxic) + llr_term(clean, total_clean), F.lit(0)
    )
    is_significant = n_cues * F.exp(-llr) <= F.sqrt(4 * pi * llr)
    meets_min_lift = toxic / total_toxic >= min_lift * clean / total_clean
    toxic_cues_df = counts_df.filter(
        (F.col("texts") > 1) & meets_min_lift & is_significant
    ).select("cue")
    return toxic_cues_df.toArrow()["cue"].combine_chunks()


def _count_cues(examples: pa.RecordBatch) -> dict:
    """Count each cue's toxic ``texts`` and its word forms in ``toxic`` and ``clean`` texts."""
    words = scan_lowercase_words(examples["text"])
    text_idx = parent_row_indices(words.per_text).view(np.uint64)
    cues = np.array(hash_word_cues(words))
    _, distinct_words = np.unique(cues[0] + text_idx, return_index=True)
    cue = cues[:, distinct_words].ravel()
    text_idx = np.tile(text_idx[distinct_words], len(cues))
    cue, text_idx = cue[cue > 0], text_idx[cue > 0]
    _, first_idx, form_counts = np.unique(
        cue + text_idx, return_index=True, return_counts=True
    )
    cue, cue_idx = np.unique(cue[first_idx], return_inverse=True)
    is_toxic = examples["label"].to_numpy(zero_copy_only=False)[text_idx[first_idx]]
    return {
        "cue": cue.view(np.int64),
        "texts": np.bincount(cue_idx, is_toxic),
        "toxic": np.bincount(
            cue_idx, is_toxic * np.minimum(form_counts, _MIN_WORD_FORMS)
        ),
        "clean": np.bincount(
            cue_idx, ~is_toxic * np.minimum(form_counts, _MIN_WORD_FORMS)
        ),
    }
