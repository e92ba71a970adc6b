"""Benchmark decontamination with a distributed positional inverted index.

The index is partitioned by document. Each row of its table is a *segment*: a few megabytes of
documents with their terms and, for every term, a sorted list of the word positions where it occurs.
Building and searching the index therefore never shuffle postings, and even the most frequent term
has no posting list longer than a segment. A stored index can be reused across benchmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import (
    to_list_array,
    bounded_slices,
    from_byte_planes,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    sort_pairs,
    to_byte_planes,
)
from rotunda.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    select_keyed_texts,
    map_batches,
    map_texts,
    temp_column_name,
    write_large_rows,
)
from rotunda.llm.words import scan_words
from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize, new_scratch_folder

SEGMENT_BYTES = 4 << 20
BLOCK_CHARS = 8 << 20

_SEGMENT_SCHEMA = (
    f"doc_keys array<{DOC_KEY_TYPE}>, n_words array<bigint>, "
    "terms array<string>, counts binary, gaps binary"
)
_MATCH_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, item_id string, first_word bigint, last_word bigint"
)
_SEARCH_BATCH_SIZE = 1 << 19
_POSITION_MASK = (1 << 32) - 1


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build and persist an inverted index of ``docs`` (``doc_id``, ``text``), and return it.

    ``path`` must not exist yet and defaults to shared scratch space. The index can be read back as
    plain Parquet. Null and empty texts are indexed as documents with no words, and a text larger
    than ``segment_bytes`` gets its own segment. Other columns are ignored, and an empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    path = path or new_scratch_folder(spark)
    write_large_rows(
        map_texts(
            select_keyed_texts(docs),
            _build_index_segment,
            _SEGMENT_SCHEMA,
            segment_bytes,
        ),
        path,
    )
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def find_matches(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find where the items of ``benchmark_df`` (``item_id``, ``text``) occur in the indexed documents.

    Each n-gram of ``window`` words in an item is a phrase query. A shorter item is a single query,
    and an item with no words matches nothing. With ``slop`` 0 the phrase must match exactly.
    Otherwise its words must appear in order, each matched at its earliest position, with at most
    ``slop`` intervening words in total.

    Returns ``doc_key``, ``item_id`` as a string, and the zero-based ``first_word`` and ``last_word``
    of each span of overlapping matches. Items are deduplicated and hash-partitioned into blocks of
    about ``block_chars`` characters, which are cross-joined with the segments on the executors.
    """
    # Without the hint, Spark might collect all blocks on the driver for a broadcast join.
    pairs_df = index_df.crossJoin(
        _partition_benchmark(benchmark_df, block_chars).hint("shuffle_replicate_nl")
    )
    return map_batches(
        pairs_df, partial(_search_segment_block_pairs, window, slop), _MATCH_SCHEMA
    )


def build_contamination_report(
    index_df: DataFrame, matches_df: DataFrame, threshold_divisor: int = 20
) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    ``n_hit`` counts the words covered by any match. A document is contaminated if at least
    ``1 / threshold_divisor`` of its words are covered. Duplicate rows get identical results; rows
    that only share an id, or have a null id, are evaluated on their own text. An item with a null
    id counts towards ``n_hit`` but is omitted from ``item_ids``.
    """

    def accumulate_coverage(acc, span):
        new_words = span["last_word"] - F.greatest(acc["reach"], span["first_word"] - 1)
        return F.struct(
            F.greatest(acc["reach"], span["last_word"]).alias("reach"),
            (acc["words"] + F.greatest(new_words, F.lit(0))).alias("words"),
        )

    initial_coverage = F.expr("named_struct('reach', -1L, 'words', 0L)")
    spans = F.sort_array(F.collect_set(F.struct("first_word", "last_word")))
    hits_df = matches_df.groupBy("doc_key").agg(
        F.aggregate(spans, initial_coverage, accumulate_coverage)["words"].alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    indexed_docs_df = index_df.select(
        F.inline(F.arrays_zip("doc_keys", "n_words"))
    ).toDF("doc_key", "n_words")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return skew_join(indexed_docs_df, hits_df, ["doc_key"], "left").select(
        "doc_key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * threshold_divisor >= F.col("n_words"))).alias(
            "contaminated"
        ),
        "doc_key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    slop: int = 0,
    threshold_divisor: int = 20,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``build_contamination_report``, preserving all columns."""
    index_df = build_index(docs)
    join_key = temp_column_name()
    report_df = build_contamination_report(
        index_df, find_matches(index_df, benchmark_df, window, slop), threshold_divisor
    )
    contaminated_df = (
        report_df.filter("contaminated")
        .select(F.col("doc_key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, doc_key())
        .join(materialize(contaminated_df), join_key, "left_anti")
        .drop(join_key)
    )


def _build_index_segment(docs: pa.RecordBatch) -> dict:
    words = scan_words(docs["text"])
    encoded = words.strings().dictionary_encode()
    term_ids, positions = sort_pairs(
        encoded.indices.to_numpy(), np.arange(len(encoded))
    )
    return {
        "doc_keys": to_list_array(docs["doc_key"], [len(docs)]),
        "n_words": to_list_array(words.per_text, [len(docs)]),
        "terms": to_list_array(encoded.dictionary, [len(encoded.dictionary)]),
        "counts": [to_byte_planes(np.bincount(term_ids))],
        "gaps": [to_byte_planes(np.diff(positions, prepend=0))],
    }


def _partition_benchmark(benchmark_df: DataFrame, block_chars: int) -> DataFrame:
    """Group the benchmark into one row of ``items`` per ``block``, each in its own partition."""
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    items_df = items_df.select(
        *(F.make_valid_utf8(name).alias(name) for name in items_df.columns)
    )
    items_df = materialize(items_df.distinct())
    n_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_chars + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).cast("int")
    partitioned_df = items_df.withColumn("block", block_id).repartitionById(
        n_blocks, "block"
    )
    return partitioned_df.groupBy("block").agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )


@dataclass(frozen=True)
class _Postings:
    """A segment's posting lists, concatenated as sorted ``term << 32 | position`` keys."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, segment: pa.StructScalar) -> "_Postings":
        counts = from_byte_planes(segment["counts"].as_buffer())
        keys = parent_row_indices(counts) << 32 | np.cumsum(
            from_byte_planes(segment["gaps"].as_buffer())
        )
        return cls(
            np.append(keys, (len(counts) + 1) << 32), lengths_to_offsets(counts), counts
        )

    def next_position(
        self, term_ids: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position >= ``min_position``, or a sentinel past all documents."""
        positions = self.keys[
            np.searchsorted(self.keys, term_ids << 32 | min_position)
        ] - (term_ids << 32)
        return np.minimum(positions, 1 << 31)

    def occurrences(
        self, terms: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each match's row, first and last position, given one row of ``terms`` per n-gram."""
        rarest_first = np.argsort(self.counts[terms], axis=1)
        rarest_terms = terms[np.arange(len(terms)), rarest_first[:, 0]]
        for batch in bounded_slices(
            self.counts[rarest_terms], _SEARCH_BATCH_SIZE // (slop + 1)
        ):
            counts = self.counts[rarest_terms[batch]]
            row = parent_row_indices(counts) + batch.start
            anchor = (
                self.keys[concat_ranges(self.starts[rarest_terms[batch]], counts)]
                & _POSITION_MASK
            )
            first = np.subtract.outer(
                anchor - rarest_first[row, 0], np.arange(slop + 1)
            ).ravel()
            row = np.repeat(row, slop + 1)[first >= 0]
            first = first[first >= 0]
            for offsets in rarest_first.T[1:]:
                expected_pos = first + offsets[row]
                within_slop = (
                    self.next_position(terms[row, offsets[row]], expected_pos)
                    <= expected_pos + slop
                )
                row, first = row[within_slop], first[within_slop]
            last = first - 1
            for column in terms.T:
                last = self.next_position(column[row], last + 1)
            first_term_matches = self.next_position(terms[row, 0], first) == first
            is_match = first_term_matches & (last - first < terms.shape[1] + slop)
            yield row[is_match], first[is_match], last[is_match]


def _search_segment_block_pairs(
    window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Search each (segment, block) row, preprocessing a block once for all of its segments."""
    pairs = (row for batch in batches for row in batch.to_struct_array())
    for items, segments in groupby(pairs, lambda pair: pair["items"].values):
        yield from _search_segments(items, window, slop, segments)


def _search_segments(
    items: pa.StructArray, window: int, slop: int, segments: Iterator[pa.StructScalar]
) -> Iterator[dict]:
    item_ids = items.field("item_id")
    words = scan_words(items.field("text"))
    query_terms = words.strings().dictionary_encode()
    hashes, n_windows = words.shingles(window)
    item_idx = parent_row_indices(n_windows)
    starts = concat_ranges(lengths_to_offsets(words.per_text)[:-1], n_windows)
    # Deduplicate n-grams within each item so that each is searched for only once.
    _, unique_idx = np.unique(hashes.view(np.int64) + item_idx, return_index=True)
    item_idx = item_idx[unique_idx]
    starts = starts[unique_idx]
    lengths = np.minimum(words.per_text, window)[item_idx]

    for segment in segments:
        term_lookup = pc.index_in(
            query_terms.dictionary, segment["terms"].values
        ).fill_null(-1)
        term_ids = term_lookup.to_numpy().astype(np.int64)[
            query_terms.indices.to_numpy()
        ]
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        candidates = np.flatnonzero(
            missing_cumsum[starts + lengths] == missing_cumsum[starts]
        )
        postings = _Postings.of(segment)
        spans = [np.empty((3, 0), np.int64)]
        n_words = segment["n_words"].values.to_numpy()
        pos_to_doc = parent_row_indices(n_words)
        doc_starts = lengths_to_offsets(n_words)
        for length in np.unique(lengths[candidates]):
            same_length = candidates[lengths[candidates] == length]
            for batch in np.array_split(
                same_length, len(same_length) * length // _SEARCH_BATCH_SIZE + 1
            ):
                terms = term_ids[starts[batch, None] + np.arange(length)]
                for row, first, last in postings.occurrences(terms, slop):
                    same_doc = pos_to_doc[first] == pos_to_doc[last]
                    spans.append(
                        _merge_overlapping_spans(
                            item_idx[batch[row[same_doc]]],
                            first[same_doc],
                            last[same_doc],
                        )
                    )
        matched_item_idx, first, last = _merge_overlapping_spans(*np.hstack(spans))
        yield {
            "doc_key": segment["doc_keys"].values.take(pos_to_doc[first]),
            "item_id": item_ids.take(matched_item_idx),
            "first_word": first - doc_starts[pos_to_doc[first]],
            "last_word": last - doc_starts[pos_to_doc[first]],
        }


def _merge_overlapping_spans(
    item_idx: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping spans."""
    starts = np.sort(item_idx << 32 | first)
    ends = np.sort(item_idx << 32 | last)
    is_boundary = np.ones(len(item_idx) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK])
