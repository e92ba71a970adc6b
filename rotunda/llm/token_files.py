"""Token ids stored as Re-Pair grammars, with random access to any document or token range.

A store is a directory of two Parquet tables, written and committed by Spark:

- ``shards`` has one row per few megabytes of documents, in ascending ``doc_id`` order. A row holds
  their ids and token counts, plus the binary rules, expansion lengths and sequence of the shard's
  grammar. Its ``start`` offset is relative to its ``part``, the output partition of one task.
- ``parts`` has each partition's global token offset, ``part_start``. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotunda.llm.arrays import (
    to_list_array,
    from_byte_planes,
    lengths_to_offsets,
    to_byte_planes,
)
from rotunda.llm.frames import (
    select_keyed_texts,
    map_batches,
    iter_text_chunks,
    write_large_rows,
)
from rotunda.llm.grammar import Grammar, compress
from rotunda.llm.tokenizing import broadcast_encoder

SHARD_BYTES = 1 << 20

_SHARD_SCHEMA = """
    part int, start bigint, size bigint, min_doc_id bigint, max_doc_id bigint,
    doc_ids array<bigint>, n_tokens array<bigint>,
    first_rule int, rules binary, lengths binary, sequence binary"""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    min_count: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write to the new directory ``path``.

    A pair becomes a rule if it occurs ``min_count`` times in a shard of about ``shard_bytes`` of
    text; a longer document gets its own shard. A null or empty text is stored as just ``end_id``.
    Rows are not deduplicated. Null ``doc_id`` values sort first, and rows with the same ``doc_id``
    are ordered by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_shards(batches):
        start = 0
        for shard in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"], shard_bytes)
        ):
            ids, counts = get_encoder().encode(shard["text"])
            grammar = compress(np.insert(ids, np.cumsum(counts), end_id), min_count)
            yield {
                "part": shard["part"][:1],
                "start": [start],
                "size": [len(ids) + len(shard)],
                "min_doc_id": [pc.min(shard["doc_id"]).as_py()],
                "max_doc_id": [pc.max(shard["doc_id"]).as_py()],
                "doc_ids": to_list_array(shard["doc_id"], [len(shard)]),
                "n_tokens": to_list_array(counts + 1, [len(shard)]),
                "first_rule": [grammar.first_rule],
                "rules": [to_byte_planes(grammar.rules.T.ravel())],
                "lengths": [to_byte_planes(grammar.lengths)],
                "sequence": [to_byte_planes(grammar.sequence)],
            }
            start += len(ids) + len(shard)

    # Include the input partition id in the sort key to avoid skew from heavily duplicated rows.
    keyed_df = select_keyed_texts(docs).select(
        "doc_key.*", F.spark_partition_id().alias("split"), "text"
    )
    sorted_df = keyed_df.orderBy("doc_id", "text_hash", "split")
    sorted_df = sorted_df.select("doc_id", "text", F.spark_partition_id().alias("part"))
    write_large_rows(
        map_batches(sorted_df, encode_shards, _SHARD_SCHEMA), f"{path}/shards"
    )

    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes_df = shards_df.groupBy("part").agg(F.sum("size").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return each stored ``doc_id`` with its global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. If ``between`` gives an inclusive ``doc_id``
    range, only overlapping shards are read and only matching documents are decompressed.
    """

    def decode(batches):
        for shard, grammar in _decode_grammars(batches):
            doc_ids = shard["doc_ids"].values
            n_tokens = shard["n_tokens"].values.to_numpy()
            first, stop = 0, len(doc_ids)
            if between:
                non_null_ids = doc_ids.drop_null().to_numpy()
                first = doc_ids.null_count + np.searchsorted(
                    non_null_ids, between[0], "left"
                )
                stop = doc_ids.null_count + np.searchsorted(
                    non_null_ids, between[1], "right"
                )
            offsets = lengths_to_offsets(n_tokens)[first : stop + 1]
            ids = grammar.expand(offsets[0], offsets[-1]).astype("<u4", copy=False)
            yield {
                "doc_id": doc_ids[first:stop],
                "start": shard["start"].as_py() + offsets[:-1],
                "n_tokens": n_tokens[first:stop],
                "ids": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(ids, offsets - offsets[0])[1:-1]
                ],
            }

    shards_df = _read_shards(spark, path)
    if between:
        shards_df = shards_df.filter(
            (shards_df.max_doc_id >= between[0]) & (shards_df.min_doc_id <= between[1])
        )
    return map_batches(
        shards_df, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ``ids`` in ``[start, stop)``, one row per shard with its ``start`` offset."""

    def decode(batches):
        for shard, grammar in _decode_grammars(batches):
            offset = shard["start"].as_py()
            local_start = max(start - offset, 0)
            local_stop = min(stop - offset, shard["size"].as_py())
            ids = grammar.expand(local_start, local_stop).astype("<u4")
            yield {"start": [offset + local_start], "ids": [ids.tobytes()]}

    overlaps = (
        (F.col("start") < stop)
        & (F.col("start") + F.col("size") > start)
        & (start < stop)
    )
    return map_batches(
        _read_shards(spark, path).filter(overlaps), decode, "start bigint, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    # The parts table is small enough to broadcast: it has one row per write task.
    parts_df = F.broadcast(
        spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")
    )
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(parts_df, "part")
    )
    return shards_df.withColumn("start", F.col("part_start") + F.col("start"))


def _decode_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        rules, lengths, sequence = (
            from_byte_planes(shard[name].as_buffer())
            for name in ("rules", "lengths", "sequence")
        )
        pairs = np.stack(rules.reshape(2, -1), axis=1)
        yield shard, Grammar(shard["first_rule"].as_py(), pairs, lengths, sequence)
