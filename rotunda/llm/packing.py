"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). The pieces are sorted and distributed round-robin into fixed-size
groups, so each group reflects the corpus's mix of sources and lengths and holds as few duplicates
as possible. Each group is packed longest first (best-fit decreasing). Under-filled bins from all
groups are then merged into fewer groups and repacked, until the group count stops decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import deduplicate
from rotunda.operators.sequences import with_row_number
from rotunda.sinks.scratch import materialize

PIECES_PER_GROUP = 4096
# A bin is under-filled if its token count is below this fraction of its capacity.
MIN_FILL_RATIO = 0.99

_PLACEMENT_COLUMNS = ("bin_id", "bin_offset", "bin_tokens")
_LONGEST_FIRST = [("n_tokens", "descending"), ("position", "ascending")]


class _Bin(NamedTuple):
    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    length: Column | str = "n_tokens",
    source: Column | str = "source",
    cluster: Column | str = "cluster",
    max_per_source: int = 1,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack documents into bins of at most ``capacity`` tokens without dropping any tokens.

    A bin holds at most one piece per duplicate ``cluster`` and at most ``max_per_source`` pieces
    per ``source``; nulls never conflict. Best-fit ties go to the bin that was opened first.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, its ``token_start`` and
    ``n_tokens`` within the document, and its assigned ``bin_id`` and ``bin_offset``. The result
    does not depend on how ``docs`` is partitioned, and other columns are ignored. Duplicate rows
    and rows with null ids are all packed. A row whose ``length`` is null or non-positive yields
    one zero-token piece with a null ``bin_id``. Empty input gives an empty result.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError("capacity and max_per_source must be at least 1")
    items = docs.select("doc_id", source, cluster, length).toDF(
        "doc_id", "source", "cluster", "n"
    )
    doc_length = F.greatest(F.col("n").cast("bigint"), F.lit(0))
    start = F.col("token_start")
    starts = F.sequence(F.lit(0), F.greatest(doc_length - 1, F.lit(0)), F.lit(capacity))
    exploded = items.withColumn("token_start", F.explode(starts))
    pieces = exploded.withColumn(
        "n_tokens", F.least(doc_length - start, F.lit(capacity))
    ).drop("n")
    columns = pieces.columns

    # The serial is only a tiebreaker, so that duplicate rows are also spread across groups.
    with_serial = materialize(
        pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    order_by = ["source", "n_tokens", "cluster", "doc_id", "token_start", "serial"]
    n_groups = max(1, ceil(with_serial.count() / group_pieces))
    group = F.col("position") % n_groups
    assigned = with_row_number(with_serial, [], order_by).withColumn(
        "first_bin", group * group_pieces
    )

    assigned = assigned.select(*columns, "position", "first_bin")
    piece_schema = assigned.drop("first_bin").schema.toNullable().toDDL()
    schema = f"{piece_schema}, bin_id bigint, bin_offset bigint, bin_tokens bigint"
    pack_group = partial(_pack_group, [*columns, "position"], capacity, max_per_source)

    def pack(key, group):
        packed = pack_group(group)
        return _with_bin_ids(packed, pc.add(packed["bin_id"], key[0]))

    def repack(group):
        return _repack_if_fewer_bins(
            group.select([*columns, "position", *_PLACEMENT_COLUMNS]), pack_group(group)
        )

    packed, finalized = assigned.groupBy("first_bin").applyInArrow(pack, schema), []
    is_underfilled = F.col("bin_id").isNotNull() & (
        F.col("bin_tokens") < MIN_FILL_RATIO * capacity
    )
    n_repack_groups = n_groups + 1
    while min(n_groups, n_repack_groups) > 1:
        packed = materialize(packed)
        underfilled = packed.filter(is_underfilled)
        prev_n_groups = n_repack_groups
        n_repack_groups = ceil(underfilled.count() / group_pieces)
        if not 0 < n_repack_groups < prev_n_groups:
            break
        finalized.append(packed.filter(~is_underfilled))
        repack_group = F.pmod(F.xxhash64("bin_id"), F.lit(n_repack_groups))
        packed = (
            underfilled.withColumn("group", repack_group)
            .groupBy("group")
            .applyInArrow(repack, schema)
        )
    return reduce(DataFrame.union, finalized, packed).drop("position", "bin_tokens")


def assemble_sequences(pieces: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build one training sequence per ``bin_id`` by concatenating its token ``ids`` in order.

    ``encoded`` holds each ``doc_id``'s ``ids`` as packed 32-bit integers, as read from token files.
    Each ``doc_id`` must identify a single text. The ``doc_ids`` and ``offsets`` output columns mark
    where each piece starts, so that attention can be masked at piece boundaries.
    """
    documents = deduplicate(encoded.select("doc_id", "ids"), ["doc_id"])
    joined = skew_join(
        pieces.filter("bin_id IS NOT NULL"), documents, ["doc_id"], match_nulls=True
    )
    ids = F.substring("ids", 4 * F.col("token_start") + 1, 4 * F.col("n_tokens")).alias(
        "ids"
    )
    contents = F.sort_array(F.collect_list(F.struct("bin_offset", "doc_id", ids)))
    return joined.groupBy("bin_id").agg(
        contents["doc_id"].alias("doc_ids"),
        contents["bin_offset"].alias("offsets"),
        F.aggregate(contents["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )


def pack_best_fit(
    sizes: list[int],
    sources: list[int | None],
    clusters: list[int | None],
    capacity: int,
    max_per_source: int = 1,
) -> Iterator[tuple[int | None, int | None]]:
    """Assign each piece in order to the tightest compatible bin, yielding its bin and offset.

    Open bins are sorted by residual capacity. The search starts at the first bin with enough room
    and skips bins whose bitmaps show a conflict. Each source has ``max_per_source`` bits, which
    are set from lowest to highest as its pieces are added.
    """
    open_bins: list[_Bin] = []
    n_bins = 0
    for size, source, cluster in zip(sizes, sources, clusters):
        if size == 0:
            yield None, None
            continue
        source_low_bit = 0 if source is None else 1 << source * max_per_source
        source_high_bit = source_low_bit << max_per_source - 1
        cluster_bit = 0 if cluster is None else 1 << cluster
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            if not (
                open_bins[i].sources & source_high_bit
                or open_bins[i].clusters & cluster_bit
            ):
                best_bin = open_bins.pop(i)
                break
        else:
            best_bin = _Bin(capacity, n_bins)
            n_bins = n_bins + 1
        yield best_bin.number, capacity - best_bin.residual
        if best_bin.residual > size:
            source_bits = best_bin.sources | best_bin.sources + source_low_bit
            updated_bin = _Bin(
                best_bin.residual - size,
                best_bin.number,
                source_bits,
                best_bin.clusters | cluster_bit,
            )
            insort(open_bins, updated_bin)


def _pack_group(
    columns: list[str], capacity: int, max_per_source: int, group: pa.Table
) -> pa.Table:
    """Pack a group's pieces longest first and append their placements, numbering bins from 0."""
    group = group.select(columns).sort_by(_LONGEST_FIRST)
    sizes = group["n_tokens"].to_pylist()
    labels = (group["source"], group["cluster"])
    bin_ids, offsets = zip(
        *pack_best_fit(sizes, *map(_numbered, labels), capacity, max_per_source)
    )
    bin_tokens = Counter()
    for bin_id, size in zip(bin_ids, sizes):
        bin_tokens[bin_id] += size
    for name, values in zip(
        _PLACEMENT_COLUMNS,
        (bin_ids, offsets, [bin_tokens[bin_id] for bin_id in bin_ids]),
    ):
        group = group.append_column(name, pa.array(values, pa.int64()))
    return group


def _repack_if_fewer_bins(original: pa.Table, repacked: pa.Table) -> pa.Table:
    """Return ``repacked`` if it uses fewer bins, otherwise ``original``.

    Each new bin reuses the original bin id of its longest piece, or an unused original id if that
    one is taken.
    """
    old_ids = original.sort_by(_LONGEST_FIRST)["bin_id"].to_pylist()
    new_ids = repacked["bin_id"].to_pylist()
    if len(set(new_ids)) >= len(set(old_ids)):
        return original
    preferred_ids = dict(zip(reversed(new_ids), reversed(old_ids)))
    old_to_new = {old_id: new_id for new_id, old_id in preferred_ids.items()}
    new_to_old = {new_id: old_id for old_id, new_id in old_to_new.items()}
    new_to_old |= zip(
        sorted(preferred_ids.keys() - new_to_old.keys()),
        sorted(set(old_ids) - old_to_new.keys()),
    )
    return _with_bin_ids(
        repacked, pa.array([new_to_old[new_id] for new_id in new_ids], pa.int64())
    )


def _with_bin_ids(packed: pa.Table, bin_ids: pa.Array | pa.ChunkedArray) -> pa.Table:
    return packed.set_column(packed.column_names.index("bin_id"), "bin_id", bin_ids)


def _numbered(values: pa.ChunkedArray) -> list[int | None]:
    return values.combine_chunks().dictionary_encode().indices.to_pylist()
