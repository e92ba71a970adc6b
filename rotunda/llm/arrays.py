"""NumPy helpers for ragged arrays, represented as a flat values array plus row lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, which is bijective."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def nonempty_row_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each non-empty row."""
    return lengths_to_offsets(lengths)[:-1][lengths > 0]


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, nonempty_row_starts(lengths))
    return sums


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def representative_indices(values: np.ndarray) -> np.ndarray:
    """Map each uint64 value to the index of one occurrence, shared by all equal values."""
    table_bits = len(values).bit_length()
    slots = values * GOLDEN_GAMMA
    slots >>= 64 - table_bits
    hash_table = np.empty(1 << table_bits, np.int32)
    hash_table[slots.view(np.int64)] = np.arange(len(values), dtype=np.int32)
    indices = hash_table.take(slots.view(np.int64)).astype(np.int64)
    collisions = np.flatnonzero(values.take(indices) != values)
    if len(collisions):
        indices[collisions] = collisions.take(
            representative_indices(mix64(values.take(collisions)))
        )
    return indices


def sort_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of non-negative integers, packing each into an int64 for speed when they fit."""
    shift = int(minor.max(initial=0)).bit_length()
    if int(major.max(initial=0)).bit_length() + shift > 63:
        order = np.lexsort((minor, major))
        return major[order], minor[order]
    packed = np.left_shift(major, shift, dtype=np.int64)
    packed |= minor
    packed.sort()
    return packed >> shift, packed & ((1 << shift) - 1)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total size at most ``limit``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a list column, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )


def to_byte_planes(values: np.ndarray) -> bytes:
    """Split int32 values into byte planes, least significant first, to improve compression."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_byte_planes(planes: bytes | pa.Buffer) -> np.ndarray:
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .view("<i4")
        .ravel()
    )
