"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotunda.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Matches a word after ASCII lowercasing: a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPACE = ord(" ")

# Translation tables for tokenization. Each maps its delimiter bytes to a space.
WORD_TRANSLATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else SPACE
    for byte in bytes(range(256)).lower()
)
WHITESPACE_TRANSLATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8))
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_PADDING = 32


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges.

    ``raw`` holds the concatenated, newline-terminated texts. ``folded`` is ``raw`` after applying
    the translation table.
    """

    raw: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def eight_bytes(
        self, offset: np.ndarray | int = 0, word_idx: np.ndarray | slice = slice(None)
    ):
        """Encode up to eight bytes of each word as a uint64, starting at byte ``offset``."""
        windows = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=1)
        masks = _LOW_BYTE_MASKS.take(self.lengths[word_idx] - offset, mode="clip")
        return (windows[self.starts[word_idx] + offset] ^ _EIGHT_SPACES) & masks

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.eight_bytes())
        long_idx = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_idx] - 1) >> 3
        offsets = concat_ranges(1, extra_chunks) << 3
        chunk_hashes = mix64(
            self.eight_bytes(offsets, np.repeat(long_idx, extra_chunks))
        ) + offsets.view(np.uint64)
        hashes[long_idx] += np.add.reduceat(
            mix64(chunk_hashes), lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def strings(self) -> pa.StringArray:
        offsets = pa.py_buffer(lengths_to_offsets(self.lengths).astype(np.int32))
        data = pa.py_buffer(self.folded.tobytes().translate(None, b" "))
        return pa.StringArray.from_buffers(len(self.starts), offsets, data)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the shingle count per text.

        A text with at least one word but fewer than ``size`` yields a single shingle.
        """
        padded_starts = lengths_to_offsets(self.per_text + size)
        padded_hashes = np.zeros(padded_starts[-1] + size, np.uint64)
        padded_hashes[concat_ranges(padded_starts[:-1], self.per_text)] = self.hashes()
        rolling_hashes = np.zeros(padded_starts[-1], np.uint64)
        for offset in range(size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        counts = np.maximum(self.per_text - size + 1, self.per_text > 0)
        return mix64(rolling_hashes[concat_ranges(padded_starts[:-1], counts)]), counts

    def code_points(self, byte_offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` to code point offsets relative to the start of each text."""
        continuation_offsets = np.flatnonzero(self.raw >> 6 == 2)
        bounds = np.stack([self.text_starts[text_idx], byte_offsets])
        bounds -= np.searchsorted(continuation_offsets, bounds)
        return bounds[1] - bounds[0]

    def spans(
        self, first_word: np.ndarray, last_word: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Convert ascending word ranges to per-text ``start`` and ``end`` code point offsets."""
        text_idx = np.searchsorted(np.cumsum(self.per_text), first_word, "right")
        start = self.code_points(self.starts[first_word], text_idx)
        end = self.code_points(
            self.starts[last_word] + self.lengths[last_word], text_idx
        )
        spans = pa.record_batch(
            {"start": start, "end": end, **fields}
        ).to_struct_array()
        return to_list_array(spans, np.bincount(text_idx, minlength=len(self.per_text)))


def scan_words(
    texts: pa.Array, translation_table: bytes = WORD_TRANSLATION_TABLE
) -> Words:
    """Tokenize ``texts`` using ``translation_table``. A null text yields no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    text_starts = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    raw = terminated.buffers()[2][: text_starts[-1]].to_pybytes() if len(texts) else b""
    folded = np.frombuffer(raw.translate(translation_table) + b" " * _PADDING, np.uint8)
    boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    word_counts = np.diff(np.searchsorted(starts, text_starts))
    raw_bytes = np.frombuffer(raw, np.uint8)
    return Words(
        raw_bytes, folded, text_starts, starts, boundaries[1::2] - starts, word_counts
    )
