"""Encode text as token ids using a Hugging Face ``tokenizers`` file.

Many tokenizers discard whitespace and encode each word independently. For those, a worker caches
ids per word and calls the library only on cache misses, which is several times faster and gives
the same ids. If the tokenizer is also case-insensitive and splits off punctuation, "Word," reuses
the cache entry for "word", and an uncached lowercase word can go directly to the tokenizer's
model. Probe texts detect these properties; any other tokenizer receives the full texts.
"""

import os
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import chain, product
from pathlib import Path
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from rotunda.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from rotunda.llm.frames import with_text_annotations, iter_text_chunks
from rotunda.llm.words import WHITESPACE_TRANSLATION_TABLE, scan_words

_PROBE_TEXT = "It's  a\tshort, Plain PROBE:\r\n\n12 wörds;\vin\fall... Or?!more "
_SEPARATOR = "\x01"
_PUNCTUATION_PROBE_TEXT = " ".join(
    f"End{mark} end{mark}{mark}. end.{mark} é{mark}" for mark in punctuation
)
# Lowercase Latin, Greek and Cyrillic letters. No two of them compose under Unicode normalization.
_LOWERCASE_LETTERS = [
    c for c in map(chr, range(0x500)) if unicodedata.category(c) == "Ll"
]
_SLOT_BITS = 21
_KEY_BYTES = 24
_POOL_IDS = 1 << 23

# The concatenated token ids of a batch of texts or words, and the token count of each.
EncodedBatch = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Encodes texts without special tokens, caching up to three million words in 160 MB."""

    def __init__(self, definition: str):
        backend = _TokenizerBackend(definition)
        probe = f"{_PROBE_TEXT}{_PUNCTUATION_PROBE_TEXT} {backend.added_tokens} {backend.added_tokens.upper()}"
        expected_ids = backend.encode_texts(pa.array([probe]))[0]
        words = pa.array(probe.split())
        self._encode = backend.encode_texts
        if np.array_equal(expected_ids, backend.encode_texts(words)[0]):
            self._encode = _WordCache(
                backend.encode_words, _SLOT_BITS, _POOL_IDS
            ).encode
            if np.array_equal(
                expected_ids, backend.encode_texts(_normalize_words(words))[0]
            ):
                encode_normalized = partial(_encode_normalized, self._encode)
                self._encode = _WordCache(
                    encode_normalized, _SLOT_BITS - 1, _POOL_IDS
                ).encode

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode one or more texts, treating nulls as empty strings."""
        encoded_chunks = [
            self._encode(texts[chunk].fill_null(""))
            for chunk in iter_text_chunks(texts)
        ]
        ids, counts = map(np.concatenate, zip(*encoded_chunks))
        return ids, counts


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return a getter for the current worker's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``: the token count of the full ``text``, plus one end token."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(texts: pa.Array) -> dict:
        return {"n_tokens": get_encoder().encode(texts)[1] + 1}

    return with_text_annotations(docs, "text", count_batch_tokens, "n_tokens bigint")


class _WordCache:
    """Encodes texts word by word, calling ``encode_misses`` only for uncached words."""

    def __init__(
        self,
        encode_misses: Callable[[pa.Array], EncodedBatch],
        slot_bits: int,
        pool_size: int,
    ):
        self._learn = encode_misses
        self._slot_bits = slot_bits
        self._pool_ids = pool_size
        self._forget()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        if self._pooled > self._pool_ids:
            self._forget()
        words = scan_words(texts, WHITESPACE_TRANSLATION_TABLE)
        head = words.eight_bytes()
        long_words = np.flatnonzero(words.lengths >= 8)
        middle = words.eight_bytes(8, long_words)
        end = words.eight_bytes(16, long_words)
        slot = head * GOLDEN_GAMMA
        slot[long_words] += mix64(end * GOLDEN_GAMMA + middle)
        slot = (slot >> 64 - self._slot_bits).view(np.int64)
        cached_heads, pool_refs = self._heads.take(slot, axis=0).T
        cached_middles, cached_ends = self._tails.take(slot[long_words], axis=0).T
        is_miss = (cached_heads != head) | (words.lengths > _KEY_BYTES)
        is_miss[long_words] |= (cached_middles != middle) | (cached_ends != end)
        misses = np.flatnonzero(is_miss)

        starts = words.starts[misses]
        lengths = words.lengths[misses]
        new_words = _extract_substrings(
            pa.py_buffer(words.folded), starts, starts + lengths
        ).dictionary_encode()
        pool_refs[misses] = self._store(*self._learn(new_words.dictionary))[
            new_words.indices.to_numpy()
        ]
        # Resolve slot collisions: each new word writes its index, and the one read back is cached.
        cacheable = misses[lengths <= _KEY_BYTES]
        slot_owners = self._heads[:, 1].view(np.int64)
        slot_owners[slot[cacheable]] = cacheable
        inserted = cacheable[slot_owners[slot[cacheable]] == cacheable]
        target_slots = slot[inserted]
        self._heads[target_slots, 0], self._heads[target_slots, 1] = (
            head[inserted],
            pool_refs[inserted],
        )
        self._tails[target_slots, 0], self._tails[target_slots, 1] = (
            words.eight_bytes(n, inserted) for n in (8, 16)
        )

        pool_refs = pool_refs.view(np.int64)
        counts = pool_refs & 0xFFFFFFFF
        return self._pool.take(concat_ranges(pool_refs >> 32, counts)), row_sums(
            counts, words.per_text
        )

    def _forget(self) -> None:
        # A slot's head holds a word's first eight bytes, then the packed offset and count of its
        # ids in the pool. Its tail holds the remaining bytes; most words are too short to need it.
        self._heads, self._tails = np.zeros((2, 1 << self._slot_bits, 2), np.uint64)
        self._pool, self._pooled = np.empty(self._pool_ids, np.int32), 0

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._pooled = self._pooled, self._pooled + len(ids)
        if self._pooled > len(self._pool):
            self._pool = np.concatenate([self._pool[:start], ids])
        self._pool[start : self._pooled] = ids
        return (start + lengths_to_offsets(counts)[:-1] << 32 | counts).astype(
            np.uint64
        )


class _TokenizerBackend:
    """Single-threaded wrapper around ``tokenizers``, with truncation and padding disabled."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        self.added_tokens = " ".join(
            map(str, tokenizer.get_added_tokens_decoder().values())
        )
        self._separator, _ = self.encode_texts(pa.array([_SEPARATOR]))
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        self._spelling = self._probed_spelling(tokenizer)

    def encode_texts(self, texts: pa.Array) -> EncodedBatch:
        return _flatten_ids([self._encode([text])[0].ids for text in texts.to_pylist()])

    def encode_words(self, words: pa.Array) -> EncodedBatch:
        """Encode words faster than ``encode_texts`` by joining them and splitting the resulting ids.

        Alphabetic words need no separator token if the tokenizer has an end-of-word suffix.
        Lowercase words can also skip normalization and pre-tokenization.
        """
        strategy = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        strategy = strategy.astype(np.int8)
        if self._spelling:
            is_lowercase = pc.match_substring_regex(
                words, f"^[{''.join(map(chr, self._spelling))}]+$"
            )
            strategy[is_lowercase.to_numpy(zero_copy_only=False)] = 2
        encoded_groups = (
            self._separated(words.filter(strategy == 0)),
            self._marked(words.filter(strategy == 1), self.encode_texts),
            self._marked(words.filter(strategy == 2), self._by_model),
        )
        ids, counts = map(np.concatenate, zip(*encoded_groups))
        positions = np.empty(len(words), np.int64)
        positions[np.argsort(strategy, kind="stable")] = np.arange(len(words))
        return (
            ids[
                concat_ranges(lengths_to_offsets(counts)[positions], counts[positions])
            ],
            counts[positions],
        )

    def _probed_spelling(self, tokenizer: Tokenizer) -> dict[int, str]:
        """Map lowercase letters to their pre-tokenized form, provided lowercase words stay unsplit."""
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        has_added_words = any(map(str.isalpha, self.added_tokens.split()))
        if (
            normalizer is None
            or pre_tokenizer is None
            or has_added_words
            or not self._ends_word.any()
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {}
        for letter in _LOWERCASE_LETTERS:
            normalized = "".join(pre_tokenize(letter))
            if pre_tokenize(f"{letter} a{letter * 2}a") == [
                normalized,
                f"a{normalized * 2}a",
            ]:
                char_map[ord(letter)] = normalized
        probe = " ".join([*map("".join, product(ascii_lowercase, repeat=2)), "a" * 300])
        return (
            char_map if pre_tokenize(probe) == probe.translate(char_map).split() else {}
        )

    def _by_model(self, texts: pa.Array) -> EncodedBatch:
        normalized_texts = (
            text.translate(self._spelling) for text in texts.to_pylist()
        )
        encode = partial(self._model.encode_batch_fast, add_special_tokens=False)
        return _flatten_ids([encode([text])[0].ids for text in normalized_texts])

    def _marked(
        self, words: pa.Array, encode: Callable[[pa.Array], EncodedBatch]
    ) -> EncodedBatch:
        ids, _ = encode(_join_words(words, " "))
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._separated(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _separated(self, words: pa.Array) -> EncodedBatch:
        ids, _ = self.encode_texts(_join_words(words, f" {_SEPARATOR} "))
        word_ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(word_ends) != len(words):
            return self.encode_texts(words)
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1


def _flatten_ids(ids: list[list[int]]) -> EncodedBatch:
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
        map(len, ids), np.int64
    )


def _join_words(words: pa.Array, gap: str) -> pa.Array:
    """Join words into chunks of 100, about the text size at which ``tokenizers`` is fastest."""
    chunks = pc.binary_join(
        to_list_array(words, np.bincount(np.arange(len(words)) // 100)), gap
    )
    return pc.binary_join_element_wise(chunks, "", gap)


def _extract_substrings(
    buffer: pa.Buffer, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the strings at the given byte ranges, which must be ascending and non-overlapping."""
    offsets = np.zeros(2 * len(starts) + 1, np.int32)
    offsets[1::2], offsets[2::2] = starts, stops
    with_gaps = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), buffer
    )
    return with_gaps.take(np.arange(1, len(offsets), 2))


def _encode_normalized(
    encode: Callable[[pa.Array], EncodedBatch], words: pa.Array
) -> EncodedBatch:
    return encode(_normalize_words(words))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in alphabetic words and insert a space before their trailing punctuation."""
    lowercased = pc.ascii_lower(words)
    stems = pc.ascii_rtrim(words, punctuation)
    offsets = lengths_to_offsets(pc.binary_length(lowercased).to_numpy())
    stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
    buffer = lowercased.buffers()[2]
    parts = _extract_substrings(buffer, offsets[:-1], stem_ends), _extract_substrings(
        buffer, stem_ends, offsets[1:]
    )
    # Any other final letter may normalize to an accent, which is then grouped with the punctuation.
    ends_in_lowercase = pc.is_in(
        pc.utf8_slice_codeunits(parts[0], -1), pa.array(_LOWERCASE_LETTERS)
    )
    normalized = pc.if_else(
        ends_in_lowercase, pc.binary_join_element_wise(*parts, " "), lowercased
    )
    return pc.if_else(pc.utf8_is_alpha(stems), normalized, words)
