import os
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rotunda.llm import jobs, tokenizing
from rotunda.llm.grammar import compress
from rotunda.llm.token_files import read_documents, read_token_range, write_token_files
from tests.compare import assert_same_rows
from tests.llm.samples import create_documents_df, prose

TEXT_FRAGMENTS = [
    *"aJ Σİ'sé1!.,\n\t\0\x01\x1c\xa0\N{COMBINING CARON}𝒜",
    "x" * 23,
    "Word",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 1], "<u4").tobytes()

    return encode


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 5)
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 200)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=200)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        for _ in range(2):
            ids, counts = encoder.encode(pa.array(texts, pa.string()))
            assert [
                part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]
            ] == expected

    assert_matches_tokenizer()


def test_uncached_plain_words_bypass_normalization(ids_of, monkeypatch):
    encoder = tokenizing.Encoder(Path(jobs.default_tokenizer_path()).read_text("utf-8"))
    normalized_texts = []
    original_encode = tokenizing._TokenizerBackend.encode_texts

    def encode_spy(backend, texts):
        normalized_texts.extend(texts.to_pylist())
        return original_encode(backend, texts)

    monkeypatch.setattr(tokenizing._TokenizerBackend, "encode_texts", encode_spy)
    # Generate synthetic words for this test.
    rng = Random(0)
    suffixes = ["", ".", "?!", ')."', "'"]
    stems = (
        "".join(rng.choices("abcdeéßñλж", k=rng.randint(1, 30))) for _ in range(5000)
    )
    text = " ".join(rng.choice("aA") + stem + rng.choice(suffixes) for stem in stems)
    assert encoder.encode(pa.array([text]))[0].tobytes() == ids_of(text)[:-4]
    assert len("".join(normalized_texts)) < 100


def test_encoder_matches_tokenizer_on_unicode_and_shared_prefixes(ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 2)
    encoder = tokenizing.Encoder(Path(jobs.default_tokenizer_path()).read_text("utf-8"))
    texts = [
        " ".join(f"{c} a{c}{c}s Word{c} {c}s' {c}!" for c in map(chr, range(0x600)))
    ]
    texts += [
        "x" * length + suffix
        for length in range(6, 27)
        for suffix in ("", "y", "z", "")
    ]
    for text in texts * 2:
        assert encoder.encode(pa.array([text]))[0].tobytes() == ids_of(text)[:-4]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.integers(1, 9), st.data()
)
def test_grammar_compression_round_trips_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats)
    grammar = compress(ids, min_count=data.draw(st.integers(2, 4)))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_long_repeats_and_runs_compress_to_few_symbols():
    pattern = np.random.default_rng(0).integers(0, 999, 500)
    grammar = compress(np.concatenate([np.tile(pattern, 40), np.full(9000, 7)]))
    assert len(grammar.rules) < 600 and len(grammar.sequence) < 40


def test_grammar_size_is_close_to_sequential_pair_replacement(ids_of):
    words = Random(0).choices(prose(0, 400).split(), 1 / np.arange(1, 401), k=3000)
    ids = np.frombuffer(ids_of(" ".join(words)), "<u4")
    grammar = compress(ids)
    text = "".join(map(chr, ids))
    n_rules = 0
    while (top_pair := Counter(pairwise(text)).most_common(1)[0])[1] >= 4:
        text = text.replace("".join(top_pair[0]), chr(70_000 + n_rules))
        n_rules = n_rules + 1
    assert grammar.sequence.size + grammar.rules.size < 1.1 * (len(text) + 2 * n_rules)


def test_edge_case_documents_round_trip_in_order(spark, tmp_path, ids_of, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, prose(0, 60_000)),
    ]
    rows += [(n, prose(n % 7, 30)) for n in range(10, 200)]
    path = str(tmp_path / "tokens")
    docs_df = create_documents_df(spark, rows[::-1])
    write_token_files(docs_df, path, jobs.default_tokenizer_path(), shard_bytes=2000)
    stream, expected = b"", []
    for doc_id, text in rows:
        expected.append(
            (doc_id, len(stream) // 4, len(ids_of(text)) // 4, ids_of(text))
        )
        stream += expected[-1][-1]
    assert_same_rows(read_documents(spark, path), expected)
    assert_same_rows(read_documents(spark, path, between=(-9, 1)), expected[1:5])
    assert_same_rows(read_documents(spark, path, between=(55, 120)), expected[51:117])
    start = len(stream) // 4 - 9001
    stop = len(stream) // 4 - 17
    parts = sorted(read_token_range(spark, path, start, stop).collect())
    assert parts[0].start == start and len(parts) > 2
    assert b"".join(part.ids for part in parts) == stream[4 * start : 4 * stop]


def test_empty_input_writes_empty_token_store(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path / "tokens"),
        jobs.default_tokenizer_path(),
    )
    assert read_documents(spark, str(tmp_path / "tokens")).isEmpty()


def test_digest_job_checksums_every_document(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc in sorted(jobs.read_corpus_table(spark, sample_dir, "documents").collect()):
        ids = ids_of(doc.text)
        expected.append((doc.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_same_rows(jobs.stored_token_digests(spark, sample_dir), expected)
