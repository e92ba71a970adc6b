"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits, and each bit has a linear classifier over hashed
byte n-grams. The prediction is the language whose codeword has the lowest loss, with each bit
weighted by its reliability for that language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding
for Error-Correcting Output Coding", 2008). Codewords are far apart in Hamming distance, so decoding
tolerates a few bit errors.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import lengths_to_offsets, row_sums, find_runs
from rotunda.llm.frames import (
    with_text_annotations,
    map_batches,
    iter_text_chunks,
    sample_per_label,
    broadcast_model,
    temp_column_name,
)
from rotunda.llm.words import WORD_TRANSLATION_TABLE, SPACE, scan_words
from rotunda.operators.ranking import top_n_per_key

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY_TABLE = WORD_TRANSLATION_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 18
_KNUTH_MULTIPLIER = np.uint32(2654435761)
_LOSS_SLOPE = 4.0
_EXAMPLE_SCHEMA = pa.schema({"label": pa.string(), "text": pa.string()})

# A sparse vector as (feature indices, values).
_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``reliability`` have one row per language, and ``weights`` one per feature.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return normalized language scores, inversely proportional to the weighted exponential loss."""
        positive_loss = np.exp(-_LOSS_SLOPE * margins)
        negative_loss = np.exp(_LOSS_SLOPE * margins)
        loss = positive_loss @ (self.reliability * (self.codewords > 0)).T
        loss += negative_loss @ (self.reliability * (self.codewords < 0)).T
        return (1 / loss) / (1 / loss).sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> dict:
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            scores[:, 2:] = self.decode(
                _compute_margins(_extract_features(texts), self.weights)
            )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        scores *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take(scores.argmax(axis=1)),
            "score": best,
            "ambiguous": best - second_best <= min_score_gap,
        }


def fit_language_model(docs: DataFrame, max_rows: int = 3000) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_rows`` documents.

    Each language gets an equal quota. Rows with no ``doc_id``, no language or no letters are
    ignored, and duplicate ids count once. Without training data, the model has no languages.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string").alias("label"), "text"
    )
    key_cols = ["doc_id", "label"]
    sample = labelled.join(
        F.broadcast(sample_per_label(labelled, max_rows)), key_cols, "left_semi"
    )
    sample = top_n_per_key(
        sample.filter(F.col("text").rlike(_LETTER_PATTERN)), key_cols, ["text"], 1
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        examples = pa.Table.from_batches(batches, _EXAMPLE_SCHEMA)
        model = _train(
            examples.sort_by([("label", "ascending"), ("text", "ascending")])
        )
        yield {"fields": [pickle.dumps(vars(model))]}

    # Train in a task rather than on the driver: the n-grams are several times the sample's size.
    training_df = sample.select(*_EXAMPLE_SCHEMA.names).repartition(1)
    return LanguageModel(
        **pickle.loads(
            map_batches(training_df, train_partition, "fields binary").first()[0]
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.05
) -> DataFrame:
    """Classify ``text``, adding ``lang_pred``, its ``score`` from 0 to 1 and ``ambiguous``.

    A prediction is ambiguous unless the top score exceeds the next by more than ``min_score_gap``.
    Ties go to the language that sorts first. Texts are not truncated. Null texts and texts without
    letters get ``und`` with score 0 and are ambiguous, as are all texts if the model has no
    languages. All rows are preserved, including duplicates, and existing columns with the three
    output names are replaced. Empty input returns an empty result.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    schema_ddl = "lang_pred string, score double, ambiguous boolean"
    return with_text_annotations(
        docs,
        "text",
        lambda texts: get_model().predict(texts, min_score_gap),
        schema_ddl,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.05
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, keeping the input columns."""
    row_col = temp_column_name()
    predictions = identify_languages(
        docs.select(F.struct("*").alias(row_col), "text"), model, min_score_gap
    )
    return predictions.filter(~F.col("ambiguous")).select(f"{row_col}.*")


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or else the best-separated random code."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 1.0 - 2.0 * (splits >> np.arange(n_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    shape = (n_languages, int(10 * np.log2(n_languages)))
    candidates = (rng.choice([-1.0, 1.0], shape) for _ in range(200))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def _train(examples: pa.Table) -> LanguageModel:
    texts = examples["text"].combine_chunks()
    vectors = [
        vector
        for chunk in iter_text_chunks(texts)
        for vector in _extract_features(texts[chunk])
    ]
    languages, language_idx = np.unique(
        examples["label"].to_pylist(), return_inverse=True
    )
    codewords = make_codewords(len(languages))
    weights = _fit_bit_classifiers(vectors, codewords[language_idx])
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        language_idx,
        _compute_margins(vectors, weights) * codewords[language_idx] > 0,
    )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), codewords, reliability, weights)


def _extract_features(texts: pa.Array) -> list[_SparseVector]:
    """Encode each text as a sparse unit vector of the square roots of its n-gram frequencies."""
    words = scan_words(pc.utf8_lower(texts), _LETTERS_ONLY_TABLE)
    is_letter = words.folded != SPACE
    single_spaced = words.folded[is_letter | np.roll(is_letter, 1)]
    text_lengths = row_sums(words.lengths + 1, words.per_text)
    # Left-pad each text with spaces so that no n-gram spans two texts.
    padded = np.insert(
        single_spaced, np.repeat(lengths_to_offsets(text_lengths), 3), SPACE
    )
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1).copy()
    key_type = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=key_type) << _FEATURE_BITS, text_lengths + 3
    )
    hashes = [(windows >> 8 * (4 - size)) * _KNUTH_MULTIPLIER for size in _NGRAM_SIZES]
    is_in_text = windows >> 16 != SPACE << 8 | SPACE
    keys = np.concatenate(
        [(text_ids | hashed >> 32 - _FEATURE_BITS)[is_in_text] for hashed in hashes]
    )
    keys.sort()
    starts, counts = find_runs(keys)
    text_ids, features = np.divmod(keys[starts], 1 << _FEATURE_BITS)
    values = np.sqrt(
        counts / (len(_NGRAM_SIZES) * text_lengths[text_ids]), dtype=np.float32
    )
    split_points = np.searchsorted(text_ids, np.arange(1, len(texts), dtype=key_type))
    return list(zip(np.split(features, split_points), np.split(values, split_points)))


def _compute_margins(vectors: list[_SparseVector], weights: np.ndarray) -> np.ndarray:
    margins = [values @ weights.take(features, axis=0) for features, values in vectors]
    return np.array(margins, np.float64).reshape(len(vectors), weights.shape[1])


def _fit_bit_classifiers(
    vectors: list[_SparseVector], bits: np.ndarray, cost: float = 1.0, epochs: int = 6
) -> np.ndarray:
    """Train one linear SVM per column of ``bits`` by dual coordinate descent."""
    weights = np.zeros((1 << _FEATURE_BITS, bits.shape[1]), np.float32)
    duals = np.zeros(bits.shape)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(vectors)):
            features, values = vectors[i]
            feature_weights = weights.take(features, axis=0)
            step = (
                np.clip(duals[i] + 1 - bits[i] * (values @ feature_weights), 0, cost)
                - duals[i]
            )
            if step.any():
                duals[i] += step
                weights[features] = feature_weights + np.outer(values, step * bits[i])
    return weights
