"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The tagger is trained on span-annotated texts. When only document-level labels are available,
``weak_labels`` derives the spans. A document's score is a logistic function of the tagger's
forward-backward marginals over its full text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotunda.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    mix64,
    parent_row_indices,
    nonempty_row_starts,
    row_sums,
    find_runs,
)
from rotunda.llm.crf import fit_crf, forward_backward, minimize_lbfgs
from rotunda.llm.frames import with_text_annotations, sample_per_label, broadcast_model
from rotunda.llm.weak_labels import (
    hash_word_cues,
    scan_lowercase_words,
    label_toxic_spans,
)
from rotunda.llm.words import Words, scan_words
from rotunda.operators.ranking import top_n_per_key
from rotunda.sinks.scratch import materialize

_FEATURE_BITS = 21
_PREDICTION_SCHEMA = """score double, predicted int,
    spans array<struct<start: bigint, end: bigint, probability: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters, plus the ``calibration`` coefficients that map document features to log odds.

    The default calibration classifies a text as toxic if it has about two or more toxic words.
    """

    weights: np.ndarray
    bias: float
    coupling: float
    calibration: tuple[float, ...] = (-5.0, 5.0, 0.0)

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is toxic, given its full text."""
        scores = sum(
            self.weights.take(row) for row in _extract_word_features(words)
        ) + np.float64(self.bias)
        return forward_backward(scores, words.per_text, self.coupling).tagged

    def assess(self, texts: pa.Array) -> dict:
        words = scan_lowercase_words(texts)
        word_probs = self.marginals(words)
        score = _sigmoid(
            _compute_document_features(word_probs, words.per_text) @ self.calibration
        )
        toxic_indices = np.flatnonzero(word_probs >= 0.5)
        run_keys = toxic_indices - np.arange(len(toxic_indices))
        starts, sizes = find_runs(
            parent_row_indices(words.per_text)[toxic_indices], run_keys
        )
        first_word = toxic_indices[starts]
        probability = row_sums(word_probs[toxic_indices], sizes) / sizes
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "spans": words.spans(
                first_word, first_word + sizes - 1, probability=probability
            ),
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1], ``predicted`` (1 if the score is at least 0.5) and ``spans``.

    Only ``text`` is read, without truncation. A span has the ``start`` and ``end`` of consecutive
    toxic words, as zero-based code point offsets, and their mean ``probability``. A null or empty
    text gets no spans and the baseline score. All rows are preserved, including duplicates, and
    existing columns with the three output names are replaced. Empty input produces empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    return with_text_annotations(
        docs, "text", lambda texts: get_model().assess(texts), _PREDICTION_SCHEMA
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents labelled in ``labels`` (``doc_id``, ``toxic``).

    The limit is split evenly between toxic and clean documents. Null labels are ignored, conflicting
    labels resolve to toxic, and most exact and near duplicates are removed. If there are no toxic
    documents, the model tags nothing and every score is below 0.5.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    sampled_labels_df = F.broadcast(sample_per_label(doc_labels_df, max_rows))
    sample_df = top_n_per_key(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id"),
        ["doc_id"],
        ["text"],
        1,
    )
    minhash_df = with_text_annotations(
        sample_df, "text", _compute_minhash, "sketch bigint"
    )
    deduplicated_df = top_n_per_key(minhash_df, ["sketch", "label"], ["text"], 1)
    examples = materialize(deduplicated_df.select("text", "label", "weight"))
    return calibrate(fit_tagger(label_toxic_spans(examples)), examples)


def fit_tagger(
    examples: DataFrame,
    max_rows: int = 5000,
    max_chars: int = 3_000_000,
    l2: float = 0.1,
) -> ToxicityModel:
    """Train the CRF on texts annotated with toxic ``spans`` (``start``, ``end`` in code points).

    Full texts are sampled in hash order, up to ``max_rows`` rows and ``max_chars`` characters.
    A word is toxic if it overlaps a span. Null ``spans`` are treated as empty.
    """
    sample = _collect_bounded_sample(examples, max_rows, max_chars)
    words = scan_lowercase_words(sample["text"].combine_chunks())
    tags = _overlaps_any_span(words, sample["spans"].combine_chunks())
    if not tags.any():
        return ToxicityModel(np.zeros(1 << _FEATURE_BITS, np.float32), -np.inf, 0.0)
    features = np.array(_extract_word_features(words), np.int32)
    return ToxicityModel(
        *fit_crf(features, tags, words.per_text, 1 << _FEATURE_BITS, l2)
    )


def calibrate(
    model: ToxicityModel, examples: DataFrame, l2: float = 3.0
) -> ToxicityModel:
    """Fit the document score to a bounded sample of ``text``, boolean ``label`` and ``weight``."""
    get_model = broadcast_model(examples.sparkSession, model)
    prior = np.array(model.calibration)

    def extract_features(texts: pa.Array) -> dict:
        words = scan_lowercase_words(texts)
        return {
            "evidence": _compute_document_features(
                get_model().marginals(words), words.per_text
            ).tolist()
        }

    table = (
        with_text_annotations(
            examples, "text", extract_features, "evidence array<double>"
        )
        .drop("text")
        .toArrow()
    )
    features = from_list_array(table["evidence"])[0].reshape(-1, len(prior))
    label, weight = table["label"].to_numpy(), table["weight"].to_numpy()
    weight = weight * len(weight) / max(weight.sum(), 1)

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        delta = coefficients - prior
        loss = (
            weight @ (np.logaddexp(0, log_odds) - label * log_odds)
            + l2 / 2 * delta @ delta
        )
        return loss, (weight * (_sigmoid(log_odds) - label)) @ features + l2 * delta

    return replace(
        model,
        calibration=tuple(
            minimize_lbfgs(loss_and_gradient, prior, 1e-12).round(4).tolist()
        ),
    )


def _collect_bounded_sample(
    examples: DataFrame, max_rows: int, max_chars: int
) -> pa.Table:
    text_length = F.length("text")
    text_hash = F.xxhash64("text")
    eligible_df = examples.filter(text_length.between(1, max_chars))
    hashes_df = (
        eligible_df.select(text_hash.alias("draw"), text_length.alias("size"))
        .distinct()
        .orderBy("draw")
    )
    cumulative_df = hashes_df.limit(max_rows).withColumn(
        "total", F.sum("size").over(Window.orderBy("draw"))
    )
    max_hash = (
        cumulative_df.filter(F.col("total") <= max_chars).agg(F.max("draw")).first()[0]
    )
    spans = F.coalesce(F.max("spans"), F.array()).alias("spans")
    return (
        eligible_df.filter(text_hash <= max_hash)
        .groupBy("text")
        .agg(spans)
        .toArrow()
        .sort_by("text")
    )


def _overlaps_any_span(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Flag words that overlap a span: more spans start before the word's end than end by its start."""
    word_rows = parent_row_indices(words.per_text)
    span_rows = parent_row_indices(spans.value_lengths().to_numpy())
    span_starts = np.sort(span_rows << 32 | spans.flatten().field("start").to_numpy())
    span_ends = np.sort(span_rows << 32 | spans.flatten().field("end").to_numpy())
    word_starts = word_rows << 32 | words.code_points(words.starts, word_rows)
    word_ends = word_rows << 32 | words.code_points(
        words.starts + words.lengths, word_rows
    )
    return np.searchsorted(span_starts, word_ends, "left") > np.searchsorted(
        span_ends, word_starts, "right"
    )


def _compute_minhash(texts: pa.Array) -> dict:
    """Return each text's minimum shingle hash, which near duplicates almost always share."""
    shingles, counts = scan_words(texts).shingles(5)
    min_hashes = np.zeros(len(texts), np.int64)
    min_hashes[counts > 0] = np.minimum.reduceat(
        shingles.view(np.int64), nonempty_row_starts(counts)
    )
    return {"sketch": min_hashes}


def _extract_word_features(words: Words) -> list[np.ndarray]:
    """Return hashed feature indices: one array each for the word, each stem size and each neighbour."""
    word_hashes, *stem_hashes = hash_word_cues(words)
    prev_hashes = np.roll(word_hashes * GOLDEN_GAMMA, 1)
    next_hashes = np.roll(mix64(word_hashes), -1)
    text_starts = nonempty_row_starts(words.per_text)
    prev_hashes[text_starts], next_hashes[text_starts - 1] = 0, 0
    return [
        (row >> 64 - _FEATURE_BITS).view(np.int64)
        for row in (word_hashes, *stem_hashes, prev_hashes, next_hashes)
    ]


def _compute_document_features(
    word_probs: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return an intercept and the log-scaled count and density of toxic words for each text.

    Marginals are squared so that small probabilities do not accumulate over a long text.
    """
    toxic_count = row_sums(word_probs**2, n_words)
    toxic_percent = 100 * toxic_count / (n_words + 50)
    return np.stack(
        [np.ones(len(toxic_count)), np.log1p(toxic_count), np.log1p(toxic_percent)],
        axis=1,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
