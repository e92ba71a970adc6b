from itertools import product
from random import Random

import numpy as np
import pytest

from rotunda.llm import jobs
from rotunda.llm.crf import fit_crf, forward_backward
from rotunda.llm.toxicity import fit_tagger, fit_toxicity_model, score_toxicity
from tests.llm.samples import create_documents_df, prose, add_conflicting_columns

# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["zorp", "blägh", "grumblesnatch"]
VOCABULARY = prose("vocabulary", 150).split()


def create_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def generate_sentence(rng: Random, n_insults: int) -> str:
    words = rng.choices(VOCABULARY, k=60) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = np.array([1, 0, 9, 4])
    scores = np.random.default_rng(1).normal(-2, 3, lengths.sum())
    marginals = forward_backward(scores, lengths, coupling)
    for indices in np.split(np.arange(len(scores)), np.cumsum(lengths[lengths > 0]))[
        :-1
    ]:
        taggings = np.array(list(product([0, 1], repeat=len(indices))))
        tagged_pairs = taggings[:, 1:] * taggings[:, :-1]
        weights = np.exp(
            taggings @ scores[indices] + coupling * tagged_pairs.sum(axis=1)
        )
        assert marginals.tagged[indices] == pytest.approx(
            weights @ taggings / weights.sum()
        )
        assert marginals.both_tagged[indices] == pytest.approx(
            [0, *weights @ tagged_pairs / weights.sum()]
        )
        assert marginals.log_partition[indices].sum() == pytest.approx(
            np.log(weights.sum())
        )


def test_crf_learns_positive_coupling_from_tag_runs():
    rng = np.random.default_rng(0)
    tags = np.repeat(rng.random(600) < 0.3, 5)
    features = np.where(rng.random(len(tags)) < 0.5, 2, tags)[None]
    weights, bias, coupling = fit_crf(features, tags, np.full(30, 100), 3, l2=0.1)
    tag_probs = forward_backward(
        weights[[1, 2, 1, 0, 2, 0]] + bias, np.array([3, 3]), coupling
    ).tagged
    assert coupling > 2 and tag_probs[1] > 0.9 and tag_probs[4] < 0.1


def test_tagger_learns_from_annotated_spans(spark):
    rng = Random(1)
    texts = [
        (f"é{generate_sentence(rng, 0)} ", "zorp grumblesnatch") for _ in range(30)
    ]
    rows = [
        (prefix + insult, [(len(prefix), len(prefix + insult))])
        for prefix, insult in texts
    ]
    schema = "text string, spans array<struct<start: bigint, end: bigint>>"
    model = fit_tagger(
        spark.createDataFrame([*rows, (None, None), ("fine", None)], schema)
    )
    result = score_toxicity(
        create_documents_df(spark, [(1, "𝒜é, ZORP grumblesnatch!")]), model
    ).first()
    assert [span[:2] for span in result.spans] == [(4, 22)] and result.spans[
        0
    ].probability > 0.9


def test_model_learns_toxic_spans_from_document_labels(spark):
    rng = Random(2)
    train_docs = [(n, generate_sentence(rng, 3 * (n % 4 == 0))) for n in range(160)]
    labels = [(n, int(n % 4 == 0)) for n in range(160)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    train_docs = create_documents_df(spark, [*train_docs, *train_docs[:9], (999, None)])
    model = fit_toxicity_model(train_docs, create_labels_df(spark, labels))

    clean_text = generate_sentence(rng, 0)
    toxic_text = generate_sentence(rng, 4)
    long_text = f"{clean_text} " * 3000
    texts = {
        1: None,
        2: "",
        3: clean_text,
        4: long_text,
        5: long_text + f"{toxic_text} " * 99,
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), (None, toxic_text), (None, toxic_text)]
    )
    scored_docs = score_toxicity(docs_df, model).collect()
    assert [doc.predicted for doc in scored_docs] == [0, 0, 0, 0, 1, 1, 1]
    assert all(
        0 < doc.score <= 1 and bool(doc.spans) == doc.predicted for doc in scored_docs
    )
    flagged_text = " ".join(
        toxic_text[span.start : span.end] for span in scored_docs[-1].spans
    )
    assert flagged_text.split() == [
        word for word in toxic_text.split() if word in INSULTS
    ]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("judged", [[], [(1, 0)]], ids=["no_labels", "all_clean"])
def test_predicts_non_toxic_without_positive_labels(spark, judged):
    docs_df = create_documents_df(spark, [(1, "zorp zorp")])
    result = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, judged))
    ).first()
    assert (result.predicted, result.spans) == (0, [])


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, sample_dir):
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    held_out_df = jobs.toxicity_scores(spark, sample_dir).filter("held_out")
    test_docs = held_out_df.join(labels_df, "doc_id").collect()
    toxic_scores, clean_scores = (
        np.array([doc.score for doc in test_docs if doc.toxic == label])
        for label in (1, 0)
    )
    assert np.mean(np.sign(toxic_scores[:, None] - clean_scores) + 1) / 2 > 0.85
    assert np.mean([doc.predicted == doc.toxic for doc in test_docs]) > 0.95
