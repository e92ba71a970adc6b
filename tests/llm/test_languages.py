from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rotunda.llm import jobs
from rotunda.llm.languages import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tests.compare import assert_same_rows
from tests.llm.samples import create_documents_df, prose, add_conflicting_columns

# Synthetic languages, each identifiable by its alphabet.
ALPHABETS_BY_LANGUAGE = dict(
    zip("abcdefgh", "aeitn aeirs ouklm oupdg абвгд αβγδε 日本語文字 éèçan".split())
)


def create_labelled_documents_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 40, ALPHABETS_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate([*ALPHABETS_BY_LANGUAGE] * 15)
    ]
    invalid_rows = [
        (900, None, "x"),
        (901, "123", "y"),
        (902, "text", None),
        (None, "text", "z"),
    ]
    return fit_language_model(
        create_labelled_documents_df(spark, rows + rows[:5] + invalid_rows)
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codewords = make_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4


def test_corrects_bit_errors(model):
    assert model.languages == tuple(ALPHABETS_BY_LANGUAGE)
    bit_flip_factors = np.where(np.arange(model.codewords.shape[1]) < 3, -0.5, 1)
    texts = pa.array(
        [prose("unseen", 30, alphabet) for alphabet in ALPHABETS_BY_LANGUAGE.values()]
    )
    for model_variant in (
        model,
        replace(model, weights=model.weights * bit_flip_factors),
    ):
        assert model_variant.predict(texts, 0.05)["lang_pred"].to_pylist() == list(
            ALPHABETS_BY_LANGUAGE
        )


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = ["tai", None, "абв", "", "ras ier"]
    batch_scores = model.predict(pa.array(texts), 0.05)["score"]
    individual_scores = [
        model.predict(pa.array([text], pa.string()), 0.05)["score"][0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores)


def test_handles_edge_case_documents(spark, model):
    long_text = f"{prose(1, 500, ALPHABETS_BY_LANGUAGE['a'])} {prose(2, 100_000, ALPHABETS_BY_LANGUAGE['e'])}"
    rows = [(1, None), (2, ""), (3, "12 + 3 €"), (4, "한국어 문장"), (None, long_text)]
    docs = create_documents_df(
        spark, rows + [(5, prose(3, 9, ALPHABETS_BY_LANGUAGE["f"]).upper())] * 2
    )
    predictions = {
        doc.doc_id: doc
        for doc in identify_languages(docs, model).drop("text").collect()
    }
    assert {(predictions[n].lang_pred, predictions[n].score) for n in (1, 2, 3)} == {
        ("und", 0)
    }
    assert (
        predictions[4].ambiguous and predictions[4].lang_pred in ALPHABETS_BY_LANGUAGE
    )
    assert (predictions[None].lang_pred, predictions[5].lang_pred) == ("e", "f")
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert_same_rows(
        identified_df.select("doc_id", "score"),
        [(None, "clash"), (5, "clash"), (5, "clash")],
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("taught", "expected"), [([], "und"), ([(1, "only", "en")], "en")]
)
def test_model_trained_on_zero_or_one_language(spark, taught, expected):
    model = fit_language_model(create_labelled_documents_df(spark, taught))
    prediction = identify_languages(
        create_documents_df(spark, [(1, "words")]), model
    ).first()
    assert (prediction.lang_pred, prediction.ambiguous) == (expected, not taught)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth_df = jobs.read_corpus_table(spark, sample_dir, "documents")
    held_out = (
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    held_out = held_out.select("lang", "lang_pred").collect()
    assert (
        len(held_out) > 200
        and np.mean([doc.lang == doc.lang_pred for doc in held_out]) > 0.98
    )
