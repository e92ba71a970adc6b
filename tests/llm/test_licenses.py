import pytest

from rotunda.llm import jobs, licenses
from rotunda.llm.license_texts import LICENSE_NOTICES
from rotunda.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_matches_spec,
    create_documents_df,
    tokenize_words,
    prose,
)

LICENSE_TEMPLATE_SCHEMA = (
    "label string, text string, min_coverage double, is_base boolean"
)


def collect_license_spans(spark, rows, **options):
    scanned_docs = scan_licenses(create_documents_df(spark, rows), **options).collect()
    return [
        (doc.doc_id, doc.n_words, list(map(tuple, doc.spans))) for doc in scanned_docs
    ]


def test_finds_every_phrase_occurrence_with_exact_word_match(spark):
    rows = [
        (1, "CC BY-NC, cc_by_nc; released UNDER the\nMIT license"),
        (2, "under the new MIT license, apache license version 20"),
        (3, "under the M\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T license, écc by nc"),
    ]
    occurrences = [(0, 2, "cc-by-nc"), (3, 5, "cc-by-nc"), (7, 10, "mit")]
    expected_spans = [(*occurrence, True, 1.0) for occurrence in occurrences]
    assert_same_rows(
        collect_license_spans(spark, rows),
        [(1, 11, expected_spans), (2, 9, []), (3, 7, [])],
    )


def test_finds_edited_notices_across_alignment_diagonals(spark):
    mit_words = tokenize_words(dict(LICENSE_NOTICES)["mit"])
    n_words = len(mit_words)
    edited_words = [
        *mit_words[:15],
        "acme",
        "inc",
        *mit_words[15:30],
        *mit_words[33:50],
        "other",
        *mit_words[51:],
    ]
    texts = [
        ["intro", *edited_words],
        mit_words * 2,
        mit_words[: n_words // 2],
        mit_words[35:] + mit_words[:35],
    ]
    assert_same_rows(
        collect_license_spans(spark, enumerate(map(" ".join, texts))),
        [
            (0, n_words, [(1, n_words - 1, "mit", False, (n_words - 4) / n_words)]),
            (
                1,
                2 * n_words,
                [
                    (start, start + n_words - 1, "mit", False, 1.0)
                    for start in (0, n_words)
                ],
            ),
            (2, n_words // 2, []),
            (3, n_words, []),
        ],
    )


def test_handles_edge_case_documents(spark):
    span = (0, 2, "cc-by-nc", True, 1.0)
    long_text = f"{'word ' * 200_000}cc by nc"
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by"),
        *[(4, "cc by nc")] * 2,
        (4, "no"),
        (None, long_text),
    ]
    expected = [(1, 0, []), (2, 0, []), (3, 2, []), *[(4, 3, [span])] * 2, (4, 1, [])]
    expected.append((None, 200_003, [(200_000, 200_002, *span[2:])]))
    assert_same_rows(collect_license_spans(spark, rows), expected)
    assert collect_license_spans(spark, []) == []


def test_supports_custom_templates_above_broadcast_limit(spark, monkeypatch, configure):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_GRAMS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    templates = spark.createDataFrame(
        [("own", prose(1, 20), 0.5, False)] * 2, LICENSE_TEMPLATE_SCHEMA
    )
    actual = collect_license_spans(spark, [(1, prose(1, 12))], templates=templates, k=5)
    assert actual == [(1, 12, [(0, 11, "own", False, 0.6)])]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 words"):
        collect_license_spans(
            spark,
            [],
            templates=spark.createDataFrame(
                [("x", "cc by", 1.0, False)], LICENSE_TEMPLATE_SCHEMA
            ),
        )


def test_job_matches_sql_spec_and_adds_labels(spark, sample_dir):
    findings = jobs.license_findings(spark, sample_dir)
    assert_matches_spec(findings, sample_dir, "base_license_phrases")
    label_combinations = (
        findings.select("base_labels", "labels", "score").distinct().collect()
    )
    assert {("", "", 0), ("mit", "mit", 1), ("", "gpl-3", 1)} <= set(
        map(tuple, label_combinations)
    )
