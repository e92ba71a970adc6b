from collections import Counter
from math import ceil
from random import Random

import pyarrow as pa
import pytest

from rotunda.llm import jobs, tallies
from rotunda.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
    list_templates,
)
from rotunda.llm.words import WHITESPACE_TRANSLATION_TABLE, scan_words
from tests.brute_force import group_rows
from tests.compare import assert_same_rows
from tests.llm.samples import create_documents_df, prose

MIN_THREE_DOCS_RULES = TemplateRules(min_documents=3)


@pytest.fixture(params=[10_000, 15], ids=["whole_leaves", "split_leaves"])
def any_batch_size(request, monkeypatch):
    monkeypatch.setattr(tallies, "BATCH_ENTRIES", (request.param, request.param))


def find_reference_recurring_lines(texts: list[str]) -> list[tuple[int, int]]:
    """Find (document, line) indices of recurring lines by brute force. Assumes lines have no digits."""
    lines = [
        (doc_id, line_index, tuple(line.split()))
        for doc_id, text in enumerate(texts)
        for line_index, line in enumerate(text.split("\n"))
    ]
    fields = {
        line: [(len(line), line[:2], *field) for field in enumerate(line)]
        for _, _, line in lines
    }
    field_counts = Counter(
        field for line_fields in fields.values() for field in line_fields
    )

    def get_template(line):
        min_fields = min(len(line), max(4, ceil(len(line) * 6 / 10)))
        threshold = sorted(field_counts[field] for field in fields[line])[-min_fields]
        return tuple(
            field for field in fields[line] if field_counts[field] >= threshold
        )

    def is_similar(line, other):
        min_fields = min(len(line), max(4, ceil(len(line) * 6 / 10)))
        return len(set(fields[line]) & set(fields[other])) >= min_fields

    def find_recurring(templates):
        groups = group_rows(
            [(templates[line], doc_id, line) for doc_id, _, line in lines if line]
        ).values()
        return {
            line
            for group in groups
            if len({doc_id for doc_id, _ in group}) >= 3
            for _, line in group
        }

    def ranking_key(line):
        hashes = (
            scan_words(
                pa.array([" ".join(line)]), WHITESPACE_TRANSLATION_TABLE
            ).hashes()
            | 1
        )
        centrality = sum(field_counts[field] for field in fields[line])
        return line in initial_recurring, centrality, hashes.astype("int32").tolist()

    def get_representative(line):
        similar_lines = (other for other in fields if is_similar(line, other))
        return (
            line if line in initial_recurring else max(similar_lines, key=ranking_key)
        )

    initial_recurring = find_recurring(
        {line: get_template(line) for line in fields if line}
    )
    recurring = find_recurring(
        {line: get_template(get_representative(line)) for line in fields if line}
    )
    while new_lines := {
        a
        for a in fields.keys() - recurring
        if a and any(is_similar(a, b) for b in recurring)
    }:
        recurring |= new_lines
    return [
        (doc_id, line_index) for doc_id, line_index, line in lines if line in recurring
    ]


def test_replaces_variable_fields_with_wildcards(spark, any_batch_size):
    posts = [("ann", "Sports"), ("bob", "Arts"), ("cy", "Sports"), ("ann", "Travel")]
    texts = [
        f"Posted by {author} in the {section} section\n\n"
        f"Posted by {prose(n, 5)}\nPage {n} of {n}7\n1 {n}"
        for n, (author, section) in enumerate(posts)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    assert_same_rows(
        list_templates(docs, find_recurring_lines(docs, MIN_THREE_DOCS_RULES)).drop(
            "template"
        ),
        [(4, "Posted by <*> in the <*> section"), (4, "Page <*> of <*>")],
    )
    cleaned_df = drop_recurring_lines(
        docs, MIN_THREE_DOCS_RULES, keep_first=False
    ).select("text", "dropped_lines")
    assert_same_rows(
        cleaned_df, [(f"\nPosted by {prose(n, 5)}\n1 {n}", [0, 3]) for n in range(4)]
    )


def test_recurring_lines_match_brute_force(spark, any_batch_size):
    rng = Random(1)

    def generate_line():
        return " ".join(rng.choices("abcdef", [20, 3, 1, 1, 1, 1], k=rng.randrange(11)))

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(60)]
    recurring_df = find_recurring_lines(
        create_documents_df(spark, enumerate(texts)), MIN_THREE_DOCS_RULES
    )
    assert not recurring_df.filter("size(variables) > 0").isEmpty()
    assert_same_rows(
        recurring_df.select("doc_key.doc_id", "line"),
        find_reference_recurring_lines(texts),
    )


def test_deduplicates_long_passages_in_two_or_more_documents(spark):
    in_two_docs = prose("a", 51)
    in_three_docs = prose("b", 80)
    short_passage = prose("c", 50)
    in_one_doc = prose("d", 60)
    passages = [
        *[in_two_docs] * 2,
        *[in_three_docs] * 3,
        *[short_passage] * 4,
        f"{in_one_doc}\n{in_one_doc}",
    ]
    docs = create_documents_df(
        spark, [(n, f"{prose(n, 70)}\n{text}") for n, text in enumerate(passages)]
    )
    assert_same_rows(
        drop_recurring_lines(docs).select("doc_id", "dropped_lines"),
        [(n, [1] if n in (1, 3, 4) else []) for n in range(len(passages))],
    )


@pytest.mark.parametrize("n_unedited", [0, 5])
def test_copies_edited_at_different_positions_share_one_template(spark, n_unedited):
    rng = Random(2)

    def apply_edits(line, n_edits):
        words = line.split()
        for pos in rng.sample(range(2, len(words)), n_edits):
            words[pos] = prose(rng.random(), 1)
        return " ".join(words)

    line_a, line_b = (f"Please note {prose(seed, 38)}" for seed in "ab")
    texts = [*[line_a] * n_unedited, *(apply_edits(line_a, 8) for _ in range(300))]
    texts += [*(apply_edits(line_b, 8) for _ in range(200)), apply_edits(line_a, 17)]
    docs = create_documents_df(spark, enumerate(texts))
    recurring_df = find_recurring_lines(docs)
    assert_same_rows(
        recurring_df.select("doc_key.doc_id"), [(n,) for n in range(len(texts) - 1)]
    )
    doc_counts_df = list_templates(docs, recurring_df).select("n_documents")
    assert_same_rows(doc_counts_df, [(300 + n_unedited,), (200,)])


def test_handles_edge_case_documents(spark):
    long_text = "\n".join(["Menu", "own"] * 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Menu\n \nx"),
        (4, " Menu\r"),
        (4, "y\n \nMenu"),
        (5, long_text),
    ]
    docs = create_documents_df(spark, [*rows, *[(None, "twice\n \ntwice")] * 3])
    cleaned_df = drop_recurring_lines(docs, MIN_THREE_DOCS_RULES)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.selectExpr("doc_id", "text", "size(dropped_lines)"),
        [
            *[
                (1, None, 0),
                (2, "", 0),
                (3, "Menu\n \nx", 0),
                (4, "", 1),
                (4, "y\n ", 1),
            ],
            (5, "\n".join(["own"] * 30_000), 30_000),
            *[(None, "twice\n \ntwice", 0)] * 3,
        ],
    )
    assert cleaned_df.filter("text LIKE 'own%'").count() == 1
    assert drop_recurring_lines(create_documents_df(spark, [])).isEmpty()


def test_job_removes_lines_with_high_document_frequency(spark, sample_dir):
    def count_documents_per_line(df):
        return Counter(
            line for row in df.collect() for line in set(row.text.split("\n")) if line
        )

    counts_before = count_documents_per_line(
        jobs.read_corpus_table(spark, sample_dir, "documents")
    )
    counts_after = count_documents_per_line(jobs.deduplicated_lines(spark, sample_dir))
    assert max(counts_before.values()) > 50 and max(counts_after.values()) < 5
    assert len(counts_after) > 0.98 * len(counts_before)
