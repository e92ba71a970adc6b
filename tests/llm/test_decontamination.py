from random import Random

import pytest

from rotunda.llm import jobs
from rotunda.llm.decontamination import (
    build_index,
    build_contamination_report,
    drop_contaminated,
    find_matches,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_matches_spec,
    create_documents_df,
    tokenize_words,
    prose,
    add_conflicting_columns,
)


def create_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(list(items), "item_id bigint, text string")
    )


def find_reference_matches(
    text: str, item: str, window: int, slop: int
) -> list[list[int]]:
    doc_words = tokenize_words(text)
    item_words = tokenize_words(item)
    spans = set()
    for start in range(max(len(item_words) - window + 1, bool(item_words))):
        phrase = item_words[start : start + window]
        for first in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            lookahead = iter(
                enumerate(doc_words[first : first + len(phrase) + slop], first)
            )
            positions = [
                next((pos for pos, word in lookahead if word == term), None)
                for term in phrase
            ]
            if None not in positions:
                spans.add((first, positions[-1]))
    merged = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (4, 2), (1, 0)])
def test_matches_equal_brute_force_scan(spark, window, slop):
    rng = Random(slop)
    texts, items = (
        [
            " ".join(rng.choices("abcdE", k=rng.randrange(word_limit)))
            for _ in range(count)
        ]
        for word_limit, count in ((60, 25), (8, 12))
    )
    index = build_index(create_documents_df(spark, enumerate(texts)), segment_bytes=600)
    matches_df = find_matches(
        index,
        create_benchmark_df(spark, enumerate(items)),
        window,
        slop,
        block_chars=40,
    )
    expected = [
        (doc_id, str(item_id), *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for span in find_reference_matches(text, item, window, slop)
    ]
    assert index.count() > 2 and len(expected) > 50
    assert_same_rows(
        matches_df.select("doc_key.doc_id", *matches_df.columns[1:]), expected
    )


def test_handles_edge_case_documents_and_items(spark):
    question = prose("question", 14)
    question_parts = question.split(" ", 7)
    docs = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " ".join(question_parts[:7])),
            (4, question_parts[7]),
            *[(5, question.upper().replace(" ", ",\n"))] * 2,
            (5, "Another text under the same id"),
            (None, "Short item, and short item."),
            (6, f"{prose(1, 266)} {question}"),
            (7, f"{prose(1, 267)} {question}"),
            (8, f"{'filler ' * 300_000}{question} nameless"),
        ],
    )
    items = [
        (10, question),
        (10, question),
        (9, question),
        (2, "short item"),
        (3, "?!"),
        (4, None),
    ]
    items = create_benchmark_df(spark, [*items, (None, "nameless")])
    index = build_index(docs)
    assert_same_rows(
        build_contamination_report(index, find_matches(index, items)).drop("doc_key"),
        [
            (1, 0, 0, [], False),
            (2, 0, 0, [], False),
            (3, 7, 0, [], False),
            (4, 7, 0, [], False),
            *[(5, 14, 14, ["10", "9"], True)] * 2,
            (5, 6, 0, [], False),
            (None, 5, 4, ["2"], True),
            (6, 280, 14, ["10", "9"], True),
            (7, 281, 14, ["10", "9"], False),
            (8, 300_015, 15, ["10", "9"], False),
        ],
    )
    decontaminated_df = drop_contaminated(docs, items)
    assert decontaminated_df.columns == docs.columns
    assert sorted(
        doc.doc_id for doc in decontaminated_df.select("doc_id").collect()
    ) == [1, 2, 3, 4, 5, 7, 8]


def test_benchmark_is_not_collected_or_broadcast(spark, monkeypatch, capsys):
    texts = [prose(n, 20) for n in range(40)]
    index = build_index(
        create_documents_df(spark, enumerate(texts)), segment_bytes=2_000
    )
    items = create_benchmark_df(spark, enumerate(texts))
    monkeypatch.setattr(
        type(items), "toLocalIterator", lambda *_: pytest.fail("items collected")
    )
    matches_df = find_matches(index, items, block_chars=1_000)
    matches_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and plan.count("MapInArrow") == 1
    assert_same_rows(
        matches_df.select("doc_key.doc_id", "item_id"), [(n, str(n)) for n in range(40)]
    )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    docs = create_documents_df(spark, [(1, "a"), (2, "")])
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == 2


def test_job_matches_sql_spec(spark, sample_dir):
    assert_matches_spec(
        jobs.benchmark_overlap(spark, sample_dir), sample_dir, "benchmark_overlap"
    )
