import pytest

import corpus_pipeline
from rotunda.llm import __main__ as command_line
from rotunda.sinks.scratch import materialize
from tests.llm.samples import prose, add_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_QUESTION = prose("question", 20)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(output_dir / "documents.parquet")
    )
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, corpus_dir):
    texts = {n: f"{prose(n, 60)}\nShare this page" for n in range(6)}
    texts |= {
        6: None,
        7: "",
        8: "1 2 3",
        9: "Share this page",
        10: f"{prose(1, 60)} more",
    }
    texts |= {
        11: f"{prose(11, 60)} {BENCHMARK_QUESTION}",
        12: prose(12, 9000),
        None: prose(13, 60),
    }
    rows = [
        (n, text, "xx" if n else None, f"s{n % 3}" if n else None, len(text or ""))
        for n, text in texts.items()
    ]
    docs = input_df = add_conflicting_columns(
        spark.createDataFrame([*rows, rows[2]], DOCUMENT_SCHEMA)
    )
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{6, 7, 8}, {9}, {10}, {11}]
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        expected_ids -= dropped_ids
        assert docs.dtypes == input_df.dtypes
        assert {doc.doc_id for doc in docs.collect()} == expected_ids
    docs_by_id = {doc.doc_id: doc for doc in docs.collect()}
    assert docs.count() == len(expected_ids) and docs_by_id[0].text == texts[0]
    assert (docs_by_id[3].text, docs_by_id[3].n_chars) == (
        prose(3, 60),
        len(prose(3, 60)),
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == expected_ids


def test_handles_empty_corpus(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


def test_cli_runs_job(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    command_line.main(
        ["benchmark_overlap", "--data", sample_dir, "--out", str(tmp_path / "out")]
    )
    assert (
        not spark.read.parquet(str(tmp_path / "out")).filter("contaminated").isEmpty()
    )
