"""End-to-end refresh tests: reruns, failures, incremental rebuilds, inputs and exports."""

import json
import os
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rotunda.keys import SCOPE_KEY
from rotunda.plans import jobs
from rotunda.plans.refresh import TABLES, Refresh
from rotunda.settings import CLIMATE_KEYWORDS, CLIMATE_PATTERN, RefreshSettings
from rotunda.sinks import warehouse as storage
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.landing import split_log_by_source, load_landing
from rotunda.sources.tables import read_landed
from rotunda.specs import load_spec_sql
from rotunda.steps.reporting import members_by_score
from tests.compare import assert_same_rows, connect
from tests.rows import make_climate_bill, make_masterlist_response, row, table

LATER_TIMESTAMP = datetime(2027, 1, 1)


@pytest.fixture(scope="module")
def landed(spark, messy_dir):
    return read_landed(spark, messy_dir)


@pytest.fixture(scope="module")
def complete(spark, landed) -> Warehouse:
    warehouse = Warehouse(spark)
    Refresh(landed, warehouse).rebuild()
    return warehouse


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for name in TABLES:
        assert_same_rows(actual.read(name), expected.read(name))


def test_failed_run_resumes_with_unfinished_tables(landed, complete, warehouse):
    empty_inputs = {name: df.limit(0) for name, df in landed.items()}
    assert Refresh(empty_inputs, warehouse, run_id="monday").rebuild() == list(TABLES)

    failing_df = landed["bill_batches"].filter(
        F.assert_true(F.col("batch_id") < 0).isNull()
    )
    with pytest.raises(PySparkException):
        Refresh(
            landed | {"bill_batches": failing_df}, warehouse, run_id="tuesday"
        ).rebuild()
    unfinished_tables = [name for name in TABLES if warehouse.read(name).isEmpty()]
    assert unfinished_tables == ["stg_sponsors", "report_champions"]

    assert Refresh(landed, warehouse, run_id="tuesday").rebuild() == unfinished_tables
    assert Refresh(landed, warehouse, run_id="tuesday").rebuild() == []
    assert_same_tables(warehouse, complete)


def test_rerun_on_repartitioned_input_is_idempotent(landed, complete):
    before = {name: complete.read(name) for name in TABLES}
    Refresh(
        {name: df.repartition(3) for name, df in landed.items()}, complete
    ).rebuild()
    for name in TABLES:
        assert_same_rows(complete.read(name), before[name])


def test_only_changed_sessions_are_rebuilt(spark, landed, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LAYERS", 3)
    Refresh(landed, warehouse).rebuild()
    original_folders = warehouse.folders("src_bills")
    new_responses = table(
        spark,
        "masterlist_responses",
        {"fetched_at": LATER_TIMESTAMP, "body": make_masterlist_response()},
        {
            "fetched_at": LATER_TIMESTAMP,
            "state": "XN",
            "body": make_masterlist_response(make_climate_bill(1, "AB1")),
        },
    )
    landed = landed | {
        "masterlist_responses": landed["masterlist_responses"].union(new_responses)
    }
    expected_warehouse = Warehouse(spark)
    Refresh(landed, expected_warehouse).rebuild()

    for _ in range(2):
        changed_scopes = Refresh(landed, warehouse).rebuild_changed(LATER_TIMESTAMP)
        assert_same_rows(changed_scopes, [("XA", "20232024"), ("XN", "20232024")])
    assert_same_tables(warehouse, expected_warehouse)
    base_folder, patch_folder = warehouse.folders("src_bills")[:2]
    assert [base_folder] == original_folders
    assert spark.read.parquet(patch_folder).count() == 1


def test_partial_refresh_prunes_partitions_of_other_sessions(
    spark, landed, complete, tmp_path
):
    folder = tmp_path / "roster_files.parquet"
    landed["roster_files"].write.partitionBy(*SCOPE_KEY).parquet(str(folder))
    # Deliberately corrupt another state's files so that any attempt to read them fails.
    for file in folder.glob("state=XB/*/part-*"):
        file.write_text("not Parquet")
    landed = landed | read_landed(spark, str(tmp_path), ["roster_files"])
    before = complete.read("src_legislators")
    Refresh(landed, complete).rebuild_scopes(
        spark.createDataFrame([("XA", "20232024")], SCOPE_KEY)
    )
    assert_same_rows(complete.read("src_legislators"), before)


def test_catch_up_detects_late_and_deleted_responses(
    spark, landed, complete, warehouse
):
    def run_catch_up(**overrides):
        return Refresh(landed | overrides, warehouse).catch_up().collect()

    rosters = landed["roster_files"]
    masterlists = landed["masterlist_responses"]
    is_late = (F.col("state") == "XA") & (F.col("session") == "20232024")
    erroneous_response = {
        "state": "XN",
        "body": make_masterlist_response(make_climate_bill(1, "AB1")),
    }
    run_catch_up(
        roster_files=rosters.filter(~is_late),
        masterlist_responses=masterlists.union(
            table(spark, "masterlist_responses", erroneous_response)
        ),
    )
    original_folders = warehouse.folders("src_bills")
    assert_same_rows(run_catch_up(), [("XA", "20232024"), ("XN", "20232024")])
    assert run_catch_up() == []
    assert warehouse.folders("src_bills")[:1] == original_folders
    assert_same_tables(warehouse, complete)


def test_catch_up_detects_manual_rebuilds_and_config_changes(
    landed, warehouse, monkeypatch
):
    def count_rebuilt_scopes(inputs=landed, settings=None) -> int:
        return Refresh(inputs, warehouse, settings).catch_up().count()

    total_scopes = count_rebuilt_scopes()
    # Stub out the build, since the remaining assertions only check scope selection.
    monkeypatch.setattr(Refresh, "_build", lambda *_: None)
    Refresh(landed, warehouse).rebuild(["src_bills"])
    assert count_rebuilt_scopes() == total_scopes > 1
    Refresh(landed, warehouse).rebuild_scopes(landed["roster_files"].limit(1))
    assert count_rebuilt_scopes() == 1
    fewer_committees = landed | {
        "committee_allowlist": landed["committee_allowlist"].limit(1)
    }
    assert count_rebuilt_scopes(fewer_committees) == total_scopes
    assert (
        count_rebuilt_scopes(fewer_committees, RefreshSettings(top_sponsors=1))
        == total_scopes
    )


def test_partial_refresh_requires_prior_full_refresh(landed, warehouse):
    with pytest.raises(LookupError, match="full refresh"):
        Refresh(landed, warehouse).rebuild_changed(LATER_TIMESTAMP)


def test_keywords_as_regex_produce_same_tables(landed, complete, warehouse):
    Refresh(
        landed, warehouse, RefreshSettings(pattern="|".join(CLIMATE_KEYWORDS))
    ).rebuild()
    with pytest.raises(PySparkException):
        Refresh(landed, warehouse, RefreshSettings(pattern="(unclosed")).rebuild()
    assert_same_tables(warehouse, complete)


def test_topic_pattern_applies_to_both_reports(spark, sample_dir):
    reports_df = jobs.refresh_topic_pattern(spark, sample_dir)
    keywords = "|".join(word for word in CLIMATE_KEYWORDS if word != "zero-emission")
    for name in ("report_champions", "report_passed_bills"):
        assert keywords in load_spec_sql(name)
        expected = connect(sample_dir).sql(
            load_spec_sql(name).replace(keywords, CLIMATE_PATTERN)
        )
        actual = reports_df.filter(F.col("table_name") == name).select(
            *expected.columns
        )
        assert_same_rows(actual, expected.fetchall())


def test_pruned_responses_build_the_same_tables(
    spark, messy_dir, complete, warehouse, tmp_path
):
    options = {"warehouse_dir": warehouse.root.uri, "cutoff": LATER_TIMESTAMP}
    prune = partial(jobs.prune_landed_responses, spark, **options)

    def count_dropped_rows() -> int:
        return warehouse.read(jobs.PRUNING_REPORT).agg(F.sum("dropped_rows")).first()[0]

    prune(messy_dir, pruned_dir=str(tmp_path / "pruned"))
    assert count_dropped_rows() > 0
    prune(str(tmp_path / "pruned"))
    assert count_dropped_rows() == 0
    Refresh(read_landed(spark, str(tmp_path / "pruned")), warehouse).rebuild()
    assert_same_tables(warehouse, complete)


def test_members_are_sorted_by_influence_score_descending(spark, sample_dir):
    members = members_by_score(spark, sample_dir).collect()
    scores = [member.climate_influence_score for member in members]
    assert len(set(scores)) > 2 and scores == sorted(scores, reverse=True)


def test_landing_load_deduplicates_and_preserves_responses(spark, warehouse, tmp_path):
    fetched_at = datetime(2024, 3, 10, 2, 30, 1, 123456)
    pages = [
        row(
            "committee_pages",
            chamber="lower",
            page=page,
            fetched_at=fetched_at,
            body=body,
        )
        for page, body in enumerate(['"é"\r\n𝒜 ', "", None])
    ]
    lines = [json.dumps(page, default=datetime.isoformat) for page in pages]
    # Deliberately corrupted test lines: truncated JSON, a wrong type and missing fields.
    invalid_lines = [
        lines[0][:-9],
        lines[0].replace('"page": 0', '"page": "one"'),
        '{"state": "XA"}',
    ]
    folder = tmp_path / "landing" / "committee_pages"
    write_lines(folder / "monday.jsonl", [lines[0], *invalid_lines, *lines[:2]])
    load_landing(str(folder.parent), warehouse)
    write_lines(folder / "later" / "tuesday.jsonl", [*lines[1:], invalid_lines[0]])
    for _ in range(2):
        response_log = load_landing(str(folder.parent), warehouse)

    logged_pages = split_log_by_source(response_log)["committee_pages"]
    assert_same_rows(logged_pages, table(spark, "committee_pages", *pages))
    reasons = warehouse.read("response_log_rejects").select("reject_reason")
    assert_same_rows(reasons, [("unreadable",), ("unreadable",), ("incomplete",)])


def test_landing_load_reads_only_new_files_regardless_of_mtime(
    warehouse, tmp_path, capsys
):
    def write_landing_file(source: str, name: str, response_id: int) -> Path:
        file = tmp_path / "landing" / source / name
        line = json.dumps(
            row(source, response_id=response_id), default=datetime.isoformat
        )
        write_lines(file, [line])
        return file

    write_landing_file("roster_files", "monday.jsonl", 1)
    load_landing(str(tmp_path / "landing"), warehouse)
    write_landing_file("roster_files", "monday.jsonl", 2)
    write_landing_file("masterlist_responses", "first.jsonl", 3)
    os.utime(write_landing_file("roster_files", "backfill.jsonl", 4), (1e9, 1e9))
    response_log = load_landing(str(tmp_path / "landing"), warehouse)
    assert_same_rows(response_log.select("response_id"), [(1,), (3,), (4,)])
    split_log_by_source(response_log)["roster_files"].explain()
    assert "PartitionFilters: [isnotnull(source" in capsys.readouterr().out


def write_lines(file: Path, lines: list[str]) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join(lines), encoding="utf-8")
