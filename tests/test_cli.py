import json
import sys
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from rotunda import cli
from tests.compare import assert_same_rows
from tests.rows import make_climate_bill, make_masterlist_response, row


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def invoke_cli(*args: str) -> str:
        cli.main([*args, "--warehouse", warehouse.root.uri])
        return capsys.readouterr().out

    return invoke_cli


def test_refresh_then_view_query_and_export(run, messy_dir, warehouse):
    assert "report_champions" in run(
        "refresh", "--data", messy_dir, "--top-sponsors", "1"
    )
    assert "climate_bills_passed" in run("view", "champions")
    session_output = run(
        "view", "passed_bills", "--state", "XA", "--session", "20232024"
    )
    assert " XA|" in session_output and " XB|" not in session_output

    query = "SELECT DISTINCT state, session, sponsor_name, party FROM report_champions"
    run("sql", query, "--tables", "report_champions", "--into", "leaders")
    sessions_df = warehouse.read("leaders").select("state", "session")
    assert sessions_df.count() == sessions_df.distinct().count() > 0
    assert "XB" in run(
        "read", "leaders", "--order-by", "state", "--descending", "--limit", "1"
    )

    export_dirs = run("export").split()
    assert len(export_dirs) == 3 and all(
        any(Path(export_dir).glob("*/*/part-*")) for export_dir in export_dirs
    )


def test_second_prune_expires_first_report(run, messy_dir, warehouse, tmp_path):
    options = ["--data", messy_dir, "--cutoff", "2030-01-01"]
    assert "dropped_rows" in run("prune", *options, "--into", str(tmp_path / "first"))
    first_report_dirs = warehouse.folders("pruned_responses")
    run("prune", *options, "--into", str(tmp_path / "second"))
    assert run("expired", "--keep-versions", "1").split() == first_report_dirs


def test_refresh_from_landing_files(run, messy_dir, warehouse, tmp_path):
    response = row(
        "masterlist_responses",
        body=make_masterlist_response(make_climate_bill(1, "AB1", title="Bees.")),
    )
    table_dir = tmp_path / "landing" / "masterlist_responses"
    table_dir.mkdir(parents=True)
    (table_dir / "today.jsonl").write_text(
        json.dumps(response, default=datetime.isoformat)
    )
    run(
        "refresh",
        "--data",
        messy_dir,
        "--landing",
        str(table_dir.parent),
        "--keywords",
        "Bees",
    )
    assert_same_rows(
        warehouse.read("report_passed_bills").select("title"), [("Bees.",)]
    )


@pytest.mark.parametrize("job", ["climate_bill_rollup", "bill_status_history"])
def test_run_writes_job_result_to_warehouse(run, messy_dir, warehouse, job):
    run("run", job, "--data", messy_dir)
    assert not warehouse.read(job).isEmpty()


def test_stream_stops_after_processing_available_data(run, messy_dir, warehouse):
    run("stream", "live_sponsor_counts", "--data", messy_dir)
    assert not warehouse.read("live_sponsor_counts").isEmpty()


def test_review_uses_specified_model(run, messy_dir, warehouse, monkeypatch):
    # Stub the generative model with a fixed, synthetic response.
    def load_stub_model():
        return lambda prompts: ['{"approves": false, "explanation": "No."}'] * len(
            prompts
        )

    monkeypatch.setitem(sys.modules, "stand_in", SimpleNamespace(load=load_stub_model))
    run("review", "--data", messy_dir, "--model", "stand_in:load")
    reviews_df = warehouse.read("bill_reviews").select("approves", "explanation")
    assert_same_rows(reviews_df.distinct(), [(False, "No.")])


def test_jobs_command_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS)
    assert all(job.__doc__ for job in cli.JOBS.values())
