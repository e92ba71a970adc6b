"""Check that each job with a SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import rotunda
from rotunda.cli import JOBS
from rotunda.operators.groups import MAX_GROUP_ROWS
from rotunda.specs import load_spec_sql
from tests.compare import assert_matches_sql

SQL_SPEC_NAMES = {
    path.stem for path in Path(rotunda.__file__).parent.glob("*/sql/*.sql")
}
SQL_SPEC_BY_JOB = {name: name for name in JOBS if name in SQL_SPEC_NAMES} | {
    "bill_entries": "src_bills",
    "passed_climate_bills": "stg_passed_bills",
    "bills_narrowed_in_place": "stg_passed_bills",
    "bills_with_summaries": "report_passed_bills",
    "members_by_score": "member_scores",
    "member_profiles": "report_influence",
    "exported_member_profiles": "report_influence",
}
END_TO_END_JOBS = [
    name for name in SQL_SPEC_BY_JOB if JOBS[name].__module__.endswith(".jobs")
]
SIZE_DEPENDENT_JOBS = [
    "sponsor_request_manifest",
    "bill_status_history",
    "masterlist_changes",
    "roster_history",
    "cosponsor_pairs",
    "cosponsor_coalitions",
    "voting_allies",
]


def compare(spark, job: str, data_dir: str) -> None:
    assert_matches_sql(
        JOBS[job](spark, data_dir), data_dir, load_spec_sql(SQL_SPEC_BY_JOB[job])
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir, sample_dir):
    """Run the selected cases concurrently, since jobs this small leave most cores idle."""
    data_dirs = {"messy": messy_dir, "sample": sample_dir}
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(compare, spark, case[0], data_dirs[case[1]])
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_spec_with_oversized_groups(spark, messy_dir, configure, job):
    configure({MAX_GROUP_ROWS: "2"})
    compare(spark, job, messy_dir)
