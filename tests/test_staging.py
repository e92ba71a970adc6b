"""Example-based tests for transforming landed responses into staging tables and reports."""

import pytest
from pyspark.sql import functions as F

from rotunda.operators.screening import filter_accepted, filter_rejected
from rotunda.plans import reports, salvage, staging
from rotunda.settings import CLIMATE_PATTERN
from rotunda.sources import masterlists, passthrough
from rotunda.sources.masterlists import source_bills
from rotunda.sources.rosters import repair_images, source_legislators
from tests.compare import assert_same_rows
from tests.rows import (
    make_batch_response,
    make_climate_bill,
    make_committee,
    timestamp_at_day,
    make_masterlist_response,
    sponsor,
    table,
)

COMMITTEE_WITH_EMPTY_MEMBERSHIP = {"name": "Air", "memberships": [{}]}


@pytest.fixture
def passed(spark):
    def make_passed_bills(*bill_numbers):
        bills = [
            make_climate_bill(index, number)
            for index, number in enumerate(bill_numbers)
        ]
        return staging.passed_bills(table(spark, "bill_versions", *bills))

    return make_passed_bills


@pytest.mark.parametrize("max_broadcast", [9, 0])
def test_latest_valid_masterlist_is_used(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(masterlists, "MAX_BROADCAST_KEYS", max_broadcast)
    latest_valid = {
        "response_id": 2,
        "body": make_masterlist_response(make_climate_bill(2, "AB2", url="u", prior=1)),
    }
    responses = table(
        spark,
        "masterlist_responses",
        {
            "response_id": 1,
            "body": make_masterlist_response(make_climate_bill(1, "AB1")),
        },
        latest_valid,
        latest_valid,
        {
            "fetched_at": timestamp_at_day(1),
            "http_status": 500,
            "body": make_masterlist_response(make_climate_bill(3, "AB3")),
        },
        {"fetched_at": timestamp_at_day(2), "body": {"status": "ERROR"}},
        {"fetched_at": timestamp_at_day(3), "http_status": None},
    )
    bills = source_bills(responses)
    assert_same_rows(
        filter_accepted(bills).select("bill_id", "other_fields"), [(2, {"url": "u"})]
    )
    reasons = filter_rejected(bills).select("reject_reason")
    assert_same_rows(reasons, [("http_error",), ("bad_body",), ("no_connection",)])


def test_older_masterlists_are_not_parsed_when_latest_is_valid(spark):
    responses = table(
        spark,
        "masterlist_responses",
        {
            "fetched_at": timestamp_at_day(1),
            "body": "a made-up bad body, which parsing would report",
        },
        {"fetched_at": timestamp_at_day(2), "http_status": 503},
        {
            "fetched_at": timestamp_at_day(3),
            "body": make_masterlist_response(make_climate_bill(1, "AB1")),
        },
    )
    actual = source_bills(responses).select("bill_id", "reject_reason")
    assert_same_rows(actual, [(1, None), (None, "http_error")])


def test_large_masterlist_is_exploded_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    body = make_masterlist_response(
        *(make_climate_bill(n, f"AB{n}") for n in range(20_000))
    )
    bills = source_bills(
        table(spark, "masterlist_responses", {"response_id": 1, "body": body})
    )
    partition_sizes = [
        count for _, count in bills.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 8_000


@pytest.mark.parametrize("source", sorted(salvage.VALIDATORS.keys() - {"roster_files"}))
def test_body_that_escapes_json_wrapper_is_rejected(spark, source):
    # The last two bodies are deliberately corrupted to close the enclosing JSON wrapper early.
    valid_body = '{"masterlist":{"0":{"bill_id":1}},"results":[],"bills":[{}]}'
    bodies = [
        valid_body,
        valid_body + '],"x":[1',
        valid_body + '],"complete":true} junk',
    ]
    validated_df = salvage.VALIDATORS[source](
        table(spark, source, *({"body": body} for body in bodies))
    )
    assert_same_rows(
        validated_df.select("reject_reason"), [(None,), ("bad_body",), ("bad_body",)]
    )


def test_passthrough_field_types_are_inferred_from_all_values(spark):
    body = r"""{"masterlist": {
        "0": {"bill_id": 1, "status": 4, "title": "a \" 1, true", "flag": true, "n": 1, "x": 1,
              "big": 9223372036854775808, "quoted": "7", "mixed": 1.50e3,
              "Title": [1, {"b": false}]},
        "1": {"bill_id": 2, "prior": 1, "flag": null, "n": -2, "x": 1e0, "mixed": "é",
              "a b": 0}}}"""
    typed_df = passthrough.parse_typed_bills(
        table(spark, "masterlist_responses", {"body": body})
    )
    field_names = [field.metadata["field_name"] for field in typed_df.schema[9:]]
    assert field_names == ["Title", "a b", "big", "flag", "mixed", "n", "quoted", "x"]
    expected_types = "string bigint double boolean string bigint string double".split()
    assert typed_df.dtypes[9:] == list(
        zip(["Title_2", "a_b", *field_names[2:]], expected_types)
    )
    assert_same_rows(
        typed_df.select("bill_id", "status", "title", *typed_df.columns[9:]),
        [
            (
                1,
                4.0,
                'a " 1, true',
                '[1,{"b":false}]',
                None,
                2.0**63,
                True,
                "1.50e3",
                1,
                "7",
                1.0,
            ),
            (2, None, None, None, 0, None, None, "é", -2, None, 1.0),
        ],
    )


def test_roster_values_are_cast_only_if_valid_json_literals(spark):
    body = (
        "name,terms,zip,active,share\nA,2,007,true,-0.0\nB,2,12,N/A,0\nC,,+1,false,2.5"
    )
    typed_df = passthrough.parse_typed_legislators(
        table(spark, "roster_files", {"body": body})
    )
    assert_same_rows(
        passthrough.profile_fields(typed_df).drop("state", "session"),
        [
            ("terms", "bigint", 2, 1, 4.0),
            ("zip", "string", 3, 3, 7.0),
            ("active", "boolean", 2, 2, 1.0),
            ("share", "double", 3, 2, 2.5),
        ],
    )
    empty_df = passthrough.parse_typed_legislators(table(spark, "roster_files"))
    assert passthrough.profile_fields(empty_df).isEmpty()


def test_topic_filter_accepts_regex_pattern(spark):
    titles = [
        "CLIMATE",
        "low-carbon",
        "remission",
        "greenhouse tomatoes",
        "A greenhouse",
        None,
    ]
    bills = (
        make_climate_bill(1, "AB1", title=title, description="gas") for title in titles
    )
    matched_df = staging.passed_bills(
        table(spark, "bill_versions", *bills), pattern=CLIMATE_PATTERN
    )
    assert_same_rows(matched_df.select("title"), zip(titles[:2]))


def test_passed_bills_filters_by_status_and_keyword(spark):
    body = make_masterlist_response(
        make_climate_bill(1, "AB1", status="4"),
        make_climate_bill(2, "AB2", title="Climate bonds."),
        make_climate_bill(
            3, "SB 3", title=None, description="On environmental review."
        ),
        make_climate_bill(4, "SB4", title="Fee remission."),
        make_climate_bill(5, "AB5", status=1),
        make_climate_bill(6, "AB6", status=None),
        make_climate_bill(7, "AB7", title="x" * 300_000 + " energy"),
    )
    bills = filter_accepted(
        source_bills(table(spark, "masterlist_responses", {"body": body}))
    )
    bill_numbers = staging.passed_bills(bills).select("bill_number")
    assert_same_rows(bill_numbers, [("AB1",), ("SB 3",), ("SB4",), ("AB7",)])
    assert_same_rows(
        staging.passed_bills(bills, ["bonds"]).select("bill_number"), [("AB2",)]
    )


def test_each_roster_is_parsed_with_its_own_header(spark):
    files = table(
        spark,
        "roster_files",
        {
            "body": 'bio,current_district,name\r\n"two\nlines",07,"A ""B"" C"\r\n\r\nN/A,,Bo\r\n'
        },
        {
            "state": "XB",
            "body": "name,image,name\nCy,http://x.h.example/p,again,surplus\nDi",
        },
    )
    members = source_legislators(files, image_host="h.example")
    assert_same_rows(
        members.select("name", "current_district", "image", "other_columns"),
        [
            ('A "B" C', "07", None, {"bio": "two\nlines"}),
            ("Bo", None, None, {"bio": None}),
            ("Cy", None, "https://www.h.example/p", {}),
            ("Di", None, None, {}),
        ],
    )
    assert repair_images(members.select("name")).columns == ["name"]


@pytest.mark.parametrize(("skip", "names"), [(False, "Ash Bo"), (True, "Ash Bo Cy Di")])
def test_malformed_sponsorship_truncates_batch_unless_skipped(
    spark, passed, skip, names
):
    empty_role = {"person": {"name": "Bo", "current_role": {}}}
    body = make_batch_response(
        AB9=[{"person": None}],
        AB1=[
            sponsor("Ash", primary=True),
            empty_role,
            {"primary": False},
            sponsor("Cy"),
        ],
        SB3=[sponsor("Di")],
    )
    responses = table(spark, "bill_batches", {"batch_id": 0, "body": body})
    sponsors_df = staging.sponsors(
        responses, passed("AB1", "AB1", "SB 3"), skip_malformed=skip
    )
    assert_same_rows(
        filter_accepted(sponsors_df).select("sponsor_name", "district", "is_primary"),
        [
            (name, None if name == "Bo" else "7", name == "Ash")
            for name in names.split()
        ],
    )
    rejected_df = filter_rejected(sponsors_df).select(
        "bill_position", "sponsor_position", "reject_reason"
    )
    assert_same_rows(rejected_df, [(2, 3, "no_person")])


@pytest.mark.parametrize(
    ("second_page", "skip", "names", "reasons"),
    [
        (
            {"body": {"results": [make_committee("Air", "Bo")]}},
            False,
            "Ash Bo Cy",
            ["page_missing"],
        ),
        ({"body": {"results": []}}, False, "Ash", []),
        ({"http_status": 500}, False, "Ash", ["page_failed"]),
        ({"page": 9}, False, "Ash", ["page_missing"]),
        (
            {"body": {"results": [COMMITTEE_WITH_EMPTY_MEMBERSHIP]}},
            False,
            "Ash",
            ["no_person"],
        ),
        (
            {"body": {"results": [COMMITTEE_WITH_EMPTY_MEMBERSHIP]}},
            True,
            "Ash Cy",
            ["no_person", "page_missing"],
        ),
    ],
)
def test_committee_pagination_stop_conditions(spark, second_page, skip, names, reasons):
    not_allowlisted = [
        make_committee("Water", "Di"),
        {"name": "Budget", "memberships": [{"person": None}]},
    ]
    pages = table(
        spark,
        "committee_pages",
        {
            "chamber": "lower",
            "page": 1,
            "body": {"results": [*not_allowlisted, make_committee("Air", "Ash")]},
        },
        {"chamber": "lower", "page": 2} | second_page,
        {
            "chamber": "lower",
            "page": 3,
            "body": {"results": [make_committee("Air", "Cy")]},
        },
        {
            "chamber": "upper",
            "page": 1,
            "body": {"results": [make_committee("Water", "Ed")]},
        },
        {"chamber": "upper", "page": 2, "body": {}},
    )
    allowlist = spark.createDataFrame([("Air", "lower"), ("Water", "upper")])
    seats = staging.committee_members(
        pages, allowlist.toDF("committee_name", "chamber"), skip
    )
    assert_same_rows(
        seats.select("member_name", "reject_reason"),
        [(name, None) for name in [*names.split(), "Ed"]]
        + [(None, reason) for reason in reasons],
    )


def test_summary_uses_first_hit_and_duplicate_bills_fan_out(spark, passed):
    two_hits = {
        "bills": [{"billNumber": "SB9", "aiSummary": "first"}, {"aiSummary": "second"}]
    }
    searches = table(
        spark,
        "summary_searches",
        {"search_text": "AB1", "body": two_hits},
        {"search_text": "AB2", "body": {"bills": [{}, {"aiSummary": "second"}]}},
        {"search_text": "AB3", "body": {"bills": []}},
        {"search_text": "AB4", "body": two_hits},
        {
            "search_text": "AB4",
            "body": two_hits,
            "http_status": 206,
            "fetched_at": timestamp_at_day(1),
        },
    )
    bills = passed("AB1", "AB1", "AB2", "AB3", "AB4")
    summaries = staging.summaries(searches, bills)
    assert_same_rows(
        filter_rejected(summaries).select("bill_number", "reject_reason"),
        [("AB3", "no_hit"), ("AB4", "http_error")],
    )
    report = reports.passed_bills(bills, filter_accepted(summaries)).select(
        "bill_number", "ai_summary"
    )
    assert_same_rows(
        report, [("AB1", "first")] * 4 + [("AB2", None), ("AB3", None), ("AB4", None)]
    )


def test_sponsor_limit_is_applied_before_roster_join(spark):
    sponsor_rows = [("Ash", "X"), ("Ash", "X"), ("Ash", "Y"), (None, "X"), ("Bo", "X")]
    sponsors = table(
        spark,
        "sponsorships",
        *({"sponsor_name": n, "party": p} for n, p in sponsor_rows),
    )
    roster = table(
        spark, "legislators", *[{"name": "Ash", "gender": "F"}] * 2, {"gender": "M"}
    )
    report = reports.champions(sponsors, roster, limit=2)
    assert_same_rows(
        report.select("sponsor_name", "party", "climate_bills_passed", "gender"),
        [("Ash", "X", 2, "F"), ("Ash", "X", 2, "F"), (None, "X", 1, None)],
    )


def test_duplicate_seats_are_counted_and_null_member_has_null_committees(spark):
    memberships = [("Water", "Ash"), ("Air", "Ash"), ("Water", "Ash"), ("Air", None)]
    rows = [
        {"committee_name": name, "member_name": member} for name, member in memberships
    ]
    seats = table(spark, "committee_seats", *rows)
    assert_same_rows(
        reports.compute_influence_scores(seats).drop("state", "session"),
        [("Ash", 3, ["Air", "Water", "Water"]), (None, 1, None)],
    )
