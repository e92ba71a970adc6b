"""Streaming tests. Each query stops after every delivery and restarts from its checkpoint."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from rotunda.operators import joins
from rotunda.session import DEFAULT_SPARK_CONF
from rotunda.sources.archive import current_bills
from rotunda.streaming import passages, responses, sponsors
from rotunda.streaming.runner import read_stream
from tests.compare import assert_same_rows
from tests.rows import (
    make_climate_bill,
    timestamp_at_day,
    append_rows,
    make_masterlist_response,
    row,
    table,
)


@pytest.fixture(autouse=True)
def production_state_store(configure):
    state_options = {
        name: value
        for name, value in DEFAULT_SPARK_CONF.items()
        if "stateStore" in name
    }
    configure(state_options | {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Write an input file for each given table, then run the query on all available data."""

    def run(start_query, **tables):
        for name, rows in tables.items():
            append_rows(tmp_path, name, *rows)
        streams = [
            read_stream(spark, str(tmp_path), name, max_files=1) for name in tables
        ]
        start_query(*streams, warehouse=warehouse).awaitTermination()

    return run


@pytest.fixture
def crash_after(warehouse, monkeypatch):
    """Make the query fail once, immediately after it commits a change to the given table."""

    def inject_failure(method_name: str, target_table: str):
        original_method = getattr(warehouse, method_name)

        def commit_then_fail(name, *args, **kwargs):
            original_method(name, *args, **kwargs)
            if name == target_table:
                monkeypatch.undo()
                raise OSError("made-up crash")

        monkeypatch.setattr(warehouse, method_name, commit_then_fail)
        return pytest.raises(StreamingQueryException, match="made-up crash")

    return inject_failure


def test_only_newer_valid_masterlist_replaces_session(deliver, warehouse, crash_after):
    def make_response(response_id, *bill_ids, **overrides):
        body = make_masterlist_response(
            *(make_climate_bill(bill_id, "AB1") for bill_id in bill_ids)
        )
        return {
            "response_id": response_id,
            "fetched_at": timestamp_at_day(response_id),
            "body": body,
        } | overrides

    def read_bills():
        return warehouse.read(responses.BILLS_TABLE).select(
            "state", "response_id", "bill_id"
        )

    first_batch = [
        make_response(2, 1, 1),
        make_response(3, 7, state="XB"),
        make_response(4, 9, http_status=503),
    ]
    deliver(responses.keep_bills, masterlist_responses=first_batch)
    deliver(
        responses.keep_bills, masterlist_responses=[make_response(1, 5), *first_batch]
    )
    assert_same_rows(read_bills(), [("XA", 2, 1), ("XA", 2, 1), ("XB", 3, 7)])

    with crash_after("patch", responses.BILLS_TABLE):
        deliver(responses.keep_bills, masterlist_responses=[make_response(6)])
    deliver(responses.keep_bills, masterlist_responses=[make_response(5, 8)])
    assert_same_rows(read_bills(), [("XB", 3, 7)])
    rejects = warehouse.read("live_bills_rejects").select(
        "response_id", "reject_reason"
    )
    assert_same_rows(rejects, [(4, "http_error")])


def test_failed_retry_does_not_overwrite_summary(deliver, warehouse, crash_after):
    def make_search(response_id, summary, **overrides):
        payload = {"search_text": "AB1", "body": {"bills": [{"aiSummary": summary}]}}
        return (
            {"response_id": response_id, "fetched_at": timestamp_at_day(response_id)}
            | payload
            | overrides
        )

    deliver(responses.keep_summaries, summary_searches=[make_search(2, "good")] * 2)
    with crash_after("patch", responses.SUMMARIES_TABLE):
        retries = [make_search(3, "throttled", http_status=429), make_search(4, "")]
        deliver(responses.keep_summaries, summary_searches=retries)
    deliver(
        responses.keep_summaries,
        summary_searches=[make_search(1, "old"), make_search(2, "good")],
    )
    summaries = warehouse.read(responses.SUMMARIES_TABLE).drop("state", "session")
    assert_same_rows(
        summaries, [("AB1", "good", timestamp_at_day(2), 4, timestamp_at_day(4))]
    )


def test_late_responses_are_counted_in_their_event_time_window(deliver, warehouse):
    hour = datetime(2024, 3, 10, 2)
    on_the_hour = {"response_id": 1, "fetched_at": hour, "http_status": 429}
    next_hour = {"fetched_at": hour + timedelta(hours=1), "http_status": None}
    late = {"fetched_at": hour + timedelta(hours=1, microseconds=-1)}
    for pages, batches in (
        ([on_the_hour, next_hour], []),
        ([on_the_hour, late], [on_the_hour]),
    ):
        inputs = {
            "committee_pages": pages,
            "bill_batches": batches,
            "summary_searches": [],
        }
        deliver(responses.keep_request_health, **inputs)
    assert_same_rows(
        warehouse.read(responses.REQUEST_HEALTH_TABLE).drop("state"),
        [
            ("committee_pages", hour, 2, 0, 1, 0, 0.5),
            ("committee_pages", hour + timedelta(hours=1), 1, 1, 0, 0, 1.0),
            ("bill_batches", hour, 1, 0, 1, 0, 1.0),
        ],
    )


def test_passage_alert_is_emitted_exactly_once_per_bill(
    deliver, warehouse, crash_after
):
    def make_version(version_id, **overrides):
        return make_climate_bill(
            1,
            "AB1",
            version_id=version_id,
            seen_at=timestamp_at_day(version_id),
            **overrides,
        )

    deliver(passages.raise_alerts, bill_versions=[make_version(1, status=1)])
    assert warehouse.read(passages.ALERTS_TABLE).isEmpty()
    with crash_after("append", passages.ALERTS_TABLE):
        deliver(passages.raise_alerts, bill_versions=[make_version(5)])
    deliver(
        passages.raise_alerts,
        bill_versions=[make_version(3), make_version(5), make_version(9, status=5)],
    )
    assert_same_rows(warehouse.read(passages.ALERTS_TABLE).select("version_id"), [(5,)])
    passages_df = warehouse.read(passages.PASSAGES_TABLE).select(
        "passed_at", "still_passed", "last_seen_at"
    )
    assert_same_rows(passages_df, [(timestamp_at_day(3), False, timestamp_at_day(9))])


def test_notice_join_handles_either_arrival_order(deliver, warehouse, crash_after):
    passage = make_climate_bill(1, "AB1", version_id=1, seen_at=timestamp_at_day(0))
    early, late = (
        [
            {"sponsorship_id": n, "bill_number": "AB 1", "seen_at": timestamp_at_day(n)}
            for n in days
        ]
        for days in ((-366, -365), (30, 31))
    )
    deliver(passages.send_notices, bill_versions=[], sponsorships=early)
    with crash_after("append", passages.NOTICES_TABLE):
        deliver(passages.send_notices, bill_versions=[passage], sponsorships=early)
    deliver(passages.send_notices, bill_versions=[passage], sponsorships=late)
    assert_same_rows(
        warehouse.read(passages.NOTICES_TABLE).select("sponsorship_id"),
        [(-365,), (30,)],
    )


def test_notices_keep_no_rows_in_state_store(spark, tmp_path, warehouse):
    append_rows(tmp_path, "bill_versions", make_climate_bill(1, "AB1"))
    append_rows(
        tmp_path, "sponsorships", *({"bill_number": f"AB {n % 10}"} for n in range(200))
    )
    streams = (
        read_stream(spark, str(tmp_path), t) for t in ("bill_versions", "sponsorships")
    )
    query = passages.send_notices(*streams, warehouse)
    query.awaitTermination()
    assert warehouse.read(passages.NOTICES_TABLE).count() == 20
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0


@pytest.mark.parametrize(
    "doomed", [passages.SEEN_PASSAGES_TABLE, passages.SEEN_SIGNINGS_TABLE]
)
def test_crash_while_persisting_join_inputs_loses_no_notices(
    deliver, warehouse, crash_after, doomed
):
    def deliver_batch(*ids):
        versions = [make_climate_bill(1, "AB1", version_id=n) for n in ids]
        sponsorships = [{"sponsorship_id": n, "bill_number": "AB 1"} for n in ids]
        deliver(
            passages.send_notices, bill_versions=versions, sponsorships=sponsorships
        )

    deliver_batch(1, 1)
    with crash_after("append", doomed):
        deliver_batch(1, 2)
    deliver_batch(2, 3)
    notices = warehouse.read(passages.NOTICES_TABLE).select(
        "version_id", "sponsorship_id"
    )
    assert_same_rows(notices, list(product((1, 2, 3), repeat=2)))


def test_sponsor_counts_deduplicate_across_batches(
    spark, deliver, warehouse, crash_after
):
    versions = [make_climate_bill(1, "AB1"), make_climate_bill(2, "AB2", status=1)]
    bills = current_bills(table(spark, "bill_versions", *versions))
    start_query = partial(sponsors.keep_sponsor_counts, bills=bills)
    duplicate = row(
        "sponsorships", bill_number="AB 1", is_primary=True, seen_at=timestamp_at_day(5)
    )
    with crash_after("patch", sponsors.SPONSOR_COUNTS_TABLE):
        deliver(start_query, sponsorships=[duplicate, {"bill_number": "AB 2"}])
    deliver(
        start_query,
        sponsorships=[
            duplicate,
            {"bill_number": "AB 1", "seen_at": timestamp_at_day(-900)},
        ],
    )
    counts = warehouse.read(sponsors.SPONSOR_COUNTS_TABLE).drop("state", "session")
    assert_same_rows(counts, [(None, None, 2, 1, timestamp_at_day(5))])


def test_sponsor_counts_handle_skewed_join_key(spark, deliver, warehouse, monkeypatch):
    # A Bloom filter this small saturates and passes every row, as it would with billions of bills.
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    versions = [make_climate_bill(n, f"AB{n}", status=4 - n % 2) for n in range(400)]
    bills = current_bills(table(spark, "bill_versions", *versions))
    sponsorships = [(n % 400 if n % 3 else 0, f"name {n % 700}") for n in range(6000)]
    for batch in (sponsorships[:3000], sponsorships[3000:]):
        rows = [
            {"bill_number": f"AB {number}", "sponsor_name": name}
            for number, name in batch
        ]
        deliver(partial(sponsors.keep_sponsor_counts, bills=bills), sponsorships=rows)
    assert_same_rows(
        warehouse.read(sponsors.SPONSOR_COUNTS_TABLE).select(
            "sponsor_name", "climate_bills_passed"
        ),
        Counter(name for number, name in sponsorships if number % 2 == 0).items(),
    )


@pytest.mark.parametrize(
    "doomed", [sponsors.SIGNING_WAVES_TABLE, sponsors.SIGNING_BURSTS_TABLE]
)
def test_late_sponsorship_merges_two_session_windows(
    deliver, warehouse, crash_after, doomed
):
    def make_sponsorships(*days):
        return [
            {"bill_number": "AB 1", "seen_at": timestamp_at_day(day)} for day in days
        ]

    def read_waves():
        return warehouse.read(sponsors.SIGNING_WAVES_TABLE).select(
            "wave_start", "wave_end", "signings"
        )

    deliver(
        sponsors.keep_signing_waves,
        sponsorships=make_sponsorships(0, 0, 1, 15, 16, 17, 24.01, 25),
    )
    assert_same_rows(
        read_waves(),
        [
            (timestamp_at_day(0), timestamp_at_day(1), 3),
            (timestamp_at_day(15), timestamp_at_day(17), 3),
        ],
    )
    with crash_after("patch", doomed):
        deliver(sponsors.keep_signing_waves, sponsorships=make_sponsorships(8))
    deliver(sponsors.keep_signing_waves, sponsorships=[])
    assert_same_rows(read_waves(), [(timestamp_at_day(0), timestamp_at_day(17), 7)])

    # Day 2 falls inside the session window; day 20 merges it with one too small to be reported.
    deliver(sponsors.keep_signing_waves, sponsorships=make_sponsorships(2, 20))
    assert_same_rows(read_waves(), [(timestamp_at_day(0), timestamp_at_day(25), 11)])
