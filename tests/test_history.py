from datetime import date, datetime

import pytest

from rotunda.history import backfill, changes, jobs, upserts
from rotunda.sinks.scratch import materialize
from rotunda.sources.tables import read_table
from rotunda.specs import load_spec_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_climate_bill,
    timestamp_at_day,
    make_masterlist_response,
    table,
)


def test_upsert_bills_is_idempotent_and_independent_of_batching(
    spark, messy_dir, warehouse
):
    versions = read_table(spark, messy_dir, "bill_versions")
    batches = versions.randomSplit([1.0, 1.0, 1.0], seed=2)
    for batch in (*batches, batches[0]):
        stored = upserts.upsert_bills(warehouse, batch)
    assert_matches_sql(stored, messy_dir, load_spec_sql("merge_bill_load"))
    assert len(warehouse.folders(upserts.BILLS_TABLE)) == len(batches)
    assert_same_rows(
        warehouse.read("current_bills_rejects").select("version_id"),
        versions.filter("bill_id IS NULL").select("version_id").distinct(),
    )


def test_upsert_positions_skips_invalid_and_stale_rows(spark, warehouse):
    known_keys = upserts.get_known_bill_keys(
        table(spark, "bill_versions", {"number": "AB1"})
    )
    batches = [
        [
            {
                "bill_number": " AB 1",
                "stance": "SUPPORT ",
                "entered_at": timestamp_at_day(2),
            }
        ],
        [
            {"bill_number": "AB1", "stance": "tbd", "entered_at": timestamp_at_day(3)},
            {"bill_number": "AB1", "stance": "oppose", "entered_at": None},
            {"bill_number": " ", "stance": "oppose"},
            {"bill_number": "AB-1"},
        ],
    ]
    for batch in batches:
        stored = upserts.upsert_positions(
            warehouse, table(spark, "bill_positions", *batch), known_keys
        )
    assert_same_rows(
        stored.select("bill_key", "stance", "known_bill"),
        [("AB1", "support", True), ("AB-1", None, False)],
    )
    reasons = warehouse.read("current_positions_rejects").select("reject_reason")
    assert_same_rows(reasons, [("unknown_stance",), ("no_bill_number",)])


def test_upsert_positions_updates_known_bill_flag_for_late_arriving_bill(
    spark, warehouse
):
    positions = table(
        spark, "bill_positions", {"bill_number": "AB 1"}, {"bill_number": "AB 2"}
    )
    known_keys = upserts.get_known_bill_keys(
        table(spark, "bill_versions", {"number": "AB1"})
    )
    upserts.upsert_positions(warehouse, positions, known_keys.limit(0))
    for batch in (positions.limit(0), positions):
        stored = upserts.upsert_positions(warehouse, batch, known_keys)
        assert_same_rows(
            stored.select("bill_key", "known_bill"), [("AB1", True), ("AB2", False)]
        )


def test_diff_masterlists_removes_bills_on_empty_response_but_not_on_error(spark):
    bodies = [
        make_masterlist_response(make_climate_bill(1, "AB1", status=1)),
        {"status": "ERROR"},
        make_masterlist_response(
            make_climate_bill(1, "AB1", status=2), make_climate_bill(1, "AB1", status=1)
        ),
        make_masterlist_response(),
        make_masterlist_response(make_climate_bill(1, "AB1", status=None)),
    ]
    responses = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    change_feed = changes.masterlist_changes(
        table(spark, "masterlist_responses", *responses)
    )
    assert_same_rows(
        change_feed.select("response_id", "change", "old_status", "new_status"),
        [(2, "changed", 1.0, 2.0), (3, "removed", 2.0, None), (4, "added", None, None)],
    )


def test_late_arriving_row_does_not_change_earlier_quarters(spark):
    versions = table(
        spark,
        "bill_versions",
        make_climate_bill(
            1,
            "AB1",
            status=1,
            seen_at=timestamp_at_day(1),
            loaded_at=timestamp_at_day(1),
        ),
        make_climate_bill(
            1,
            "AB1",
            status=4,
            seen_at=timestamp_at_day(9),
            loaded_at=datetime(2024, 4, 1),
        ),
        make_climate_bill(
            1,
            "AB1",
            status=2,
            seen_at=timestamp_at_day(5),
            loaded_at=datetime(2024, 8, 1),
        ),
    )
    counts = backfill.count_bills_as_of_quarters(
        versions, date(2024, 1, 1), date(2024, 10, 1)
    )
    assert_same_rows(
        counts.select("as_of", "passed_climate_bills"),
        [(date(2024, 4, 1), 0), (date(2024, 7, 1), 1), (date(2024, 10, 1), 1)],
    )


@pytest.mark.parametrize("column", ["state", "session"])
def test_state_or_session_filter_prunes_partitions(spark, messy_dir, capsys, column):
    jobs.passed_bills_all_sessions(spark, messy_dir).filter(f"{column} = 'x'").explain(
        "formatted"
    )
    assert f"PartitionFilters: [isnotnull({column}" in capsys.readouterr().out


def test_upsert_positions_does_not_broadcast_known_bill_keys(
    spark, warehouse, monkeypatch, capsys
):
    versions = table(spark, "bill_versions", {"number": "AB1"})
    known_keys = materialize(upserts.get_known_bill_keys(versions))
    original_merge = upserts.merge_newest

    def explain_and_merge(warehouse, name, batch, *args):
        batch.explain()
        return original_merge(warehouse, name, batch, *args)

    monkeypatch.setattr(upserts, "merge_newest", explain_and_merge)
    positions = table(
        spark, "bill_positions", {"bill_number": "AB 1"}, {"bill_number": "AB 2"}
    )
    stored = upserts.upsert_positions(warehouse, positions, known_keys)
    assert_same_rows(
        stored.select("bill_key", "known_bill"), [("AB1", True), ("AB2", False)]
    )
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_merge_does_not_broadcast_large_table_with_small_file_size(
    spark, warehouse, capsys
):
    existing = spark.range(600_000).selectExpr(
        "id % 1000 AS a", "id DIV 1000 AS b", "1 AS turn"
    )
    for _ in range(2):
        warehouse.patch("long", existing, ["a", "b"])
    batch = existing.selectExpr(
        "a", "b", "1 + int(a + b = 0) AS turn", "string(NULL) AS reject_reason"
    )
    updates = upserts.drop_stale_rows(batch, warehouse, "long", ["a", "b"], ["turn"])
    for df in (warehouse.read("long"), updates):
        df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(updates, [(0, 0, 2, None)])
