"""Tests for archive analytics using cases with hand-computed expected results."""

from pyspark.sql import functions as F

from rotunda.analytics import leaderboards, parties, votes
from rotunda.history import changes
from rotunda.plans.provenance import build_champion_lineage
from rotunda.sources.archive import current_bills
from tests.compare import assert_same_rows
from tests.rows import (
    make_batch_response,
    make_climate_bill,
    timestamp_at_day,
    make_masterlist_response,
    row,
    sponsor,
    table,
)


def make_roll_call(
    bill_number: str, yes_voters: str, no_voters: str, **overrides
) -> dict:
    """Build a roll call row. Each character of ``yes_voters`` and ``no_voters`` is a voter ID."""
    vote_records = [(voter_id, "yes") for voter_id in yes_voters] + [
        (voter_id, "no") for voter_id in no_voters
    ]
    defaults = {
        "bill_number": bill_number,
        "chamber": "lower",
        "motion": "passage",
        "voted_at": timestamp_at_day(1),
    }
    return row("roll_calls", **defaults | {"votes": vote_records} | overrides)


def create_current_bills_df(spark, *bill_versions):
    return current_bills(table(spark, "bill_versions", *bill_versions))


def make_sponsorships(bill_number: str, person_ids: str, **overrides) -> list[dict]:
    return [
        {"bill_number": bill_number, "ocd_person_id": person_id} | overrides
        for person_id in person_ids
    ]


def create_bill_positions_df(spark, **stance_by_bill):
    position_rows = (
        {"bill_number": bill_number, "stance": stance}
        for bill_number, stance in stance_by_bill.items()
    )
    return table(spark, "bill_positions", *position_rows)


def test_scorecard_counts_only_latest_passage_vote_on_supported_or_opposed_bills(spark):
    latest_roll_call = make_roll_call("AB 1", "abd", "cd", voted_at=timestamp_at_day(2))
    ignored_roll_calls = [
        make_roll_call("AB1", "c", "ab"),
        make_roll_call("AB3", "c", "ab"),
    ]
    ignored_roll_calls.append(
        make_roll_call(
            "AB2", "abc", "", motion="amendment", voted_at=timestamp_at_day(9)
        )
    )
    roll_calls_df = table(
        spark,
        "roll_calls",
        latest_roll_call,
        latest_roll_call,
        make_roll_call("AB2", "b", "ac"),
        *ignored_roll_calls,
    )
    scorecard_df = votes.build_scorecard(
        roll_calls_df,
        create_bill_positions_df(spark, AB1="Support ", AB2="oppose", AB3="neutral"),
    )
    expected = [("a", 2, 2, 1.0, 1), ("b", 2, 1, 0.5, 2), ("c", 2, 1, 0.5, 2)]
    assert_same_rows(scorecard_df.drop("state", "session"), expected)


def test_defection_rates_exclude_tied_party_votes(spark):
    roll_calls = [
        make_roll_call("AB1", "abx", "c"),
        make_roll_call("AB1", "a", "bx"),
        make_roll_call("AB2", "a", "bc"),
    ]
    bills_df = create_current_bills_df(
        spark, make_climate_bill(1, "AB1"), make_climate_bill(2, "AB2", title="Taxes.")
    )
    legislators = [
        {"ocd_person_id": person_id, "current_party": "X"} for person_id in "abc"
    ]
    legislators_df = table(spark, "legislators", *legislators)
    result_df = votes.compute_defection_rates(
        table(spark, "roll_calls", *roll_calls), bills_df, legislators_df
    )
    expected = [("a", "X", 1, 0, 0.0), ("b", "X", 1, 0, 0.0), ("c", "X", 1, 1, 1.0)]
    assert_same_rows(result_df.drop("state", "session"), expected)


def test_rank_changes_include_gains_losses_and_new_and_dropped_sponsors(spark):
    sessions = "2019", "2021"
    bill_versions = [
        make_climate_bill(n, f"AB{n}", session=session)
        for session in sessions
        for n in (1, 2)
    ]
    sponsorships = make_sponsorships("AB1", "abc", session="2019") + make_sponsorships(
        "AB2", "a", session="2019"
    )
    sponsorships += make_sponsorships("AB1", "abd", session="2021") + make_sponsorships(
        "AB2", "bb", session="2021"
    )
    bills_df = create_current_bills_df(spark, *bill_versions)
    result_df = leaderboards.compute_rank_changes(
        bills_df, table(spark, "sponsorships", *sponsorships), bills_df
    )
    assert_same_rows(
        result_df.filter("session = '2021' AND previous_session = '2019'").select(
            "ocd_person_id",
            "passed_bills",
            "sponsor_rank",
            "previous_rank",
            "rank_gain",
        ),
        [
            ("a", 1, 2, 1, -1),
            ("b", 2, 1, 2, 1),
            ("c", 0, None, 2, None),
            ("d", 1, 2, None, None),
        ],
    )
    assert result_df.count() == 4


def test_party_composition_uses_latest_non_null_party_per_sponsor(spark):
    sponsorships = make_sponsorships("AB1", "abc", party="Y") + make_sponsorships(
        "AB1", "ad", party="X", seen_at=timestamp_at_day(1)
    )
    sponsorships += make_sponsorships("AB1", "ae", seen_at=timestamp_at_day(2))
    bills_df = create_current_bills_df(
        spark, make_climate_bill(1, "AB1"), make_climate_bill(2, "AB2", status=None)
    )
    assert_same_rows(
        parties.compute_party_composition(
            bills_df, table(spark, "sponsorships", *sponsorships)
        ).drop("state", "session"),
        [("AB1", 5, 2, "X", 0.5, True, True), ("AB2", 0, 0, None, None, False, False)],
    )


def test_roster_history_starts_new_validity_period_when_value_reverts(spark):
    daily_responses = [(200, "X"), (500, "Y"), (200, "X"), (200, "N/A"), (200, "X")]
    csv_prefix = "id,name,current_party\np,Ash,"
    roster_files = [
        {
            "fetched_at": timestamp_at_day(day),
            "http_status": status,
            "body": csv_prefix + party,
        }
        for day, (status, party) in enumerate(daily_responses)
    ]
    history_df = changes.roster_history(table(spark, "roster_files", *roster_files))
    assert_same_rows(
        history_df.select("current_party", "valid_from", "valid_to", "files"),
        [
            ("X", timestamp_at_day(0), timestamp_at_day(3), 2),
            (None, timestamp_at_day(3), timestamp_at_day(4), 1),
            ("X", timestamp_at_day(4), None, 1),
        ],
    )


def test_sponsor_rank_by_stance_can_differ_from_rank_by_bill_count(spark):
    passed_bills = [make_climate_bill(n, f"AB{n}") for n in (1, 2, 3)]
    bills_df = create_current_bills_df(
        spark, *passed_bills, make_climate_bill(4, "AB4", status=1)
    )
    sponsorships = (
        make_sponsorships("AB 1", "abb")
        + make_sponsorships("AB2", "a")
        + make_sponsorships("AB3", "ac")
        + make_sponsorships("AB4", "d")
    )
    positions_df = create_bill_positions_df(
        spark, AB1="support", AB2="oppose", AB4="support"
    )
    result_df = leaderboards.rank_sponsors_by_stance(
        bills_df, table(spark, "sponsorships", *sponsorships), positions_df
    )
    expected = [
        ("a", 3, 1, 1, 1, 0, 1, 2),
        ("b", 1, 1, 0, 0, 1, 2, 1),
        ("c", 1, 0, 0, 1, 0, 2, 2),
    ]
    assert_same_rows(result_df.drop("state", "session"), expected)


def test_session_influence_deduplicates_committees_for_skewed_member(spark):
    memberships_df = spark.range(90_000).selectExpr(
        "'XA' AS state",
        "'20232024' AS session",
        "'lower' AS chamber",
        "if(id = 0, 'Water', 'Air') AS committee_name",
        "if(id % 3 = 0, 'Ash', string(id)) AS member_name",
    )
    allowlist_df = memberships_df.select("committee_name", "chamber").distinct()
    result_df = leaderboards.rank_session_influence(
        memberships_df, allowlist_df, table(spark, "legislators")
    )
    hot_key_df = result_df.filter(F.col("member_name") == "Ash").select(
        result_df.columns[3:6]
    )
    assert_same_rows(hot_key_df, [(30_000, ["Air", "Water"], [29_999, 1])])


def test_champion_lineage_traces_counts_to_latest_successful_responses(spark):
    masterlist_body = make_masterlist_response(
        make_climate_bill(7, "AB1"),
        make_climate_bill(5, "AB 1", title="zero-emission"),
        make_climate_bill(9, "AB1", status=1),
    )
    masterlist_responses = [
        {"response_id": 1, "body": masterlist_body},
        {"response_id": 2, "http_status": 500},
    ]
    batches = [(3, 0, ["Cy"]), (4, 0, ["Ash", "Ash", "Bo"]), (5, 1, ["Ash"])]
    batches = [
        {
            "response_id": response_id,
            "batch_id": batch_id,
            "body": make_batch_response(AB1=list(map(sponsor, sponsor_names))),
        }
        for response_id, batch_id, sponsor_names in batches
    ]
    lineage_df = build_champion_lineage(
        table(spark, "masterlist_responses", *masterlist_responses),
        table(spark, "bill_batches", *batches),
        table(spark, "roster_files", {"response_id": 6, "body": "name\nAsh\nAsh"}),
    )
    expected_bill_lineage = [5, 7], ["emission", "energy", "zero-emission"], 1
    assert_same_rows(
        lineage_df.drop("state", "session", "party", "bill_key"),
        [
            ("Ash", 3, *expected_bill_lineage, [4, 5], 6),
            ("Bo", 1, *expected_bill_lineage, [4], None),
        ],
    )
