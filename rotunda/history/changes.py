"""Change history derived from the snapshots that each refresh overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.keys import FETCH_ORDER, SCOPE_KEY, VERSION_ORDER
from rotunda.operators.joins import skew_join
from rotunda.operators.screening import is_rejected
from rotunda.operators.sequences import collapse_runs, sequence_rows
from rotunda.sinks.scratch import materialize
from rotunda.sources.masterlists import explode_bills, parse_masterlists
from rotunda.sources.rosters import explode_members, screen_rosters

TRACKED_MEMBER_COLUMNS = (
    "id",
    "name",
    "current_party",
    "current_chamber",
    "current_district",
)


def masterlist_changes(responses: DataFrame) -> DataFrame:
    """Return the bills added, removed or changed between consecutive valid master lists."""
    snapshot_key = [*SCOPE_KEY, *FETCH_ORDER]
    # An empty list yields one row with a null bill, so it still counts as a snapshot.
    exploded = explode_bills(parse_masterlists(responses).filter(~is_rejected()))
    tracked_fields = F.struct(
        F.max("status").alias("status"), F.max("last_action_date").alias("date")
    )
    bills = materialize(
        exploded.groupBy(*snapshot_key, "bill_id").agg(tracked_fields.alias("standing"))
    )

    # Pair each snapshot (the new side of the diff) with the previous snapshot (the old side).
    snapshots = sequence_rows(
        bills.select(*snapshot_key).distinct(), SCOPE_KEY, FETCH_ORDER, ["response_id"]
    )
    stacked_ids = F.stack(
        F.lit(2), F.lit("old"), "previous_response_id", F.lit("new"), "response_id"
    )
    diff_sides = snapshots.filter(F.col("position") > 1).select(
        *snapshot_key, stacked_ids.alias("side", "list_id")
    )
    entries = bills.filter(F.col("bill_id").isNotNull())
    entries = entries.select(
        F.col("response_id").alias("list_id"), "bill_id", "standing"
    )
    pivoted = (
        skew_join(entries, diff_sides, ["list_id"])
        .groupBy(*snapshot_key, "bill_id")
        .pivot("side", ["old", "new"])
        .agg(F.max("standing"))
    )
    change_type = F.when(F.col("old").isNull(), "added").when(
        F.col("new").isNull(), "removed"
    )
    return pivoted.filter(~F.equal_null("old", "new")).select(
        "response_id",
        "bill_id",
        *SCOPE_KEY,
        "fetched_at",
        change_type.otherwise("changed").alias("change"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("old.date").alias("old_date"),
        F.col("new.date").alias("new_date"),
    )


def roster_history(roster_files: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per member version and run of consecutive valid rosters."""
    valid_rosters = screen_rosters(roster_files).filter(~is_rejected())
    snapshots = materialize(valid_rosters.select(*SCOPE_KEY, *FETCH_ORDER).distinct())
    snapshots = sequence_rows(
        snapshots, SCOPE_KEY, FETCH_ORDER, following=["fetched_at"]
    )
    members = explode_members(valid_rosters.dropDuplicates(["response_id"]))
    versions = (
        members.filter(F.col("id").isNotNull())
        .select("response_id", *TRACKED_MEMBER_COLUMNS)
        .distinct()
    )
    observations = skew_join(
        versions, snapshots.withColumnRenamed("position", "night"), ["response_id"]
    )

    # Gaps and islands: snapshot number minus observation number is constant within a run.
    version_key = [*SCOPE_KEY, *TRACKED_MEMBER_COLUMNS]
    numbered = sequence_rows(materialize(observations), version_key, ["night"])
    runs = numbered.groupBy(
        *version_key, (F.col("night") - F.col("position")).alias("nights_missed")
    )
    return runs.agg(
        F.min_by("response_id", "night").alias("first_response_id"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_fetched_at", "night").alias("valid_to"),
        F.count("*").alias("files"),
    ).drop("nights_missed")


def build_status_history(versions: DataFrame) -> DataFrame:
    """Build each bill's SCD Type 2 status history. Periods have no overlaps or gaps."""
    return get_status_periods(versions, SCOPE_KEY).select(
        "bill_id",
        F.col("run_number").cast("int").alias("period_number"),
        *SCOPE_KEY,
        "status",
        F.col("seen_at").alias("valid_from"),
        F.col("next_seen_at").alias("valid_to"),
        F.col("next_seen_at").isNull().alias("is_current"),
        F.col("run_rows").alias("versions"),
    )


def get_status_periods(
    versions: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first version of each status period, with ``next_status`` and ``next_seen_at``."""
    df = filter_versions_with_status(versions).select(
        "bill_id", *VERSION_ORDER, "status", *extra_cols
    )
    return collapse_runs(
        df, ["bill_id"], VERSION_ORDER, "status", ["status", "seen_at"]
    )


def filter_versions_with_status(versions: DataFrame) -> DataFrame:
    """Return the versions with a non-null ``bill_id`` and ``status``."""
    return versions.na.drop(subset=["bill_id", "status"])
