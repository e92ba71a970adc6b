"""Idempotent upserts in which late-arriving or duplicate rows never overwrite newer ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_key
from rotunda.functions.text import empty_to_null
from rotunda.keys import BILL_KEY, POSITION_ORDER, SCOPE_KEY, VERSION_ORDER
from rotunda.operators.joins import skew_join
from rotunda.operators.screening import (
    REJECT_REASON,
    is_rejected,
    get_latest_and_rejected,
    quarantine_table_name,
)
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.archive import normalize_stance, with_bill_key

BILLS_TABLE = "current_bills"
POSITIONS_TABLE = "current_positions"
STANCES = ("support", "oppose", "neutral")


def upsert_bills(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """Upsert a batch of bill versions into the current bills table and return the table."""
    batch = versions.select(
        "bill_id",
        "version_id",
        *SCOPE_KEY,
        "number",
        "title",
        "description",
        F.nanvl("status", F.lit(None)).alias("status"),
        "last_action",
        "last_action_date",
        "seen_at",
        F.when(F.col("bill_id").isNull(), "no_bill_id").alias(REJECT_REASON),
    )
    return merge_newest(warehouse, BILLS_TABLE, batch, ["bill_id"], VERSION_ORDER)


def upsert_positions(
    warehouse: Warehouse, entries: DataFrame, known_keys: DataFrame
) -> DataFrame:
    """Upsert a batch of position sheet entries into the positions table and return the table.

    An entry whose bill is not in ``known_keys`` is kept with ``known_bill`` set to false until a
    later upsert finds the bill.
    """
    # Force a sort-merge join. The key set grows with the archive, but its files are small enough
    # that Spark would broadcast it for every join.
    known_keys = known_keys.hint("merge")
    reject_reason = F.when(empty_to_null("bill_key").isNull(), "no_bill_number").when(
        ~F.col("stance").isin(*STANCES), "unknown_stance"
    )
    normalized = entries.withColumns(
        {"bill_key": bill_key("bill_number"), "stance": normalize_stance()}
    )
    batch = skew_join(
        normalized, known_keys.withColumn("known_bill", F.lit(True)), BILL_KEY, "left"
    ).select(
        *BILL_KEY,
        "position_id",
        "is_climate",
        "stance",
        "entered_at",
        F.col("known_bill").isNotNull().alias("known_bill"),
        reject_reason.alias(REJECT_REASON),
    )
    merged = merge_newest(warehouse, POSITIONS_TABLE, batch, BILL_KEY, POSITION_ORDER)
    newly_matched = merged.filter(~F.col("known_bill")).join(
        known_keys, list(BILL_KEY), "left_semi"
    )
    warehouse.patch(
        POSITIONS_TABLE, newly_matched.withColumn("known_bill", F.lit(True)), BILL_KEY
    )
    return warehouse.read(POSITIONS_TABLE)


def get_known_bill_keys(versions: DataFrame) -> DataFrame:
    return with_bill_key(versions, "number").select(*BILL_KEY).distinct()


def merge_newest(
    warehouse: Warehouse,
    table: str,
    load: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert a validated batch, replacing an existing row only with one that is newer by ``order``.

    Only inserts and updates are written to the table; rejected rows are quarantined. The upsert is
    idempotent, and the result does not depend on how rows are batched or on the order of batches.
    """
    changes = drop_stale_rows(
        get_latest_and_rejected(load, key, order), warehouse, table, key, order
    )
    accepted, rejected = warehouse.write_screened(table, changes)
    warehouse.patch(quarantine_table_name(table), rejected, order[-1:])
    warehouse.patch(table, accepted, key)
    return warehouse.read(table)


def drop_stale_rows(
    validated: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Drop accepted rows that are not newer than the table's existing row for the same key."""
    if not warehouse.exists(table):
        return validated
    existing = warehouse.read(table).select(*key, F.struct(*order).alias("_stored"))
    is_newer = F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))
    return (
        skew_join(validated, existing, key, "left")
        .filter(is_newer | is_rejected())
        .drop("_stored")
    )
