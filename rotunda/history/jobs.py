"""Jobs that build the history tables from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.history import backfill, changes, upserts
from rotunda.keys import BILL_KEY, SCOPE_KEY
from rotunda.operators.screening import filter_accepted
from rotunda.plans.staging import passed_bills
from rotunda.sinks.scratch import materialize
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.archive import read_bills
from rotunda.sources.masterlists import source_bills
from rotunda.sources.tables import read_table


def merge_bill_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the input bill versions into the current bills table as a single batch."""
    versions = read_table(spark, data_dir, "bill_versions")
    return upserts.upsert_bills(Warehouse(spark, warehouse_dir), versions)


def merge_position_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the input position sheet into the current positions table as a single batch."""
    known_keys = upserts.get_known_bill_keys(
        read_table(spark, data_dir, "bill_versions")
    )
    entries = read_table(spark, data_dir, "bill_positions")
    return upserts.upsert_positions(
        Warehouse(spark, warehouse_dir), entries, known_keys
    )


def masterlist_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a change feed of bills added, removed or updated between successive master lists."""
    change_feed = changes.masterlist_changes(
        read_table(spark, data_dir, "masterlist_responses")
    )
    return Warehouse(spark, warehouse_dir).replace("masterlist_changes", change_feed)


def bill_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each bill's status history with validity intervals."""
    history = changes.build_status_history(read_table(spark, data_dir, "bill_versions"))
    return Warehouse(spark, warehouse_dir).replace("bill_status_history", history)


def roster_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the history of members' names, parties, chambers and districts."""
    history = changes.roster_history(read_table(spark, data_dir, "roster_files"))
    return Warehouse(spark, warehouse_dir).replace("roster_history", history)


def passed_bills_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time climate bill counts as of the start of each quarter."""
    return backfill.count_bills_as_of_quarters(
        read_table(spark, data_dir, "bill_versions")
    )


def passed_bills_all_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write passed climate bills from closed and open sessions, partitioned by state and session."""
    open_bills = filter_accepted(
        source_bills(read_table(spark, data_dir, "masterlist_responses"))
    )
    archived_bills = read_bills(spark, data_dir)
    bills = materialize(
        backfill.union_passed_bills(archived_bills, passed_bills(open_bills))
    )
    # Range partitioning keeps a small session in one file and spreads a large one across tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    warehouse = Warehouse(spark, warehouse_dir)
    table = "passed_bills_all_sessions"
    written = warehouse.write(
        table,
        bills.repartitionByRange(num_partitions, *BILL_KEY),
        partition_by=SCOPE_KEY,
    )
    return warehouse.replace(table, written)
