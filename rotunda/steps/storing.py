"""Storage steps: write to the warehouse and read back. Each uses its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.functions.times import iso_timestamp
from rotunda.plans import adhoc, staging
from rotunda.plans.refresh import Refresh, count_table_rows
from rotunda.sinks.exports import export_json, read_json_export
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.tables import read_landed, read_table
from rotunda.steps.ingest import bill_entries
from rotunda.steps.reporting import member_profiles
from rotunda.steps.selection import passed_climate_bills

PASSED_BILL_NUMBERS_SQL = "SELECT state, session, bill_number FROM stg_passed_bills"


def stored_bill_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the passed climate bills and query their bill numbers with SQL."""
    stored_bills = Warehouse(spark).replace(
        "stg_passed_bills", passed_climate_bills(spark, data_dir)
    )
    return adhoc.run_sql(
        spark, PASSED_BILL_NUMBERS_SQL, {"stg_passed_bills": stored_bills}
    )


def bills_narrowed_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all bills, then overwrite the table's rows and schema with its passed climate bills."""
    warehouse = Warehouse(spark)
    stored_bills = warehouse.replace("bills", bill_entries(spark, data_dir))
    return warehouse.replace("bills", staging.passed_bills(stored_bills))


def exported_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the influence report, including its arrays and nulls, through a JSON export."""
    warehouse = Warehouse(spark)
    report = member_profiles(spark, data_dir)
    export_json(warehouse, "influence", report)
    return read_json_export(warehouse, "influence", report.schema)


def refreshed_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return each table's row count."""
    warehouse = Warehouse(spark)
    Refresh(read_landed(spark, data_dir), warehouse).rebuild()
    return count_table_rows(warehouse)


def statuses_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived statuses as consumers see them, with NaN converted to null."""
    versions = read_table(spark, data_dir, "bill_versions")
    return adhoc.nan_to_null(versions.select("version_id", "status"))


def times_as_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived timestamps in the ISO format used by exports."""
    timestamps = [
        iso_timestamp(F.col(name)).alias(name) for name in ("seen_at", "loaded_at")
    ]
    return read_table(spark, data_dir, "bill_versions").select(
        "version_id", *timestamps
    )
