"""Schemas and readers for the input tables.

The *landed* tables hold one row per HTTP response that an external fetcher received for an open
session. The *archive* tables hold closed sessions as flat rows. Timestamps are timezone-naive UTC.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotunda.sinks.folders import Location

# Columns that identify a request within its scope, for each landed source.
REQUEST_COLUMNS = {
    "masterlist_responses": {},
    "roster_files": {},
    "committee_pages": {"chamber": "string", "page": "int"},
    "bill_batches": {"batch_id": "bigint"},
    "summary_searches": {"search_text": "string"},
}
LANDED_TABLES = tuple(REQUEST_COLUMNS)


def _build_envelope_schema(request_columns: dict[str, str]) -> str:
    request_ddl = "".join(
        f"{name} {data_type}, " for name, data_type in request_columns.items()
    )
    return (
        f"response_id bigint, state string, session string, {request_ddl}"
        "fetched_at timestamp_ntz, http_status int, body string"
    )


SCHEMAS = {
    **{
        source: _build_envelope_schema(columns)
        for source, columns in REQUEST_COLUMNS.items()
    },
    "committee_allowlist": "committee_name string, chamber string",
    "bill_versions": """
        version_id bigint, state string, session string, bill_id bigint, number string,
        title string, description string, status double, last_action string,
        last_action_date string, seen_at timestamp_ntz, loaded_at timestamp_ntz""",
    "sponsorships": """
        sponsorship_id bigint, state string, session string, bill_number string,
        ocd_bill_id string, ocd_person_id string, sponsor_name string, party string, role string,
        district string, is_primary boolean, seen_at timestamp_ntz, loaded_at timestamp_ntz""",
    "legislators": """
        roster_row_id bigint, state string, session string, ocd_person_id string, name string,
        current_party string, current_district string, current_chamber string, gender string,
        email string, birth_date string, image string, district_address string,
        district_voice string""",
    "committee_seats": """
        state string, session string, chamber string, committee_name string, member_name string""",
    "roll_calls": """
        roll_call_id bigint, state string, session string, bill_number string, chamber string,
        motion string, voted_at timestamp_ntz,
        votes array<struct<ocd_person_id: string, choice: string>>""",
    "bill_positions": """
        position_id bigint, state string, session string, bill_number string, is_climate boolean,
        stance string, entered_at timestamp_ntz""",
}

# Manually maintained tables that may be supplied as CSV, with their non-nullable columns.
SHEET_REQUIRED_COLUMNS = {
    "committee_allowlist": ("committee_name", "chamber"),
    "bill_positions": ("position_id", "state", "session"),
}


@cache
def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    A manually maintained table is read from ``<name>.csv`` instead, if that file exists.
    """
    if (
        name in SHEET_REQUIRED_COLUMNS
        and (csv_file := Location(spark, f"{data_dir}/{name}.csv")).exists()
    ):
        return read_sheet(spark, csv_file.uri, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sheet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a spreadsheet's CSV export by header name, dropping blank and duplicate rows.

    Values that fail to cast become null. A null in a required column raises an error.
    """
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    columns = {
        field.name: raw_df[field.name].try_cast(field.dataType)
        for field in schema_of(name)
    }
    for column in SHEET_REQUIRED_COLUMNS[name]:
        missing_value_error = F.raise_error(f"a row of {path} has no valid {column}")
        columns[column] = F.coalesce(columns[column], missing_value_error)
    return raw_df.select(*columns).na.drop("all").withColumns(columns).distinct()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_landed(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = (*LANDED_TABLES, "committee_allowlist"),
) -> dict[str, DataFrame]:
    """Read the refresh inputs, keyed by name: the landed tables and the committee allowlist."""
    return {name: read_table(spark, data_dir, name) for name in names}
