"""Helpers for building small input tables. All test names, bills and responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rotunda.sources.tables import schema_of

BASE_TIMESTAMP = datetime(2024, 1, 1)

_id_counter = count(1000)


def timestamp_at_day(number: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(days=number)


def row(name: str, /, **values) -> dict:
    """Build an input row, defaulting to a new ID and a fixed state, session and timestamps."""
    columns = schema_of(name).names
    defaults = {"state": "XA", "session": "20232024", "http_status": 200}
    defaults |= {
        column: BASE_TIMESTAMP for column in ("fetched_at", "seen_at", "loaded_at")
    }
    if columns[0].endswith("_id"):
        defaults[columns[0]] = next(_id_counter)
    if isinstance(values.get("body"), dict):
        values["body"] = json.dumps(values["body"])
    assert set(values) <= set(columns)
    return {column: (defaults | values).get(column) for column in columns}


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), schema_of(name))


def append_rows(data_dir: Path, name: str, *rows: dict) -> None:
    """Append the rows to the table's directory as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), table_dir / f"{uuid4().hex}.parquet")


def make_masterlist_response(*bills: dict) -> dict:
    metadata = {
        "session_id": 1,
        "year_start": 2023,
        "special": 0,
        "session_name": "Sitting",
    }
    return {
        "masterlist": {
            "session": metadata,
            **{str(i): bill for i, bill in enumerate(bills)},
        }
    }


def make_climate_bill(bill_id: int, number: str | None, **fields) -> dict:
    return {
        "bill_id": bill_id,
        "number": number,
        "status": 4,
        "title": "Clean energy.",
    } | fields


def sponsor(name: str | None, party: str | None = "X", **fields) -> dict:
    role = {"title": "Member", "district": 7}
    person = {"id": f"id/{name}", "name": name, "party": party, "current_role": role}
    return {"person": person} | fields


def make_batch_response(**bills: list[dict]) -> dict:
    results = [
        {
            "id": f"bill/{number}",
            "identifier": f"{number[:2]} {number[2:]}",
            "sponsorships": sponsors,
        }
        for number, sponsors in bills.items()
    ]
    return {"results": results}


def make_committee(name: str, *members: str | None) -> dict:
    return {
        "name": name,
        "memberships": [{"person": {"name": member}} for member in members],
    }


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [row(name, **r) for r in rows], to_arrow_schema(schema_of(name))
    )
