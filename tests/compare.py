"""Order-insensitive assertions for comparing job output with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rotunda.sources.tables import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets. Floats use a relative tolerance of 1e-9."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return (
            repr([type(value) if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(mine, other) -> bool:
    if isinstance(mine, float) and isinstance(other, float):
        both_nan = math.isnan(mine) and math.isnan(other)
        return both_nan or math.isclose(mine, other, rel_tol=1e-9, abs_tol=1e-12)
    return mine == other
