"""Tests for reading manually maintained tables from spreadsheet CSV exports (synthetic data)."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from rotunda.sources.tables import read_table, schema_of
from tests.compare import assert_same_rows


def test_csv_columns_are_mapped_by_header(spark, tmp_path):
    lines = [
        "state,session,note,position_id,bill_number,stance,is_climate,entered_at",
        'XA,2023,"Ask ""Bo"",\nsoon",1, AB 1 ,Support,TRUE,2024-03-10 02:30:00',
        ",,,,,,,",
        *["XA,2023,,2,AB2,,maybe,last week"] * 2,
    ]
    (tmp_path / "bill_positions.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    positions = read_table(spark, str(tmp_path), "bill_positions")
    assert positions.schema.toNullable() == schema_of("bill_positions")
    expected = [
        (1, "XA", "2023", " AB 1 ", True, "Support", datetime(2024, 3, 10, 2, 30)),
        (2, "XA", "2023", "AB2", None, None, None),
    ]
    assert_same_rows(positions, expected)


def test_missing_required_value_raises_with_column_name(spark, tmp_path):
    (tmp_path / "committee_allowlist.csv").write_text("chamber,committee_name\n,Air\n")
    with pytest.raises(PySparkException, match="no valid chamber"):
        read_table(spark, str(tmp_path), "committee_allowlist").collect()
