"""File exports for consumers outside Spark. Each export fully overwrites the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rotunda.functions.json_text import STRICT_JSON_OPTIONS, to_json_record
from rotunda.sinks.warehouse import Warehouse

# Spreadsheet-compatible CSV: quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_lines(
    warehouse: Warehouse,
    name: str,
    lines_df: DataFrame,
    partition_by: Sequence[str] = (),
) -> str:
    """Export a text column as lines, partitioned by ``partition_by``, and return the output path."""
    warehouse.replace(
        name, warehouse.write(name, lines_df, format="text", partition_by=partition_by)
    )
    return warehouse.folders(name)[0]


def export_json(warehouse: Warehouse, name: str, df: DataFrame) -> str:
    """Export a DataFrame as strictly valid JSON Lines and return the output path."""
    return export_lines(warehouse, name, df.select(to_json_record(df).alias("record")))


def export_csv(warehouse: Warehouse, name: str, df: DataFrame) -> str:
    """Export a DataFrame as CSV files with a header and return the output path."""
    warehouse.replace(
        name, warehouse.write(name, df, format="csv", options=_CSV_OPTIONS)
    )
    return warehouse.folders(name)[0]


def read_json_export(warehouse: Warehouse, name: str, schema: StructType) -> DataFrame:
    """Read a JSON export of ``schema`` as a consumer would: strictly, with timestamps as strings."""
    timestamp_types = (TimestampType, TimestampNTZType)
    fields = [
        StructField(
            f.name,
            StringType() if isinstance(f.dataType, timestamp_types) else f.dataType,
        )
        for f in schema
    ]
    reader = warehouse.spark.read.schema(StructType(fields)).options(
        **STRICT_JSON_OPTIONS
    )
    return reader.json(warehouse.folders(name), mode="FAILFAST")
