"""Parse strict JSON from a string column and serialize rows as strict JSON."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rotunda.functions.times import iso_timestamp

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    "maxStringLen": str(2**31 - 1),
}

_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def parse_once(parse_expr: Column) -> Column:
    """Wrap an expression in a single-row generator, for use at the top level of a ``select``.

    Spark then parses each value once, instead of inlining the parse into every downstream filter.
    """
    return F.explode(F.array(parse_expr))


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse text that is exactly one well-formed JSON object; return null for anything else.

    ``fields_ddl`` is DDL such as ``id: bigint, tags: array<string>``; other fields are skipped.
    ``from_json`` alone stops reading after the first value, so the text is wrapped in an array
    and followed by a sentinel element, which detects trailing garbage. The array and the sentinel
    use a random field name, so the input cannot bypass validation by injecting its own. The result
    is wrapped in ``parse_once``.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = f"struct<{_SENTINEL_FIELD}: array<struct<{fields_ddl}, {_SENTINEL_FIELD}: boolean>>, unreadable: string>"

    def extract_payload(envelope: Column) -> Column:
        items = envelope[_SENTINEL_FIELD]
        has_sentinel = (F.array_size(items) == 2) & F.get(items, 1)[_SENTINEL_FIELD]
        return F.when(
            has_sentinel & envelope["unreadable"].isNull(),
            F.get(items, 0).dropFields(_SENTINEL_FIELD),
        )

    envelopes = F.array(F.from_json(wrapped_json, schema, STRICT_JSON_OPTIONS))
    return parse_once(F.transform(envelopes, extract_payload)[0])


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values, which JSON cannot represent, with null."""
    return F.when(F.abs(number) < float("inf"), number)


def to_json_record(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Serialize each row as a JSON object with explicit nulls, finite numbers and ISO 8601 times."""
    schema = df.schema
    values = [
        _to_json_compatible(df[name], schema[name].dataType).alias(name)
        for name in columns or schema.names
    ]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def _to_json_compatible(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (FloatType, DoubleType)):
        return finite_or_null(value)
    if isinstance(data_type, TimestampNTZType):
        return iso_timestamp(value)
    if isinstance(data_type, TimestampType):
        return F.concat(iso_timestamp(value), F.date_format(value, "xxx"))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _to_json_compatible(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: _to_json_compatible(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _to_json_compatible(value[f.name], f.dataType).alias(f.name)
            for f in data_type.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
