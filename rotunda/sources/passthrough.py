"""Expand the source tables' pass-through fields into columns with inferred types.

A field is ``boolean``, ``bigint`` or ``double`` if all its values parse as that type in JSON, and
``string`` otherwise. Field names are arbitrary and case-sensitive, whereas column names must be
sanitized and unique ignoring case, so each column stores the original field name in its metadata.
"""

import re
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.screening import filter_accepted, is_rejected
from rotunda.sinks.scratch import materialize
from rotunda.sources.masterlists import (
    bill_columns,
    explode_entries,
    get_current_lists,
    parse_masterlists,
)
from rotunda.sources.rosters import source_legislators

FIELD_NAME = "field_name"
# Exceeding this limit indicates that a source uses data as field names, and raises an error.
MAX_FIELDS = 5_000

_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d++)?(?:[eE][-+]?\d++)?"
# In well-formed JSON, captures the text before the next unquoted number or boolean, then the literal.
_NEXT_LITERAL_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"\dtf]++)*+)(true|false|{_NUMBER_PATTERN})'
)
# Prefix for values that were unquoted in the source. Random, to avoid collisions with real data.
_UNQUOTED_MARKER = uuid4().hex[:16]


def parse_typed_bills(responses: DataFrame) -> DataFrame:
    """Return typed source bills. Quoted values stay strings, and literals keep their original text.

    Spark's JSON parser loses both quoting and formatting when it returns a value as a string, so
    numbers and booleans are rewritten as marker-prefixed strings before parsing.
    """
    masterlists = get_current_lists(responses, "body").filter(~is_rejected())
    marked = F.regexp_replace(
        "body", _NEXT_LITERAL_PATTERN, f'$1"{_UNQUOTED_MARKER}$2"'
    )
    parsed = parse_masterlists(
        masterlists.withColumns({"body": marked, "http_status": F.lit(200)})
    )
    bills = explode_entries(parsed).select(
        *SCOPE_KEY, *bill_columns(F.col("fields"), _spelling)
    )
    return _expand_fields_to_columns(
        bills.filter(F.col("bill_id").isNotNull()), "other_fields"
    )


def parse_typed_legislators(roster_files: DataFrame) -> DataFrame:
    """Return typed source legislators, inferring numbers and booleans by JSON literal syntax."""
    marked_cells = F.transform_values(
        "other_columns", lambda _, cell: F.concat(F.lit(_UNQUOTED_MARKER), cell)
    )
    members = filter_accepted(source_legislators(roster_files)).withColumn(
        "other_columns", marked_cells
    )
    return _expand_fields_to_columns(members, "other_columns")


def profile_fields(typed_df: DataFrame) -> DataFrame:
    """Return the type, non-null count, distinct count and total per scope and pass-through field.

    In the total, true counts as 1 and a string counts as its length.
    """
    field_structs = [F.expr("(string(NULL), string(NULL), string(NULL), double(NULL))")]
    for field in (field for field in typed_df.schema if FIELD_NAME in field.metadata):
        dtype = field.dataType.simpleString()
        value = F.col(field.name)
        # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
        text = (value + 0.0 if dtype == "double" else value).cast("string")
        amount = (F.length(value) if dtype == "string" else value).cast("double")
        field_structs.append(
            F.struct(F.lit(field.metadata[FIELD_NAME]), F.lit(dtype), text, amount)
        )
    schema = f"struct<{FIELD_NAME}: string, stored_type: string, value: string, amount: double>"
    unpivoted_df = typed_df.select(
        *SCOPE_KEY,
        F.inline(F.array(*(struct.cast(schema) for struct in field_structs))),
    )
    return (
        unpivoted_df.filter(F.col("value").isNotNull())
        .groupBy(*SCOPE_KEY, FIELD_NAME, "stored_type")
        .agg(
            F.count("*").alias("filled_rows"),
            F.count_distinct("value").alias("distinct_values"),
            F.sum("amount").alias("total"),
        )
    )


def _spelling(marked: Column) -> Column:
    """Strip markers to restore a value's original text, including in nested objects and arrays."""
    unmarked_nested = F.regexp_replace(marked, f'"{_UNQUOTED_MARKER}([^"]*)"', "$1")
    unmarked_scalar = F.substr(marked, F.lit(len(_UNQUOTED_MARKER) + 1))
    return F.when(marked.startswith(_UNQUOTED_MARKER), unmarked_scalar).otherwise(
        unmarked_nested
    )


def _expand_fields_to_columns(df: DataFrame, map_col: str) -> DataFrame:
    df = materialize(df.drop(*FETCH_ORDER))
    columns = {name: F.col(name) for name in df.columns if name != map_col}
    for name, dtype in _infer_field_types(df, map_col):
        sanitized_name = re.sub(r"\W", "_", name, flags=re.ASCII) or "field"
        candidates = chain(
            [sanitized_name], (f"{sanitized_name}_{suffix}" for suffix in count(2))
        )
        col_name = next(
            candidate for candidate in candidates if candidate.lower() not in columns
        )
        value = _spelling(F.col(map_col)[name]).cast(dtype)
        columns[col_name.lower()] = value.alias(col_name, metadata={FIELD_NAME: name})
    return df.select(*columns.values())


def _infer_field_types(df: DataFrame, map_col: str) -> list[tuple[str, str]]:
    value = F.col("value")

    def matches_literal(pattern: str) -> Column:
        return value.rlike(rf"\A{_UNQUOTED_MARKER}(?:{pattern})\z")

    is_in_range = _spelling(value).try_cast("bigint").isNotNull()
    is_bigint = F.when(
        value.isNotNull(), matches_literal(_INTEGER_PATTERN) & is_in_range
    )
    inferred_type = (
        F.when(F.bool_and(matches_literal("true|false")), "boolean")
        .when(F.bool_and(is_bigint), "bigint")
        .when(F.bool_and(matches_literal(_NUMBER_PATTERN)), "double")
        .otherwise("string")
    )
    field_types = (
        df.select(F.explode(map_col))
        .groupBy("key")
        .agg(inferred_type)
        .limit(MAX_FIELDS + 1)
        .collect()
    )
    if len(field_types) > MAX_FIELDS:
        raise ValueError(
            f"there are more than {MAX_FIELDS} different pass-through fields"
        )
    return sorted(map(tuple, field_types))
