"""Run ad hoc reads of stored tables and derive new tables with SQL."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.operators.ranking import top_n_per_key
from rotunda.operators.sequences import with_row_number
from rotunda.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_LIMIT = 1000
# Limits up to this size use a single-task top-N merge; larger ones use distributed row numbering.
_MAX_MERGED_ROWS = 100_000


def read_rows(
    table: DataFrame,
    order_by: Sequence[Column | str] = (),
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a table's rows, optionally ordered and limited. A limit of 0 or None returns all rows.

    The first column, ``position``, is the 1-based row number, or null without ``order_by``. Its
    name is prefixed with an underscore if the table already has such a column. NaN is read as null.
    """
    table = nan_to_null(table)
    position_col = "position"
    while position_col in table.columns:
        position_col = f"_{position_col}"
    if not order_by:
        result_df = (table.limit(limit) if limit else table).withColumn(
            position_col, F.lit(None)
        )
    elif limit and limit <= _MAX_MERGED_ROWS:
        result_df = top_n_per_key(table, [], order_by, limit, position_col)
    else:
        result_df = with_row_number(table, [], order_by, position_col)
        result_df = (
            result_df.filter(F.col(position_col) <= limit) if limit else result_df
        )
    return result_df.select(F.col(position_col).cast("bigint"), *table.columns)


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in table.dtypes if dtype in ("float", "double")]
    return table.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query that can reference the given DataFrames by name.

    The names are bound as CTEs for this query only, so they cannot collide with the session's views.
    """
    if not tables:
        return spark.sql(statement)
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables)
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    bindings = {f"table_{name}": df for name, df in tables.items()}
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **bindings)


def replace_table_as_select(
    warehouse: Warehouse, table: str, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite a table's data and schema with a query result, and return the stored table.

    The query may read the table that it replaces. If it fails, the table is left unchanged.
    """
    stored_df = warehouse.replace(table, run_sql(warehouse.spark, statement, tables))
    log.info("%s: read back %d rows", table, stored_df.count())
    return stored_df
