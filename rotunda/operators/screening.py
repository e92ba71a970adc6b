"""Helpers for validated rows, which carry a ``reject_reason`` that is null for accepted rows.

Keeping accepted and rejected rows in one DataFrame lets a single pass over the input populate both
a table and its quarantine table, and prevents bad input from failing a run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotunda.operators.ranking import latest_per_key

REJECT_REASON = "reject_reason"


def is_rejected() -> Column:
    return F.col(REJECT_REASON).isNotNull()


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(is_rejected())


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected while loading ``table``."""
    return f"{table}_rejects"


def get_latest_and_rejected(
    validated_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest accepted row per key, plus all rejected rows, deduplicated.

    The last column in ``order`` must be the row ID.
    """
    keyed_df = validated_df.withColumn(
        "_reject_id", F.when(is_rejected(), F.col(order[-1]))
    )
    return latest_per_key(keyed_df, [*key, "_reject_id"], order).drop("_reject_id")


def has_prior_reject(key: Sequence[str], order: Sequence[str]) -> Column:
    """Return whether an earlier row with the same key is rejected.

    Each key is processed in one task, so it must have inherently few rows, like the items of a
    single response.
    """
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.count(REJECT_REASON).over(preceding_window) > 0


def take_through_first_reject(
    validated_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each key's rows up to and including the first rejected one."""
    flagged_df = validated_df.withColumn("_is_cut_off", has_prior_reject(key, order))
    return flagged_df.filter(~F.col("_is_cut_off")).drop("_is_cut_off")
