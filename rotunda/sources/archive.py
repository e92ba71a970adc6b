"""Deduplicate and normalize raw archive rows into bills, sponsors, votes and positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_key, is_on_topic, is_passed
from rotunda.functions.times import calendar_date
from rotunda.keys import BILL_KEY, PERSON_KEY, POSITION_ORDER, VERSION_ORDER
from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import latest_per_key
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sources.tables import read_table


def with_bill_key(df: DataFrame, number_col: str = "bill_number") -> DataFrame:
    """Add ``bill_key``, the join key for archive tables. Rows with a null bill number are dropped."""
    return df.filter(F.col(number_col).isNotNull()).withColumn(
        "bill_key", bill_key(number_col)
    )


def current_bills(
    versions: DataFrame, keywords: Sequence[str] = CLIMATE_KEYWORDS
) -> DataFrame:
    """Return each bill's latest version, with ``action_date`` and the climate and passed flags.

    Keywords are matched before the shuffle, so text columns are shuffled only by jobs that use
    them. The combined flag lets jobs on passed bills skip the keyword search on all other bills.
    """
    flags = {"is_climate": is_on_topic(keywords), "is_passed": is_passed()}
    flags["is_passed_climate"] = flags["is_passed"] & flags["is_climate"]
    bills = latest_per_key(
        with_bill_key(versions, "number").withColumns(flags), BILL_KEY, VERSION_ORDER
    )
    return bills.withColumn("action_date", calendar_date(F.col("last_action_date")))


def read_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current bills from the archive in ``data_dir``."""
    return current_bills(read_table(spark, data_dir, "bill_versions"))


def filter_climate(bills: DataFrame) -> DataFrame:
    return bills.filter("is_climate")


def filter_passed_climate(bills: DataFrame) -> DataFrame:
    return bills.filter("is_passed_climate")


def join_to_bills(df: DataFrame, bills: DataFrame, *bill_cols: str) -> DataFrame:
    """Inner join ``df`` to ``bills`` on the key derived from ``bill_number``, adding ``bill_cols``."""
    return skew_join(with_bill_key(df), bills.select(*BILL_KEY, *bill_cols), BILL_KEY)


def get_bill_sponsors(
    bills: DataFrame, sponsorships: DataFrame, *bill_cols: str
) -> DataFrame:
    """Return one row per bill and sponsor ID, with ``is_primary`` true if any source row has it."""
    sponsors = join_to_bills(
        sponsorships.filter(F.col("ocd_person_id").isNotNull()), bills, *bill_cols
    )
    is_primary = (F.count_if("is_primary") > 0).alias("is_primary")
    return sponsors.groupBy(*BILL_KEY, "ocd_person_id", *bill_cols).agg(is_primary)


def get_current_members(legislators: DataFrame) -> DataFrame:
    """Return the latest roster row per member and session, dropping rows without a person ID."""
    return latest_per_key(
        legislators.filter(F.col("ocd_person_id").isNotNull()),
        PERSON_KEY,
        ["roster_row_id"],
    )


def normalize_stance() -> Column:
    """Trim and lowercase the manually entered ``stance``."""
    return F.lower(F.trim("stance"))


def current_positions(positions: DataFrame) -> DataFrame:
    """Return the organization's latest ``judged_climate`` and normalized ``stance`` for each bill."""
    latest_positions = latest_per_key(
        with_bill_key(positions), BILL_KEY, POSITION_ORDER
    )
    judged_climate = F.col("is_climate").alias("judged_climate")
    return latest_positions.select(
        *BILL_KEY, judged_climate, normalize_stance().alias("stance")
    )


def with_ayes_and_noes(roll_calls: DataFrame) -> DataFrame:
    """Replace ``votes`` with ``ayes`` and ``noes``, arrays of distinct voter IDs.

    A voter who appears in both arrays is removed from both, and absences are ignored.
    """

    def get_voter_ids(choice: str) -> Column:
        votes = F.filter("votes", lambda vote: vote["choice"] == choice)
        return F.array_compact(votes["ocd_person_id"])

    voters_df = roll_calls.withColumns(
        {"ayes": get_voter_ids("yes"), "noes": get_voter_ids("no")}
    ).drop("votes")
    return voters_df.withColumns(
        {"ayes": F.array_except("ayes", "noes"), "noes": F.array_except("noes", "ayes")}
    )


def deduplicate_roll_calls(roll_calls: DataFrame) -> DataFrame:
    """Return one row per ``roll_call_id``, with its ``ayes`` and ``noes``."""
    return with_ayes_and_noes(roll_calls).dropDuplicates(["roll_call_id"])


def explode_votes(roll_calls: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per voter: ``ocd_person_id`` and a ``vote`` of 1 (``ayes``) or -1 (``noes``)."""
    unpivoted_votes = F.stack(F.lit(2), F.lit(1), "ayes", F.lit(-1), "noes").alias(
        "vote", "voters"
    )
    voter = F.explode("voters").alias("ocd_person_id")
    return roll_calls.select(*keep_cols, unpivoted_votes).select(
        *keep_cols, voter, "vote"
    )
