"""Historical views of passed climate bills: point-in-time counts and a union of all sessions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_key, is_on_topic, is_passed
from rotunda.functions.times import calendar_date
from rotunda.keys import BILL_KEY, VERSION_ORDER
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sources.archive import filter_passed_climate

# Start dates of the first and last quarters in the backfill range.
FIRST_QUARTER = date(2017, 4, 1)
LAST_QUARTER = date(2025, 1, 1)


def count_bills_as_of_quarters(
    versions: DataFrame,
    first_quarter: date = FIRST_QUARTER,
    last_quarter: date = LAST_QUARTER,
    keywords: Sequence[str] = CLIMATE_KEYWORDS,
) -> DataFrame:
    """Count bills per state as of the start of each quarter, using only rows loaded by then.

    Each bill is reduced to one row per quarter in which a version was loaded. Those rows become
    validity intervals, which are aggregated before being exploded into quarters.
    """
    valid_from = F.greatest(
        F.add_months(F.trunc("loaded_at", "quarter"), 3), F.lit(first_quarter)
    )
    flags = is_on_topic(keywords).alias("is_climate"), is_passed().alias("is_passed")
    quarterly_versions = (
        versions.filter(F.col("bill_id").isNotNull() & (valid_from <= last_quarter))
        .groupBy("bill_id", valid_from.alias("since"))
        .agg(F.max(F.struct(*VERSION_ORDER, "state", *flags)).alias("version"))
    )
    bill_window = Window.partitionBy("bill_id").orderBy("since")
    valid_to = F.coalesce(
        F.add_months(F.lead("since").over(bill_window), -3), F.lit(last_quarter)
    )
    interval_counts = (
        quarterly_versions.withColumns(
            {"until": valid_to, "bill": F.max("version").over(bill_window)}
        )
        .groupBy("since", "until", "bill.state")
        .agg(
            F.count("*").alias("known_bills"),
            F.count_if("bill.is_climate").alias("climate_bills"),
            F.count_if(F.col("bill.is_climate") & F.col("bill.is_passed")).alias(
                "passed_climate_bills"
            ),
        )
    )
    quarters = F.explode(
        F.sequence("since", "until", F.make_ym_interval(months=F.lit(3)))
    )
    count_cols = ("known_bills", "climate_bills", "passed_climate_bills")
    exploded = interval_counts.withColumn("as_of", quarters)
    return exploded.groupBy("as_of", "state").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def union_passed_bills(archived: DataFrame, staged: DataFrame) -> DataFrame:
    """Union archived passed climate bills with those staged by the refresh, tagged by ``origin``."""
    columns = [*BILL_KEY, "title", "last_action", "last_action_date"]
    archived_passed = filter_passed_climate(archived).select(
        F.lit("archive").alias("origin"), *columns
    )
    staged_with_key = staged.withColumn("bill_key", bill_key("bill_number"))
    combined = archived_passed.unionByName(
        staged_with_key.select(F.lit("landed").alias("origin"), *columns)
    )
    return combined.withColumn("action_date", calendar_date(F.col("last_action_date")))
