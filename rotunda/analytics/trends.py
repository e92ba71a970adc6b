"""Climate bill counts, monthly passage trends, status transitions and stalled bills."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotunda.functions.bills import UNDECIDED_STATUSES, is_on_topic
from rotunda.history.changes import get_status_periods, filter_versions_with_status
from rotunda.keys import BILL_KEY, SCOPE_KEY, VERSION_ORDER
from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import latest_per_key
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import join_to_bills, filter_passed_climate

STALLED_AFTER_DAYS = 180


def rollup(bills: DataFrame) -> DataFrame:
    """Count bills per state and session, per state, per session and overall."""
    counts = {
        "bills": F.count("*"),
        "climate_bills": F.count_if("is_climate"),
        "passed_climate_bills": F.count_if(F.col("is_climate") & F.col("is_passed")),
    }
    scope_counts = bills.groupBy(*SCOPE_KEY).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    level = F.get(
        F.lit(["state_session", "state", "session", "all"]), F.grouping_id().cast("int")
    )
    totals = scope_counts.cube(*SCOPE_KEY).agg(
        level.alias("level"), *(F.sum(n).alias(n) for n in counts)
    )
    return totals.select(
        "level",
        *SCOPE_KEY,
        *counts,
        F.try_divide("climate_bills", "bills").alias("climate_share"),
        F.try_divide("passed_climate_bills", "climate_bills").alias(
            "climate_pass_rate"
        ),
    )


def count_monthly_passages(bills: DataFrame) -> DataFrame:
    """Count passed climate bills per state and month, with zero-filled gaps and running totals.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    dated_bills = filter_passed_climate(bills).filter(F.col("action_date").isNotNull())
    monthly_counts = dated_bills.groupBy(
        "state", F.trunc("action_date", "month").alias("month")
    ).count()
    next_active_month = F.lead("month").over(
        Window.partitionBy("state").orderBy("month")
    )
    gap_months = F.coalesce(
        F.months_between(next_active_month, "month").cast("int") - 1, F.lit(0)
    )
    counts_with_gaps = monthly_counts.withColumn("quiet_months", gap_months)
    filled_months = counts_with_gaps.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "quiet_months"))
    ).select(
        "state",
        F.add_months("month", "step").alias("month_start"),
        F.when(F.col("step") == 0, F.col("count")).otherwise(0).alias("passed_bills"),
    )
    running_window = Window.partitionBy("state").orderBy("month_start")
    return filled_months.withColumns(
        {
            "running_total": F.sum("passed_bills").over(running_window),
            "trailing_year": F.sum("passed_bills").over(
                running_window.rowsBetween(-11, 0)
            ),
        }
    )


def compute_status_transitions(
    versions: DataFrame, keywords: Sequence[str] = CLIMATE_KEYWORDS
) -> DataFrame:
    """Count bill status transitions and compute their median and maximum duration in days."""
    flagged_versions = filter_versions_with_status(versions).withColumn(
        "is_climate", is_on_topic(keywords)
    )
    bills = latest_per_key(flagged_versions, ["bill_id"], VERSION_ORDER).select(
        "bill_id", "state", "is_climate"
    )
    transitions = get_status_periods(versions).select(
        "bill_id",
        F.col("status").alias("from_status"),
        F.col("next_status").alias("to_status"),
        F.datediff("next_seen_at", "seen_at").alias("days"),
    )
    transitions = materialize(
        skew_join(
            transitions.filter(F.col("to_status").isNotNull()), bills, ["bill_id"]
        )
    )
    transition_key = ["state", "is_climate", "from_status", "to_status"]
    # The exact median buffers one counter per distinct number of days, not one entry per row.
    durations = transitions.groupBy(*transition_key).agg(
        F.median("days").alias("median_days"), F.max("days").alias("max_days")
    )
    counts = transitions.groupBy(*transition_key).agg(
        F.count("*").alias("transitions"), F.count_distinct("bill_id").alias("bills")
    )
    return counts.join(durations, transition_key)


def find_stalled_bills(
    bills: DataFrame, sponsorships: DataFrame, idle_days: int = STALLED_AFTER_DAYS
) -> DataFrame:
    """Find undecided climate bills idle for at least ``idle_days``, with their primary sponsors.

    Idle time is measured up to the latest action date in the bill's session.
    """
    is_open = F.col("is_climate") & F.col("status").isin(*UNDECIDED_STATUSES)
    open_bill = F.when(is_open, F.struct("bill_key", "title", "status")).alias(
        "open_bill"
    )
    bill_actions = materialize(bills.select(*SCOPE_KEY, open_bill, "action_date"))
    session_end_dates = bill_actions.groupBy(*SCOPE_KEY).agg(
        F.max("action_date").alias("last_date")
    )
    days_since_action = F.datediff("last_date", "action_date").alias("idle_days")
    stalled = (
        skew_join(
            bill_actions.filter(F.col("open_bill").isNotNull()),
            session_end_dates,
            SCOPE_KEY,
        )
        .select(*SCOPE_KEY, "open_bill.*", "action_date", days_since_action)
        .filter(F.col("idle_days") >= idle_days)
    )
    sponsor_names = F.sort_array(F.collect_set("sponsor_name")).alias(
        "primary_sponsors"
    )
    primary_sponsors = (
        join_to_bills(sponsorships.filter("is_primary"), stalled)
        .groupBy(*BILL_KEY)
        .agg(sponsor_names)
    )
    enriched = stalled.join(primary_sponsors, list(BILL_KEY), "left")
    return enriched.withColumn(
        "primary_sponsors", F.coalesce("primary_sponsors", F.array())
    )
