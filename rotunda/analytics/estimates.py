"""Approximate archive-wide aggregates, using bounded-size sketches to avoid a full shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import is_passed
from rotunda.keys import SCOPE_KEY, VERSION_ORDER

# A Theta sketch retains the 2**13 smallest hashes (at most 64 KiB). It is exact up to that many
# values, with a 1.1% standard error beyond. Unlike HyperLogLog, it is independent of row order.
LOG_SKETCH_SIZE = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Frequent-item sketches are merged in this many tasks before the final merge.
SKETCH_MERGE_PARTITIONS = 256

_DISTINCT_COUNT_COLUMNS = {"sponsors": "ocd_person_id", "bills": "ocd_bill_id"}


def build_distinct_sketches(sponsorships: DataFrame) -> DataFrame:
    """Return the row count and mergeable Theta sketches of sponsors and bills for each scope."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because Theta sketches ignore empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.theta_sketch_agg(hashed, LOG_SKETCH_SIZE)

    return sponsorships.groupBy(*SCOPE_KEY).agg(
        F.count("*").alias("sponsorship_rows"),
        *(
            build_sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sponsors and bills per scope, per state and overall from the sketches."""
    level = F.when(F.grouping("state") == 1, "all").when(
        F.grouping("session") == 1, "state"
    )
    merged = sketches.rollup(*SCOPE_KEY).agg(
        level.otherwise("state_session").alias("level"),
        F.sum("sponsorship_rows").alias("sponsorship_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, LOG_SKETCH_SIZE)).alias(
                name
            )
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return merged.select(
        "level", *SCOPE_KEY, "sponsorship_rows", *_DISTINCT_COUNT_COLUMNS
    )


def estimate_days_to_passage(versions: DataFrame) -> DataFrame:
    """Estimate quantiles of days from a bill's first ``seen_at`` to passage, per state and overall."""
    days = F.datediff(F.min(F.when(is_passed(), F.col("seen_at"))), F.min("seen_at"))
    durations = (
        versions.filter(F.col("bill_id").isNotNull())
        .groupBy("bill_id")
        .agg(
            F.min_by("state", F.struct(*VERSION_ORDER)).alias("state"),
            days.alias("days"),
        )
        .filter(F.col("days").isNotNull())
    )
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    summary = durations.rollup("state").agg(
        F.when(F.grouping("state") == 1, "all").otherwise("state").alias("level"),
        F.count("*").alias("bills"),
        F.percentile_approx(
            "days", list(percentiles.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return summary.select("level", "state", "bills", *quantiles)


def find_frequent_sponsors(
    sponsorships: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Find sponsor names that account for at least ``min_share`` of rows with a non-null name.

    Count error is at most ``max_error`` as a fraction of those rows. There are no false negatives,
    but names with a share as low as ``min_share - 2 * max_error`` may also be returned.
    """
    # The sketch's error is below 3.5 / hash map size, and it tracks items up to a 0.75 load factor.
    max_items_tracked = F.lit(math.ceil(0.75 * 3.5 / max_error))
    share_threshold = min_share - max_error
    named_sponsorships = sponsorships.filter(F.col("sponsor_name").isNotNull())
    partial_sketches = named_sponsorships.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_PARTITIONS))
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("sponsor_name"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    max_candidates = F.lit(math.ceil(1 / (share_threshold - max_error)))
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_candidates)
    )
    candidates = merged.select(
        top_items.alias("sponsor_name", "estimated_rows"), "total_rows"
    )
    return candidates.filter(
        F.col("estimated_rows") >= share_threshold * F.col("total_rows")
    )
