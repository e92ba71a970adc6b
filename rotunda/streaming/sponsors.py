"""Streaming jobs over sponsorships: leaderboard counts and sessionized signing waves."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotunda.keys import BILL_KEY
from rotunda.operators.joins import skew_join, bloom_prefilter
from rotunda.plans.reports import SPONSOR_KEY
from rotunda.sinks.scratch import materialize
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.archive import filter_passed_climate, with_bill_key
from rotunda.streaming.runner import deduplicate_stream, start

SPONSOR_COUNTS_TABLE = "live_sponsor_counts"
SIGNING_BURSTS_TABLE = "signing_bursts"
SIGNING_WAVES_TABLE = "signing_waves"

WAVE_GAP = timedelta(days=7)
MIN_WAVE_SIGNINGS = 3


def keep_sponsor_counts(
    sponsorships: DataFrame,
    bills: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each sponsor's count of passed climate bills, using a snapshot of ``bills``.

    A streaming query cannot split a skewed key, so it only prefilters and deduplicates rows. Each
    micro-batch is then aggregated, joined to just the bills it references, and added to the table.
    """
    passed_bills = materialize(filter_passed_climate(bills).select(*BILL_KEY))
    aggregations = [
        F.sum(name).alias(name)
        for name in ("climate_bills_passed", "primary_sponsorships")
    ]
    aggregations.append(F.max("last_seen_at").alias("last_seen_at"))

    def update_counts(batch: DataFrame, batch_label: str) -> None:
        bill_counts = batch.groupBy(*SPONSOR_KEY, "bill_key").agg(
            F.count("*").alias("climate_bills_passed"),
            F.count_if("is_primary").alias("primary_sponsorships"),
            F.max("seen_at").alias("last_seen_at"),
        )
        # Reload the counts in the warehouse's SparkSession to enable adaptive query execution.
        scratch = Warehouse(warehouse.spark)
        bill_counts = scratch.load(scratch.write("tallies", bill_counts))
        matched = skew_join(
            bill_counts,
            bloom_prefilter(passed_bills, bill_counts, BILL_KEY),
            BILL_KEY,
            "left_semi",
        )
        counts = matched.drop("bill_key")
        if warehouse.exists(SPONSOR_COUNTS_TABLE):
            existing_counts = bloom_prefilter(
                warehouse.read(SPONSOR_COUNTS_TABLE), bill_counts, SPONSOR_KEY
            )
            counts = counts.union(existing_counts)
        warehouse.patch(
            SPONSOR_COUNTS_TABLE,
            counts.groupBy(*SPONSOR_KEY).agg(*aggregations),
            SPONSOR_KEY,
            batch_label,
        )

    candidates = bloom_prefilter(with_bill_key(sponsorships), passed_bills, BILL_KEY)
    signings = candidates.select(
        "sponsorship_id", *SPONSOR_KEY, "bill_key", "is_primary", "seen_at"
    )
    deduplicated = deduplicate_stream(signings, "sponsorship_id")
    return start(deduplicated, warehouse, SPONSOR_COUNTS_TABLE, update_counts, every)


def keep_signing_waves(
    sponsorships: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each bill's sponsorships into waves. A late row may extend a wave or merge two.

    Each micro-batch is merged into the stored bursts (session windows) of the affected bills. A
    burst becomes a wave once it has at least ``MIN_WAVE_SIGNINGS`` signings.
    """

    def update_bursts(batch: DataFrame, batch_label: str) -> None:
        # Pre-aggregating by day is safe because no gap within a day is long enough to end a burst.
        daily_spans = batch.groupBy(*BILL_KEY, F.to_date("seen_at").alias("day")).agg(
            F.min("seen_at").alias("wave_start"),
            F.max("seen_at").alias("wave_end"),
            F.count("*").alias("signings"),
            F.count_if("is_primary").alias("primary_signings"),
        )
        spans = materialize(daily_spans.drop("day"))
        if warehouse.exists(SIGNING_BURSTS_TABLE):
            spans = spans.union(
                skew_join(
                    warehouse.read(SIGNING_BURSTS_TABLE), spans, BILL_KEY, "left_semi"
                )
            )
        burst_files = warehouse.write(SIGNING_BURSTS_TABLE, merge_spans(spans))
        waves = warehouse.load(burst_files).filter(
            F.col("signings") >= MIN_WAVE_SIGNINGS
        )
        # Commit the waves first: until the bursts are updated, a replay computes the same waves.
        warehouse.patch(
            SIGNING_WAVES_TABLE, waves, BILL_KEY, batch_label, covering=burst_files
        )
        warehouse.patch(SIGNING_BURSTS_TABLE, burst_files, BILL_KEY, batch_label)

    signings = with_bill_key(sponsorships).select(
        "sponsorship_id", *BILL_KEY, "is_primary", "seen_at"
    )
    deduplicated = deduplicate_stream(signings, "sponsorship_id")
    return start(deduplicated, warehouse, SIGNING_WAVES_TABLE, update_bursts, every)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each bill's signing intervals that overlap or are at most ``WAVE_GAP`` apart.

    The inputs are daily aggregates and existing bursts, so the size of each window partition is
    bounded by the number of days it covers.
    """
    bill_window = Window.partitionBy(*BILL_KEY).orderBy("wave_start")
    previous_end = F.max("wave_end").over(
        bill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "after_gap", F.col("wave_start") - previous_end > WAVE_GAP
    )
    return (
        flagged_spans.withColumn("burst", F.count_if("after_gap").over(bill_window))
        .groupBy(*BILL_KEY, "burst")
        .agg(
            F.min("wave_start").alias("wave_start"),
            F.max("wave_end").alias("wave_end"),
            F.sum("signings").alias("signings"),
            F.sum("primary_signings").alias("primary_signings"),
        )
        .drop("burst")
    )
