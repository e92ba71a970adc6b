"""Streaming jobs that emit alerts and sponsor notices when a climate bill is seen as passed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotunda.functions.bills import is_on_topic, is_passed
from rotunda.keys import BILL_KEY, SCOPE_KEY, VERSION_ORDER
from rotunda.operators.joins import bloom_prefilter, salted_join
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sinks.scratch import materialize
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.archive import with_bill_key
from rotunda.streaming.runner import write_unseen_rows, start

PASSAGES_TABLE = "passages"
ALERTS_TABLE = "passage_alerts"
NOTICES_TABLE = "passage_notices"
SEEN_PASSAGES_TABLE = "seen_passages"
SEEN_SIGNINGS_TABLE = "seen_signings"

# A sponsor is notified if their sponsorship was seen within this time window around the passage.
SIGNING_LOOKBACK = timedelta(days=365)
SIGNING_LOOKAHEAD = timedelta(days=30)

_SPONSOR_COLUMNS = ("ocd_person_id", "sponsor_name")


def raise_alerts(
    versions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    keywords: Sequence[str] = CLIMATE_KEYWORDS,
) -> StreamingQuery:
    """Append one alert when a climate bill is first seen as passed, and track its current status.

    Alerts are immutable. The passages table is updated when a late-arriving row shows that the
    bill passed earlier or a newer row reverts the passage.
    """
    passage = F.when(F.col("qualifies"), F.struct(*VERSION_ORDER, *SCOPE_KEY, "number"))
    bills = (
        versions.filter(F.col("bill_id").isNotNull())
        .withColumn("qualifies", is_passed() & is_on_topic(keywords))
        .groupBy("bill_id")
        .agg(
            F.min(passage).alias("first"),
            F.max(F.struct(*VERSION_ORDER, "qualifies")).alias("last"),
        )
    )
    passages = bills.filter(F.col("first").isNotNull()).select(
        "bill_id",
        "first.version_id",
        "first.state",
        "first.session",
        "first.number",
        F.col("first.seen_at").alias("passed_at"),
        F.col("last.qualifies").alias("still_passed"),
        F.col("last.seen_at").alias("last_seen_at"),
    )

    def write_alerts_and_passages(batch: DataFrame, batch_label: str) -> None:
        passage_files = warehouse.write(PASSAGES_TABLE, batch)
        alerts = warehouse.load(passage_files).drop("still_passed", "last_seen_at")
        if warehouse.exists(ALERTS_TABLE):
            alerts = alerts.join(warehouse.read(ALERTS_TABLE), "bill_id", "left_anti")
        warehouse.append(ALERTS_TABLE, alerts, batch_label)
        warehouse.patch(PASSAGES_TABLE, passage_files, ["bill_id"], batch_label)

    return start(passages, warehouse, PASSAGES_TABLE, write_alerts_and_passages, every)


def send_notices(
    versions: DataFrame,
    sponsorships: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    keywords: Sequence[str] = CLIMATE_KEYWORDS,
    salts: int = 16,
) -> StreamingQuery:
    """Append a notice per passage and sponsorship within its time window, in any arrival order.

    Lateness is unbounded, so both sides are retained indefinitely. They are stored in tables
    because stream-stream join state would outgrow executor memory. Each micro-batch scans those
    tables but shuffles little more than the rows for its own bills. The join is salted to spread
    a bill's sponsorships over ``salts`` tasks.
    """
    passages = with_bill_key(
        versions.filter(is_passed() & is_on_topic(keywords)), "number"
    ).select("version_id", *BILL_KEY, F.col("seen_at").alias("passed_at"))
    signings = with_bill_key(sponsorships).select(
        "sponsorship_id",
        *BILL_KEY,
        *_SPONSOR_COLUMNS,
        F.col("seen_at").alias("signed_at")
    )
    events = signings.withColumn("is_passage", F.lit(False)).unionByName(
        passages.withColumn("is_passage", F.lit(True)), allowMissingColumns=True
    )

    def append_notices(batch: DataFrame, batch_label: str) -> None:
        batch = materialize(batch)
        batch_passages = batch.filter("is_passage").select(passages.columns)
        batch_signings = batch.filter(~F.col("is_passage")).select(signings.columns)
        new_passage_files = write_unseen_rows(
            batch_passages, warehouse, SEEN_PASSAGES_TABLE, "version_id"
        )
        new_signing_files = write_unseen_rows(
            batch_signings, warehouse, SEEN_SIGNINGS_TABLE, "sponsorship_id"
        )
        batch_passages = warehouse.load(new_passage_files)
        batch_signings = warehouse.load(new_signing_files)

        all_signings = batch_signings
        if warehouse.exists(SEEN_SIGNINGS_TABLE):
            all_signings = batch_signings.unionByName(
                warehouse.read(SEEN_SIGNINGS_TABLE)
            )
        notices = _build_notices(all_signings, batch_passages, salts)
        if warehouse.exists(SEEN_PASSAGES_TABLE):
            notices = notices.union(
                _build_notices(
                    batch_signings, warehouse.read(SEEN_PASSAGES_TABLE), salts
                )
            )
        # Commit the notices first: once a row is stored, a replayed batch drops it as a duplicate.
        warehouse.append(NOTICES_TABLE, notices, batch_label)
        warehouse.append(SEEN_PASSAGES_TABLE, new_passage_files, batch_label)
        warehouse.append(SEEN_SIGNINGS_TABLE, new_signing_files, batch_label)

    return start(
        events, warehouse, NOTICES_TABLE, append_notices, every, output_mode="append"
    )


def _build_notices(signings: DataFrame, passages: DataFrame, salts: int) -> DataFrame:
    # Hint a sort-merge join: Spark ignores salt replication when deciding to broadcast passages.
    candidates = bloom_prefilter(signings, passages, BILL_KEY).hint("merge")
    matched = salted_join(
        candidates, passages, BILL_KEY, spread_by="sponsorship_id", salts=salts
    )
    is_in_window = (F.col("signed_at") - F.col("passed_at")).between(
        -SIGNING_LOOKBACK, SIGNING_LOOKAHEAD
    )
    return matched.filter(is_in_window).select(
        "version_id",
        "sponsorship_id",
        *BILL_KEY,
        *_SPONSOR_COLUMNS,
        "passed_at",
        "signed_at"
    )
