"""Detect missing and stale entries in the organization's position sheet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import is_on_topic
from rotunda.keys import BILL_KEY, VERSION_ORDER
from rotunda.operators.joins import skew_join
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sources.archive import with_bill_key


def build_review_queue(
    versions: DataFrame,
    positions: DataFrame,
    keywords: Sequence[str] = CLIMATE_KEYWORDS,
) -> DataFrame:
    """Return climate bills that are unreviewed or whose description changed since the last review.

    Descriptions are compared by SHA-256 digest to avoid shuffling the full text.
    """
    reviews = (
        with_bill_key(positions)
        .groupBy(*BILL_KEY)
        .agg(F.max("entered_at").alias("reviewed_at"))
    )
    digests = with_bill_key(versions, "number").select(
        *BILL_KEY,
        *VERSION_ORDER,
        "title",
        is_on_topic(keywords).alias("is_climate"),
        F.unhex(F.sha2("description", 256)).alias("digest"),
    )
    seen_before_review = F.col("seen_at") <= F.col("reviewed_at")
    bills = (
        skew_join(digests, reviews, BILL_KEY, "left")
        .groupBy(*BILL_KEY, "reviewed_at")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "digest", "title", "is_climate")).alias(
                "now"
            ),
            F.max(F.when(seen_before_review, F.struct(*VERSION_ORDER, "digest"))).alias(
                "then"
            ),
        )
    )
    has_changed = F.col("then").isNotNull() & ~F.equal_null("then.digest", "now.digest")
    reason = F.when(F.col("reviewed_at").isNull(), "unreviewed").when(
        has_changed, "text_changed"
    )
    return bills.filter(F.col("now.is_climate") & reason.isNotNull()).select(
        *BILL_KEY, reason.alias("reason"), "now.title", "now.seen_at", "reviewed_at"
    )
