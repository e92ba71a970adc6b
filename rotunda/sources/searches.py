"""Parse summary searches: the hits returned by a provider's text search for one bill number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.operators.screening import REJECT_REASON
from rotunda.sources.responses import with_payload

SOURCE = "summary_searches"

_PAYLOAD_SCHEMA = "bills: array<struct<billNumber: string, aiSummary: string>>"


def parse_searches(responses: DataFrame) -> DataFrame:
    """Validate search responses and add a ``hits`` column, defaulting to an empty array."""
    parsed = with_payload(responses, SOURCE, _PAYLOAD_SCHEMA)
    return parsed.withColumn("hits", F.coalesce("payload.bills", F.array())).drop(
        "payload"
    )


def screen_hits(responses: DataFrame) -> DataFrame:
    """Apply ``parse_searches`` and also reject searches with no hits."""
    no_hit_reason = F.when(F.array_size("hits") == 0, "no_hit")
    return parse_searches(responses).withColumn(
        REJECT_REASON, F.coalesce(REJECT_REASON, no_hit_reason)
    )


def first_summary() -> Column:
    """Return the summary of the first element of ``hits``, without checking its bill number."""
    return F.get("hits", 0)["aiSummary"]
