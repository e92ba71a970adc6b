"""Parse bill batches: JSON responses that each hold the sponsorships of up to five bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.keys import SCOPE_KEY
from rotunda.operators.screening import REJECT_REASON, is_rejected
from rotunda.sources.responses import with_payload

SOURCE = "bill_batches"
BATCH_KEY = (*SCOPE_KEY, "batch_id")
SPONSORSHIP_ORDER = ("bill_position", "sponsor_position")

_PAYLOAD_SCHEMA = """
    results: array<struct<
        id: string,
        identifier: string,
        sponsorships: array<struct<
            `primary`: boolean,
            person: struct<
                id: string,
                name: string,
                party: string,
                current_role: struct<title: string, district: string>>>>>>"""


def parse_batches(responses: DataFrame) -> DataFrame:
    """Validate the batch responses and add their parsed ``bills``."""
    parsed = with_payload(responses, SOURCE, _PAYLOAD_SCHEMA)
    return parsed.withColumn("bills", F.col("payload.results")).drop("payload")


def explode_batch_bills(batches: DataFrame) -> DataFrame:
    """Return one row per bill, with ``sponsorships`` still nested. An empty batch keeps one row."""
    bills = batches.select(
        *BATCH_KEY, REJECT_REASON, F.posexplode_outer("bills").alias("index", "bill")
    )
    return bills.select(
        *BATCH_KEY,
        (F.col("index") + 1).alias("bill_position"),
        F.col("bill.identifier").alias("bill_number"),
        F.col("bill.id").alias("ocd_bill_id"),
        "bill.sponsorships",
        REJECT_REASON,
    )


def explode_sponsorships(bills: DataFrame) -> DataFrame:
    """Return one validated row per sponsorship, and one rejected row per failed batch.

    A sponsorship is rejected if it has no person (e.g. the sponsor is a committee) or the person
    has no current role. An empty role is valid.
    """
    person = F.col("sponsor.person")
    role = person["current_role"]
    reject_reason = F.when(person.isNull(), "no_person").when(role.isNull(), "no_role")
    sponsors = bills.select(
        "*", F.posexplode_outer("sponsorships").alias("index", "sponsor")
    )
    return sponsors.filter(F.col("index").isNotNull() | is_rejected()).select(
        *BATCH_KEY,
        "bill_position",
        (F.col("index") + 1).alias("sponsor_position"),
        "bill_number",
        "ocd_bill_id",
        person["id"].alias("ocd_person_id"),
        person["name"].alias("sponsor_name"),
        person["party"].alias("party"),
        role["title"].alias("role"),
        role["district"].alias("district"),
        F.coalesce("sponsor.primary", F.lit(False)).alias("is_primary"),
        F.coalesce(REJECT_REASON, reject_reason).alias(REJECT_REASON),
    )
