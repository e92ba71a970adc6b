"""Breakdowns of climate bill sponsorship by party."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotunda.keys import BILL_KEY, CHAMBER_KEY, PERSON_KEY
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import (
    get_bill_sponsors,
    filter_climate,
    get_current_members,
    join_to_bills,
)


def compute_party_shares(
    bills: DataFrame, sponsorships: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Compute each party's share of climate sponsorships and of seats in each chamber."""
    sponsorship_counts = (
        get_bill_sponsors(filter_climate(bills), sponsorships)
        .groupBy(*PERSON_KEY)
        .count()
    )
    members = get_current_members(legislators).withColumnsRenamed(
        {"current_chamber": "chamber", "current_party": "party"}
    )
    party_totals = (
        members.join(sponsorship_counts, list(PERSON_KEY), "left")
        .groupBy(*CHAMBER_KEY, "party")
        .agg(
            F.count("*").alias("members"),
            F.count("count").alias("active_members"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("climate_sponsorships"),
        )
    )
    chamber_window = Window.partitionBy(*CHAMBER_KEY)
    share_columns = {
        "seat_share": "members",
        "sponsorship_share": "climate_sponsorships",
    }
    return party_totals.withColumns(
        {
            share: F.try_divide(count, F.sum(count).over(chamber_window))
            for share, count in share_columns.items()
        }
    )


def compute_party_composition(bills: DataFrame, sponsorships: DataFrame) -> DataFrame:
    """Summarize each climate bill's sponsors by party, using each sponsor's latest non-null party."""
    climate_bills = materialize(filter_climate(bills).select(*BILL_KEY, "is_passed"))
    has_party = F.col("party").isNotNull()
    latest_party = F.max_by(
        "party", F.when(has_party, F.struct("seen_at", "sponsorship_id"))
    )
    identified_sponsorships = sponsorships.filter(F.col("ocd_person_id").isNotNull())
    sponsor_groups = join_to_bills(identified_sponsorships, climate_bills).groupBy(
        *BILL_KEY, "ocd_person_id"
    )
    party_counts = (
        sponsor_groups.agg(latest_party.alias("party"))
        .groupBy(*BILL_KEY, "party")
        .count()
    )

    affiliated_count = F.when(has_party, F.col("count"))
    composition = party_counts.groupBy(*BILL_KEY).agg(
        F.sum("count").alias("sponsors"),
        F.count("party").alias("parties"),
        F.min_by(
            "party", F.when(has_party, F.struct(-affiliated_count, "party"))
        ).alias("leading_party"),
        (F.max(affiliated_count) / F.sum(affiliated_count)).alias("leading_share"),
    )
    enriched = climate_bills.join(composition, list(BILL_KEY), "left").na.fill(
        0, ["sponsors", "parties"]
    )
    is_bipartisan = (F.col("parties") > 1).alias("is_bipartisan")
    return enriched.select(*composition.columns, is_bipartisan, "is_passed")
