"""Job entry points that run the refresh and build its outputs from a directory of input tables.

Jobs write to ``warehouse_dir``, or to a new scratch directory if it is not given. A job that builds
a single refresh table also rebuilds that table's upstream dependencies.
"""

from datetime import datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.keys import SCOPE_KEY
from rotunda.operators.screening import (
    REJECT_REASON,
    is_rejected,
    quarantine_table_name,
)
from rotunda.plans import adhoc, dashboard, manifests, provenance, retention, salvage
from rotunda.plans.refresh import TABLES, Refresh, resolve_dependencies, count_rejects
from rotunda.settings import CLIMATE_PATTERN, RefreshSettings
from rotunda.sinks.exports import export_json, read_json_export
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources import passthrough
from rotunda.sources.tables import LANDED_TABLES, read_landed, read_table, read_tables

PRUNING_REPORT = "pruned_responses"
RETENTION_CUTOFF = datetime(2026, 9, 21)

SPONSORSHIPS_PER_STATE = "SELECT state, count(*) AS n FROM sponsorships GROUP BY state"
SPONSOR_TOTALS = """
    WITH sponsors AS (
        SELECT state, session, sponsor_name, party,
               count(*) AS sponsorship_rows, count_if(is_primary) AS primary_rows
        FROM sponsorships
        GROUP BY state, session, sponsor_name, party
    ),
    -- The hint gives the join a shuffle of its own, in which Spark can split a large session.
    sessions AS (
        SELECT /*+ REBALANCE */ state, session, count(*) AS session_rows
        FROM sponsorships
        GROUP BY state, session
    )
    SELECT sponsors.*, sponsorship_rows / session_rows AS session_share
    FROM sponsors JOIN sessions USING (state, session)
"""


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily refresh of all nine tables and return their row counts per landed session."""
    refresh = Refresh(read_landed(spark, data_dir), Warehouse(spark, warehouse_dir))
    refresh.rebuild()
    return refresh.row_counts().unpivot(
        list(SCOPE_KEY), list(TABLES), "table_name", "row_count"
    )


def refresh_topic_pattern(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pattern: str = CLIMATE_PATTERN,
) -> DataFrame:
    """Run the daily refresh with a topic regex and return the two reports that depend on it."""
    warehouse = Warehouse(spark, warehouse_dir)
    Refresh(
        read_landed(spark, data_dir), warehouse, RefreshSettings(pattern=pattern)
    ).rebuild()
    report_dfs = [
        warehouse.read(table).select(F.lit(table).alias("table_name"), "*")
        for table in ("report_passed_bills", "report_champions")
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs)


def refresh_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the source and staging tables, and count the rejected rows per session."""
    non_report_tables = [table for table in TABLES if not table.startswith("report_")]
    return count_rejects(
        _refresh_warehouse(spark, data_dir, warehouse_dir, *non_report_tables)
    )


def src_bills(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all bills from each session's latest valid master list."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "src_bills").drop(
        "other_fields"
    )


def src_legislators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all legislators from each session's latest valid roster, with repaired portrait URLs."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "src_legislators").drop(
        "other_columns"
    )


def load_typed_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write bills and legislators with typed pass-through columns, and profile those columns."""
    master_lists_df, rosters_df = read_tables(
        spark, data_dir, "masterlist_responses", "roster_files"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    profile_dfs = []
    for table, df in (
        ("src_bills", passthrough.parse_typed_bills(master_lists_df)),
        ("src_legislators", passthrough.parse_typed_legislators(rosters_df)),
    ):
        profile_df = passthrough.profile_fields(warehouse.replace(f"{table}_typed", df))
        profile_dfs.append(profile_df.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.union, profile_dfs)


def stg_passed_bills(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the passed bills whose title or description contains a climate keyword."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "stg_passed_bills")


def stg_sponsors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage sponsorships of passed climate bills, truncating each batch at its first malformed one."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "stg_sponsors")


def stg_committee_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the seats on climate committees, stopping at each chamber's first empty page or error."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "stg_committee_members")


def stg_summaries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the summary from the first search hit for each passed climate bill."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "stg_summaries")


def report_champions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each session's top ten sponsors by passed climate bills, with their profiles."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "report_champions")


def report_passed_bills(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report every passed climate bill with its summary."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "report_passed_bills")


def report_influence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each legislator's climate committee seats, with their committee list and profile."""
    return _rebuild_table(spark, data_dir, warehouse_dir, "report_influence")


def view_champions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the 500 top sponsors with the most passed climate bills, across all sessions."""
    report_df = report_champions(spark, data_dir, warehouse_dir)
    return dashboard.view(report_df, dashboard.FEEDS["champions"])


def view_recent_bills(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the 1,000 passed climate bills with the most recent action, across all sessions."""
    report_df = report_passed_bills(spark, data_dir, warehouse_dir)
    return dashboard.view(report_df, dashboard.FEEDS["passed_bills"])


def view_top_influencers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten highest-scoring rows of the influence report, across all sessions."""
    report_df = report_influence(spark, data_dir, warehouse_dir)
    return dashboard.view(report_df, dashboard.FEEDS["influencers"])


def session_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the reports and return all three tabs for the session with the most passed bills."""
    report_tables = [feed.report for feed in dashboard.FEEDS.values()]
    warehouse = _refresh_warehouse(spark, data_dir, warehouse_dir, *report_tables)
    bill_counts_df = warehouse.read("report_passed_bills").groupBy(*SCOPE_KEY).count()
    state, session, _ = bill_counts_df.orderBy(F.desc("count"), *SCOPE_KEY).first() or (
        None,
        None,
        0,
    )
    return dashboard.session_tabs(warehouse, state, session)


def display_bill_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build cards for the passed climate bills, with headings and fallback text."""
    return dashboard.bill_cards(report_passed_bills(spark, data_dir, warehouse_dir))


def display_champion_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build cards for the top sponsors, with fallback text and email and map links."""
    return dashboard.champion_cards(report_champions(spark, data_dir, warehouse_dir))


def display_influencer_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build cards for the climate committee members, with committee lists and contact links."""
    return dashboard.influencer_cards(report_influence(spark, data_dir, warehouse_dir))


def export_dashboard_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export every session's three dashboard feeds as JSON records."""
    report_tables = [feed.report for feed in dashboard.FEEDS.values()]
    return dashboard.export_feeds(
        _refresh_warehouse(spark, data_dir, warehouse_dir, *report_tables)
    )


def sponsor_request_manifest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the fetcher's sponsor requests: passed climate bill numbers in batches of five."""
    warehouse = _refresh_warehouse(spark, data_dir, warehouse_dir, "stg_passed_bills")
    requests_df = manifests.build_sponsor_requests(warehouse.read("stg_passed_bills"))
    return _export_and_read_back(warehouse, "sponsor_request_manifest", requests_df)


def refetch_manifest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export a retry manifest of the passed climate bills still missing sponsors or a summary."""
    staging_tables = ("stg_passed_bills", "stg_sponsors", "stg_summaries")
    warehouse = _refresh_warehouse(spark, data_dir, warehouse_dir, *staging_tables)
    searches_df = read_table(spark, data_dir, "summary_searches")
    requests_df = manifests.build_refetch_requests(
        *map(warehouse.read, staging_tables), searches_df
    )
    return _export_and_read_back(warehouse, "refetch_manifest", requests_df)


def export_bill_records_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the full bill archive as strict JSON Lines."""
    versions_df = read_table(spark, data_dir, "bill_versions")
    return _export_and_read_back(
        Warehouse(spark, warehouse_dir), "bill_records", versions_df
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every landed response that failed or returned no results, with its reject reason."""
    rejected_df = salvage.get_rejected_responses(
        read_landed(spark, data_dir, LANDED_TABLES)
    )
    return (
        Warehouse(spark, warehouse_dir)
        .replace("ingest_rejects", rejected_df)
        .drop("body")
    )


def prune_landed_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
    pruned_dir: str | None = None,
) -> DataFrame:
    """Copy the landed tables, dropping duplicates and old superseded responses.

    Returns an inventory of the retained responses. ``pruned_dir`` is a new directory that a
    refresh can read in place of ``data_dir``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landed_dfs = read_landed(spark, data_dir)
    pruned_dir = pruned_dir or (warehouse.root / f"landed-{uuid4().hex}").uri
    for name, df in landed_dfs.items():
        retained_df = (
            retention.apply_retention(df, name, cutoff) if name in LANDED_TABLES else df
        )
        retained_df.write.parquet(f"{pruned_dir}/{name}.parquet")
    pruned_dfs = read_landed(spark, pruned_dir, LANDED_TABLES)
    report_df = retention.count_pruned_rows(landed_dfs, pruned_dfs).withColumn(
        "folder", F.lit(pruned_dir)
    )
    warehouse.replace(PRUNING_REPORT, report_df)
    return retention.build_inventory(pruned_dfs)


def champion_lineage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the lineage of each top sponsor's count: its bills, keywords and landed responses."""
    input_dfs = read_tables(
        spark, data_dir, "masterlist_responses", "bill_batches", "roster_files"
    )
    lineage_df = provenance.build_champion_lineage(*input_dfs)
    return Warehouse(spark, warehouse_dir).replace("champion_lineage", lineage_df)


def salvage_sponsorships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sponsorships of all landed bills, quarantining only the malformed ones."""
    validated_df = salvage.sponsorships(read_table(spark, data_dir, "bill_batches"))
    return _store_with_quarantine(
        Warehouse(spark, warehouse_dir), "landed_sponsorships", validated_df
    )


def salvage_committee_seats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the seats of all landed committees, quarantining only the malformed ones."""
    input_dfs = read_tables(spark, data_dir, "committee_pages", "committee_allowlist")
    validated_df = salvage.committee_seats(*input_dfs)
    stored_df = _store_with_quarantine(
        Warehouse(spark, warehouse_dir), "landed_committee_seats", validated_df
    )
    return stored_df.withColumn("is_rejected", is_rejected()).drop(REJECT_REASON)


def sponsors_undercounted(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the sponsors that are undercounted because a malformed sponsorship truncates its batch."""
    passed_bills_df = stg_passed_bills(spark, data_dir, warehouse_dir)
    return salvage.find_undercounted_sponsors(
        read_table(spark, data_dir, "bill_batches"), passed_bills_df
    )


def champions_by_person(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each session's top ten sponsors by person ID, unaffected by name variants or duplicates."""
    required_tables = ("stg_passed_bills", "src_legislators")
    warehouse = _refresh_warehouse(spark, data_dir, warehouse_dir, *required_tables)
    responses_df = read_table(spark, data_dir, "bill_batches")
    report_df = salvage.rank_champions_by_person(
        responses_df, *map(warehouse.read, required_tables)
    )
    return warehouse.replace("champions_by_person", report_df)


def verified_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's summary from the hit matching the bill, flagging mismatched first hits."""
    return salvage.get_verified_summaries(
        read_table(spark, data_dir, "summary_searches")
    )


def legislator_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived rosters three ways: the 1,000 youngest, all by name, and all unordered."""
    legislators_df = read_table(spark, data_dir, "legislators")
    youngest_first = [F.desc_nulls_last("birth_date"), "roster_row_id"]
    listings = {
        "youngest": adhoc.read_rows(legislators_df, youngest_first),
        "by_name": adhoc.read_rows(legislators_df, ["name", "roster_row_id"], limit=0),
        "unordered": adhoc.read_rows(legislators_df, limit=None),
    }
    labeled_dfs = [
        df.select(F.lit(name).alias("read_name"), "*") for name, df in listings.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def sponsorships_per_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``sponsor_totals`` from a SQL query, with one sponsorship count per state."""
    return _replace_sponsor_totals(
        Warehouse(spark, warehouse_dir), data_dir, SPONSORSHIPS_PER_STATE
    )


def sponsor_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``sponsor_totals`` per state, then overwrite its data and schema with per-sponsor totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    _replace_sponsor_totals(warehouse, data_dir, SPONSORSHIPS_PER_STATE)
    return _replace_sponsor_totals(warehouse, data_dir, SPONSOR_TOTALS)


def _replace_sponsor_totals(
    warehouse: Warehouse, data_dir: str, statement: str
) -> DataFrame:
    tables = {"sponsorships": read_table(warehouse.spark, data_dir, "sponsorships")}
    return adhoc.replace_table_as_select(warehouse, "sponsor_totals", statement, tables)


def _refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *tables: str
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    Refresh(
        read_landed(spark, data_dir, resolve_dependencies(tables) - set(TABLES)),
        warehouse,
    ).rebuild(tables)
    return warehouse


def _rebuild_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: str
) -> DataFrame:
    return _refresh_warehouse(spark, data_dir, warehouse_dir, table).read(table)


def _export_and_read_back(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    export_json(warehouse, name, df)
    return read_json_export(warehouse, name, df.schema)


def _store_with_quarantine(
    warehouse: Warehouse, table: str, validated_df: DataFrame
) -> DataFrame:
    """Write a table and its quarantine table, and return the union of both."""
    accepted_df, rejected_df = warehouse.write_screened(table, validated_df)
    quarantine_df = warehouse.replace(quarantine_table_name(table), rejected_df)
    return warehouse.replace(table, accepted_df).unionByName(
        quarantine_df, allowMissingColumns=True
    )
