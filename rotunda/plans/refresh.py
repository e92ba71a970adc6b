"""The daily refresh: nine tables in three layers, rebuilt from the landed responses."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.times import utc_literal
from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.joins import skew_join
from rotunda.operators.screening import REJECT_REASON, quarantine_table_name
from rotunda.plans import reports, staging
from rotunda.settings import RefreshSettings
from rotunda.sinks.warehouse import DataFiles, Warehouse
from rotunda.sources.batches import SPONSORSHIP_ORDER
from rotunda.sources.masterlists import source_bills
from rotunda.sources.responses import union_responses
from rotunda.sources.rosters import source_legislators
from rotunda.sources.tables import LANDED_TABLES

log = logging.getLogger(__name__)

# Source, staging and reporting tables in dependency order. Each reads landed input and earlier tables.
TABLES = (
    "src_bills",
    "src_legislators",
    "stg_passed_bills",
    "stg_sponsors",
    "stg_committee_members",
    "stg_summaries",
    "report_champions",
    "report_passed_bills",
    "report_influence",
)
# Stores each scope's input digest as of the last ``catch_up``, for change detection.
DIGESTS_TABLE = "input_digests"
# Up to this many changed scopes are pushed down as an IN filter, so scans can skip whole files.
MAX_LISTED_SCOPES = 10_000


@dataclass(frozen=True)
class TableDefinition:
    """A table's build function and inputs. ``trace`` lists columns kept only in its quarantine table."""

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    trace: Sequence[str] = ()


def recipes(settings: RefreshSettings) -> dict[str, TableDefinition]:
    validation_options = {"skip_malformed": settings.skip_malformed}
    return {
        "src_bills": TableDefinition(
            source_bills, ["masterlist_responses"], FETCH_ORDER
        ),
        "src_legislators": TableDefinition(
            partial(source_legislators, image_host=settings.image_host),
            ["roster_files"],
            FETCH_ORDER,
        ),
        "stg_passed_bills": TableDefinition(
            partial(
                staging.passed_bills,
                keywords=settings.keywords,
                pattern=settings.pattern,
            ),
            ["src_bills"],
        ),
        "stg_committee_members": TableDefinition(
            partial(staging.committee_members, **validation_options),
            ["committee_pages", "committee_allowlist"],
            ["page"],
        ),
        "stg_sponsors": TableDefinition(
            partial(staging.sponsors, **validation_options),
            ["bill_batches", "stg_passed_bills"],
            ["batch_id", *SPONSORSHIP_ORDER],
        ),
        "stg_summaries": TableDefinition(
            staging.summaries, ["summary_searches", "stg_passed_bills"]
        ),
        "report_champions": TableDefinition(
            partial(reports.champions, limit=settings.top_sponsors),
            ["stg_sponsors", "src_legislators"],
        ),
        "report_passed_bills": TableDefinition(
            reports.passed_bills, ["stg_passed_bills", "stg_summaries"]
        ),
        "report_influence": TableDefinition(
            reports.influence, ["stg_committee_members", "src_legislators"]
        ),
    }


def resolve_dependencies(tables: Collection[str]) -> set[str]:
    """Return the given tables plus all their upstream tables and landed inputs."""
    required = set(tables)
    definitions = recipes(RefreshSettings())
    for table in reversed(TABLES):
        if table in required:
            required.update(definitions[table].inputs)
    return required


class Refresh:
    """Builds the tables in ``warehouse`` from ``landed_tables``, as returned by ``read_landed``.

    Each table reads its stored upstream tables and is published independently, so a failure leaves
    every table readable and complete. Invalid input is quarantined in ``<table>_rejects`` and does
    not fail the run. Tables are bucketed by scope, so ``Warehouse.read_key`` can read one session
    without a full scan.

    A ``rebuild`` with a ``run_id`` labels each completed table with that ID. A rerun with the same
    ID builds only the tables without the label. To retry an incremental refresh, simply rerun it.
    """

    def __init__(
        self,
        landed_tables: Mapping[str, DataFrame],
        warehouse: Warehouse,
        settings: RefreshSettings | None = None,
        run_id: str | None = None,
    ):
        self.landed = landed_tables
        self.warehouse = warehouse
        self.settings = settings or RefreshSettings()
        self.recipes = recipes(self.settings)
        self.run_id = run_id
        if self.settings.pattern is not None:
            # Fail fast on a regex that Spark cannot compile, before any table is modified.
            warehouse.spark.range(1).select(
                F.lit("").rlike(self.settings.pattern)
            ).collect()

    def rebuild(self, tables: Collection[str] = TABLES) -> list[str]:
        """Fully rebuild the given tables and their upstream tables, and return the names built."""
        required = resolve_dependencies(tables)
        pending = [
            t
            for t in TABLES
            if t in required and not self.warehouse.has_label(t, self.run_id)
        ]
        if pending and self.warehouse.exists(DIGESTS_TABLE):
            self.warehouse.replace(
                DIGESTS_TABLE, self.warehouse.read(DIGESTS_TABLE).limit(0)
            )
        self._build(pending, self._input, self.warehouse.replace, self.run_id)
        return pending

    def rebuild_changed(self, since: datetime) -> DataFrame:
        """Rebuild and return only the scopes with a response fetched at or after ``since``."""
        is_new = F.col("fetched_at") >= utc_literal(since)
        return self.rebuild_scopes(union_responses(self.landed).filter(is_new))

    def catch_up(self) -> DataFrame:
        """Rebuild and return only the scopes whose input has changed since the last call.

        The result matches a full ``rebuild``, even after late-arriving or deleted responses or a
        settings change. The first call, and the first after a ``rebuild``, builds every scope.
        """
        digest_files = self.warehouse.write(DIGESTS_TABLE, self._digests())
        current_df = self.warehouse.load(digest_files)
        if (
            self.warehouse.exists(DIGESTS_TABLE)
            and not self.warehouse.read(DIGESTS_TABLE).isEmpty()
        ):
            previous_df = self.warehouse.read(DIGESTS_TABLE).withColumnRenamed(
                "digest", "before"
            )
            joined_df = current_df.join(previous_df, list(SCOPE_KEY), "full")
            changed_df = self.rebuild_scopes(
                joined_df.filter(~F.equal_null("digest", "before"))
            )
        else:
            self._build(TABLES, self._input, self.warehouse.replace)
            changed_df = current_df.select(*SCOPE_KEY)
        self.warehouse.replace(DIGESTS_TABLE, digest_files)
        return changed_df

    def rebuild_scopes(self, scopes_df: DataFrame) -> DataFrame:
        """Rebuild the scopes in ``scopes_df`` from all their responses, and return those scopes.

        Their stored rows are overwritten even if the new result is empty. Files of other scopes
        are not modified.
        """
        missing = [table for table in TABLES if not self.warehouse.exists(table)]
        if missing:
            raise LookupError(
                f"run a full refresh first; there is no {', '.join(missing)}"
            )
        scope_files = self.warehouse.write(
            "changed_sessions", scopes_df.select(*SCOPE_KEY).distinct()
        )
        changed_df = self.warehouse.load(scope_files)
        scope_filter = (
            _build_scope_filter(changed_df)
            if scope_files.row_count <= MAX_LISTED_SCOPES
            else "true"
        )
        patches: dict[str, DataFiles] = {}

        def read_changed(name: str) -> DataFrame:
            if name in patches:
                return self.warehouse.load(patches[name])
            if name in LANDED_TABLES:
                return skew_join(
                    self.landed[name].filter(scope_filter),
                    changed_df,
                    SCOPE_KEY,
                    "left_semi",
                )
            return self.landed[name]

        def publish_patch(table: str, files: DataFiles, label: str | None) -> None:
            self.warehouse.patch(
                table, files, SCOPE_KEY, label, covering=scope_files, compact=False
            )
            patches[table] = files

        if scope_files.row_count:
            if self.warehouse.exists(DIGESTS_TABLE):
                # Invalidate the digests so that, if this run fails, the next one rebuilds these scopes.
                self.warehouse.patch(
                    DIGESTS_TABLE, changed_df.withColumn("digest", F.lit("")), SCOPE_KEY
                )
            self._build(TABLES, read_changed, publish_patch)
        return changed_df

    def row_counts(self) -> DataFrame:
        """Return one row per landed scope, with a row count column for each table."""
        scopes_df = union_responses(self.landed).select(*SCOPE_KEY)
        combined_df = _union_labelled_tables(self.warehouse).unionByName(
            scopes_df, allowMissingColumns=True
        )
        return combined_df.groupBy(*SCOPE_KEY).agg(*_count_per_table())

    def _input(self, name: str) -> DataFrame:
        return self.warehouse.read(name) if name in self.recipes else self.landed[name]

    def _digests(self) -> DataFrame:
        """Compute a ``digest`` of each scope's inputs and settings, without reading response bodies."""

        def checksum(*columns: str) -> Column:
            hashes = F.xxhash64(*columns).cast("decimal(20)")
            return F.concat_ws("/", F.count("*"), F.sum(hashes)).alias("checksum")

        allowlist_df = self.landed["committee_allowlist"]
        shared_inputs = [
            allowlist_df.agg(checksum(*allowlist_df.columns)).scalar(),
            F.lit(repr(self.settings)),
        ]
        checksums_df = (
            union_responses(self.landed)
            .groupBy(*SCOPE_KEY)
            .agg(checksum("source", *FETCH_ORDER))
        )
        digest = F.sha2(F.concat_ws(" ", "checksum", *shared_inputs), 256)
        return checksums_df.select(*SCOPE_KEY, digest.alias("digest"))

    def _build(
        self,
        tables: Sequence[str],
        read: Callable,
        publish: Callable,
        label: str | None = None,
    ) -> None:
        """Build the tables concurrently, starting each once its upstream tables are published."""
        futures: dict[str, Future] = {}

        def build_table(table: str) -> None:
            definition = self.recipes[table]
            for name in definition.inputs:
                if name in futures:
                    futures[name].result()
            df = definition.build(*map(read, definition.inputs))
            if REJECT_REASON in df.columns:
                write_with_quarantine = partial(
                    self.warehouse.write_screened, bucket_by=SCOPE_KEY
                )
                files, reject_files = write_with_quarantine(table, df, definition.trace)
                publish(quarantine_table_name(table), reject_files, None)
            else:
                files = self.warehouse.write(table, df, bucket_by=SCOPE_KEY)
            publish(table, files, label)

        log.info("building %s", ", ".join(tables) or "nothing")
        with ThreadPoolExecutor(len(TABLES)) as pool:
            for table in tables:
                thread_target = inheritable_thread_target(self.warehouse.spark)(
                    build_table
                )
                futures[table] = pool.submit(copy_context().run, thread_target, table)
        for future in futures.values():
            future.result()


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of the current version of each of the nine tables."""
    totals_df = _union_labelled_tables(warehouse).agg(*_count_per_table())
    return totals_df.unpivot([], list(TABLES), "table_name", "row_count")


def count_rejects(warehouse: Warehouse) -> DataFrame:
    """Count the rows quarantined by the last refresh, per scope, table and reason."""
    quarantine_dfs = [
        warehouse.read(quarantine_table_name(table)).select(
            *SCOPE_KEY, F.lit(table), REJECT_REASON
        )
        for table in TABLES
        if warehouse.exists(quarantine_table_name(table))
    ]
    rejects_df = reduce(DataFrame.union, quarantine_dfs).toDF(
        *SCOPE_KEY, "table_name", "reason"
    )
    return rejects_df.groupBy(*rejects_df.columns).agg(F.count("*").alias("rejects"))


def _build_scope_filter(scopes_df: DataFrame) -> Column:
    """Build a predicate matching any combination of the scopes' states and sessions."""
    scopes = scopes_df.collect()
    state_filter, session_filter = (
        F.col(name).isin({scope[name] for scope in scopes}) for name in SCOPE_KEY
    )
    return state_filter & session_filter


def _union_labelled_tables(warehouse: Warehouse) -> DataFrame:
    table_dfs = [
        warehouse.read(t).select(*SCOPE_KEY, F.lit(t).alias("table_name"))
        for t in TABLES
    ]
    return reduce(DataFrame.union, table_dfs)


def _count_per_table() -> list[Column]:
    return [F.count_if(F.col("table_name") == table).alias(table) for table in TABLES]
