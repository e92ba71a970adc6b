"""Command-line entry point for schedulers and ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.analytics import jobs as analytics
from rotunda.audits import jobs as audits
from rotunda.history import jobs as history
from rotunda.learning import jobs as learning
from rotunda.learning.reviews import FEW_SHOT_EXAMPLES_PER_CLASS
from rotunda.plans import adhoc, dashboard
from rotunda.plans import jobs as plans
from rotunda.plans.refresh import Refresh, count_table_rows
from rotunda.session import get_session
from rotunda.settings import RefreshSettings
from rotunda.sinks.scratch import scratch_scope
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources import landing
from rotunda.sources.archive import read_bills
from rotunda.sources.tables import read_landed, read_table
from rotunda.steps import ingest, reporting, selection, storing
from rotunda.streaming import passages, responses, sponsors
from rotunda.streaming.runner import read_stream

_JOB_MODULES = (plans, history, audits, analytics, learning)
_STEP_MODULES = (ingest, selection, reporting, storing)

# Every public function in these modules is a job that takes a SparkSession and a data directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES + _STEP_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

# Maps each output table to the function that starts its streaming query and its source tables.
STREAMS = {
    responses.BILLS_TABLE: (responses.keep_bills, ["masterlist_responses"]),
    responses.SUMMARIES_TABLE: (responses.keep_summaries, ["summary_searches"]),
    responses.REQUEST_HEALTH_TABLE: (
        responses.keep_request_health,
        responses.MONITORED_SOURCES,
    ),
    passages.ALERTS_TABLE: (passages.raise_alerts, ["bill_versions"]),
    passages.NOTICES_TABLE: (passages.send_notices, ["bill_versions", "sponsorships"]),
    sponsors.SPONSOR_COUNTS_TABLE: (sponsors.keep_sponsor_counts, ["sponsorships"]),
    sponsors.SIGNING_WAVES_TABLE: (sponsors.keep_signing_waves, ["sponsorships"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rotunda").setLevel(logging.INFO)
    with scratch_scope():
        result = args.handler(get_session(), args)
        if result is not None:
            result.show(args.show, truncate=80)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the source, staging and reporting tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.landing:
        landed = landing.split_log_by_source(
            landing.load_landing(args.landing, warehouse)
        )
        landed["committee_allowlist"] = read_table(
            spark, args.data, "committee_allowlist"
        )
    else:
        landed = read_landed(spark, args.data)
    settings = RefreshSettings(
        tuple(args.keywords),
        args.image_host,
        args.top_sponsors,
        args.skip_malformed,
        args.pattern,
    )
    refresh = Refresh(landed, warehouse, settings, args.run_id)
    if args.incremental:
        refresh.catch_up()
    elif args.changed_since:
        refresh.rebuild_changed(args.changed_since)
    else:
        refresh.rebuild()
    return count_table_rows(warehouse)


def _view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a dashboard tab from its stored report, for one session or all sessions."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = dashboard.FEEDS[args.feed]
    if (args.state is None) != (args.session is None):
        raise SystemExit("--state and --session go together")
    if args.state is not None:
        return dashboard.session_tab(warehouse, args.feed, args.state, args.session)
    return dashboard.view(warehouse.read(feed.report), feed)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the dashboard feeds from the stored reports and print their output directories."""
    warehouse = Warehouse(spark, args.warehouse)
    dashboard.export_feeds(warehouse)
    for feed in dashboard.FEEDS:
        print(*warehouse.folders(f"feed_{feed}"))


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print directories referenced only by old table versions, for a retention job to delete."""
    for folder in Warehouse(spark, args.warehouse).expired_folders(args.keep_versions):
        print(folder)


def _prune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the landed tables without duplicates or old superseded responses, and count removals."""
    plans.prune_landed_responses(
        spark, args.data, args.warehouse, args.cutoff, args.into
    )
    return Warehouse(spark, args.warehouse).read(plans.PRUNING_REPORT)


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stored table."""
    sort_cols = [
        F.desc_nulls_last(name) if args.descending else name for name in args.order_by
    ]
    df = Warehouse(spark, args.warehouse).read(args.table)
    return adhoc.read_rows(df, sort_cols, args.limit).orderBy(1)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query over stored tables, and optionally store its result."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = {table: warehouse.read(table) for table in args.tables}
    if args.into:
        return adhoc.replace_table_as_select(warehouse, args.into, args.query, tables)
    return adhoc.run_sql(spark, args.query, tables)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job, and store its result if a warehouse is given."""
    job = JOBS[args.job]
    if "warehouse_dir" in inspect.signature(job).parameters:
        return job(spark, args.data, warehouse_dir=args.warehouse)
    df = job(spark, args.data)
    return (
        Warehouse(spark, args.warehouse).replace(args.job, df) if args.warehouse else df
    )


def _review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an LLM review of the climate bills that the model has not processed yet."""
    options = args.model, args.tasks, args.precedents
    return learning.language_model_bill_review(
        spark, args.data, args.warehouse, *options
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as new files arrive."""
    start_query, sources = STREAMS[args.table]
    inputs = [read_stream(spark, args.data, source) for source in sources]
    if args.table == sponsors.SPONSOR_COUNTS_TABLE:
        inputs.append(read_bills(spark, args.data))
    start_query(
        *inputs, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rotunda")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' takes.")

    def add_command(
        name: str, handler: Callable, reads_data: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if reads_data:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        subparser.add_argument(
            "--warehouse", required=name != "run", help="folder of stored tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        return subparser

    defaults = RefreshSettings()
    refresh = add_command("refresh", _refresh, reads_data=True)
    refresh.add_argument(
        "--landing", help="take the responses from these JSON Lines folders"
    )
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--run-id", help="a restart with the same id skips finished tables"
    )
    mode_group.add_argument(
        "--incremental", action="store_true", help="only sessions with new input"
    )
    mode_group.add_argument(
        "--changed-since",
        type=datetime.fromisoformat,
        help="only sessions fetched since (UTC)",
    )
    topic_group = refresh.add_mutually_exclusive_group()
    topic_group.add_argument("--keywords", nargs="+", default=defaults.keywords)
    topic_group.add_argument("--pattern", help="the topic as a Java regular expression")
    refresh.add_argument("--image-host", default=defaults.image_host)
    refresh.add_argument("--top-sponsors", type=int, default=defaults.top_sponsors)
    refresh.add_argument(
        "--skip-malformed", action="store_true", help="read on past bad rows"
    )

    view = add_command("view", _view)
    view.add_argument("feed", choices=dashboard.FEEDS)
    view.add_argument("--state")
    view.add_argument("--session")

    add_command("export", _export)
    add_command("expired", _expired).add_argument(
        "--keep-versions", type=int, default=7
    )

    prune = add_command("prune", _prune, reads_data=True)
    prune.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="keep all since then (UTC)",
    )
    prune.add_argument(
        "--into", required=True, help="a new folder for the pruned tables"
    )

    read = add_command("read", _read)
    read.add_argument("table")
    read.add_argument("--order-by", nargs="+", default=[])
    read.add_argument("--descending", action="store_true")
    read.add_argument(
        "--limit", type=int, default=adhoc.DEFAULT_LIMIT, help="0 for all rows"
    )

    sql = add_command("sql", _sql)
    sql.add_argument("query")
    sql.add_argument(
        "--tables", nargs="+", default=[], help="the stored tables that it reads"
    )
    sql.add_argument("--into", help="the stored table to replace with the result")

    add_command("run", _run, reads_data=True).add_argument(
        "job", choices=JOBS, metavar="job"
    )

    review = add_command("review", _review, reads_data=True)
    review.add_argument(
        "--model", required=True, help="its loader, as package.module:function"
    )
    review.add_argument(
        "--tasks", type=int, help="how many call it at once; default: every core"
    )
    review.add_argument(
        "--precedents",
        type=int,
        default=FEW_SHOT_EXAMPLES_PER_CLASS,
        help="past bills shown per side",
    )

    stream = add_command("stream", _stream, reads_data=True)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running, e.g. '5 minutes'; else stop when caught up"
    )
    return parser
