"""Load, model, check and analyse service requests on Spark.

Only this module reads the system clock to derive job dates; the jobs take them as arguments.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from civitally.functions.clock import Days
from civitally.functions.periods import DEFAULT_PARTITION_MODE, PARTITION_MODES
from civitally.models.recent import set_current_day
from civitally.plans import (
    backfill,
    checking,
    daily,
    layout,
    loading,
    migration,
    modelling,
)
from civitally.plans.refresh import refresh_downstream
from civitally.plans.retention import get_storage_usage
from civitally.queries.catalogue import QUERIES
from civitally.schemas import API_PAGE
from civitally.session import build_session
from civitally.sources.api import fetch_pages
from civitally.sources.landing import LandingZone
from civitally.sources.profile import profile_columns
from civitally.storage.scratch import materialize, scratch_scope
from civitally.storage.views import Views
from civitally.storage.warehouse import Warehouse
from civitally.streaming.aggregates import QUALITY_MONITOR, TYPE_MART, WEEK_COUNTS
from civitally.streaming.bursts import LOCATION_BURSTS
from civitally.streaming.loads import DAILY_SUMMARY, KEYED_LOAD

STREAMS = {
    job.name: job
    for job in (
        KEYED_LOAD,
        DAILY_SUMMARY,
        QUALITY_MONITOR,
        TYPE_MART,
        WEEK_COUNTS,
        LOCATION_BURSTS,
    )
}

_PREVIEW_ROWS = 100

_log = logging.getLogger(__name__)


class RunFailed(Exception):
    """Raised when a job finishes unsuccessfully, so the scheduler sees the failure."""


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, Views(spark, args.database))


def _show_report(report_df: DataFrame) -> None:
    """Print a full report. Reports have one row per day, run, model, check or column."""
    report_df = materialize(report_df.coalesce(1))
    report_df.show(report_df.count(), truncate=False)


def _write_or_preview(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def _read_pages(spark: SparkSession, args: Namespace, date_range: Days) -> DataFrame:
    if args.url:
        return fetch_pages(
            spark, args.url, date_range, slices_per_day=args.slices_per_day
        )
    return (
        spark.read.schema(API_PAGE)
        .parquet(args.pages)
        .filter(date_range.has_day("run_date"))
    )


def _run_days(
    spark: SparkSession, args: Namespace, date_range: Days, load_date: date | None
) -> None:
    warehouse = _open_warehouse(spark, args)
    pages_df = _read_pages(spark, args, date_range)
    audit_df = daily.catch_up(
        warehouse, pages_df, args.run_ts, load_date, args.partition_mode
    ).audit
    _show_report(audit_df.orderBy("run_date"))
    if failed_count := audit_df.filter(
        col("status").isin(*daily.FAILED_STATUSES)
    ).count():
        raise RunFailed(f"{failed_count} run dates failed and have to be fetched again")


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline for one run date: fetch, clean, load, model and check."""
    date_range = Days.of_run(args.run_date, args.first_run)
    if args.first_run:
        _run_days(spark, args, date_range, args.load_date)
        return
    warehouse = _open_warehouse(spark, args)
    pages_df = _read_pages(spark, args, date_range)
    run = daily.run_day(
        warehouse,
        pages_df,
        args.run_date,
        args.load_date,
        args.run_ts,
        args.partition_mode,
    )
    print(args.run_date, run.status)
    if run.failed:
        raise RunFailed(f"{args.run_date} has to be fetched again")


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline for a date range in a single pass."""
    _run_days(spark, args, Days(args.start, args.end), load_date=None)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load raw records for one run date, plus the preceding year on a first run."""
    warehouse = _open_warehouse(spark, args)
    raw_df = spark.read.parquet(args.records)
    backfill.load_run_window(
        warehouse,
        raw_df,
        args.run_date,
        args.load_date,
        args.first_run,
        args.partition_mode,
    )
    refresh_downstream(warehouse, args.run_ts)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing records in the keyed and partitioned tables for a date range."""
    warehouse = _open_warehouse(spark, args)
    raw_df = spark.read.parquet(args.records)
    mode = args.partition_mode
    report_df = backfill.backfill(
        warehouse, raw_df, args.start, args.end, args.run_ts, mode
    )
    _show_report(report_df.orderBy("day"))


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Append rows from the keyed table that are missing from the partitioned table."""
    print(
        loading.resume_partitioned_load(_open_warehouse(spark, args)).count(),
        "rows appended",
    )


def _import_table(spark: SparkSession, args: Namespace) -> None:
    """Copy existing Parquet data into the warehouse as a new table."""
    table = _open_warehouse(spark, args).table(args.table)
    if table.exists():
        raise RunFailed(f"{args.table} exists already")
    table.replace(spark.read.parquet(args.path), args.partition_by)


def _build_models(spark: SparkSession, args: Namespace) -> None:
    """Publish views and build marts from the keyed table."""
    warehouse = _open_warehouse(spark, args)
    built_models = modelling.build_models(
        warehouse, args.select, full_refresh=args.full_refresh
    )
    _show_report(modelling.describe_models(warehouse, built_models))


def _merge_locations(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new loads into the point mart."""
    modelling.merge_new_loads(_open_warehouse(spark, args))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality checks and save their results and summary."""
    _show_report(checking.check_warehouse(_open_warehouse(spark, args), args.run_ts))


def _summarise_logs(spark: SparkSession, args: Namespace) -> None:
    """Summarise check runs from Parquet log lines and save the latest summary."""
    summary_df = checking.write_summary(
        _open_warehouse(spark, args), spark.read.parquet(args.path)
    )
    _show_report(summary_df.orderBy(desc("run_ts")))


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a table of string columns to the typed, keyed schema."""
    warehouse = _open_warehouse(spark, args)
    migration.migrate(warehouse, warehouse.table(args.table), args.set_aside)


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster the keyed table to speed up filters on time and complaint type."""
    layout.cluster_by_time_and_type(_open_warehouse(spark, args).keyed)


def _read(spark: SparkSession, args: Namespace) -> None:
    """Read complaints from the keyed table, filtered by time range, type or both."""
    table = _open_warehouse(spark, args).keyed
    _write_or_preview(
        layout.read_matching(table, args.since, args.before, args.type), args
    )


def _set_current_day(spark: SparkSession, args: Namespace) -> None:
    """Pin the end date of the permanent view_recent, or reset it to track the current UTC date."""
    set_current_day(Views(spark, args.database), args.as_of)


def _show_storage(spark: SparkSession, args: Namespace) -> None:
    """Show each table's current row count and its total across all stored versions."""
    _show_report(get_storage_usage(_open_warehouse(spark, args)))


def _repartition(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the partitioned table using the given partition mode."""
    layout.change_partition_mode(_open_warehouse(spark, args).partitioned, args.mode)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files into fewer, larger ones."""
    layout.compact(_open_warehouse(spark, args).table(args.table))


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded table versions, which a retention policy may remove."""
    warehouse = _open_warehouse(spark, args)
    for table_name in warehouse.root.child_names():
        for version_dir in warehouse.table(table_name).superseded(args.keep):
            print(version_dir)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on landing zone files, until caught up or on a trigger interval."""
    job = STREAMS[args.job]
    stream_df = LandingZone(spark, args.path, job.schema, args.format).stream()
    job.start(_open_warehouse(spark, args), stream_df, args.every).awaitTermination()


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Show the columns of Parquet data with their types and non-null counts."""
    _show_report(profile_columns(spark.read.parquet(args.path)))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    _write_or_preview(QUERIES[args.name](spark, args.data_dir), args)


def _parse_count(text: str) -> int:
    if int(text) < 0:
        raise ValueError(text)
    return int(text)


def _argument_specs(now: datetime) -> dict[str, dict]:
    """Return the ``add_argument`` options for every subcommand argument, keyed by name."""
    date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "--warehouse": {"required": True, "help": "root folder of the tables"},
        "--database": {
            "help": "catalog database for permanent views; else they last for the run"
        },
        "--run-ts": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "default: now, UTC",
        },
        "--run-date": {**date_opts, "required": True},
        "--load-date": {
            **date_opts,
            "default": now.date(),
            "help": "default: today, UTC",
        },
        "--start": {**date_opts, "required": True},
        "--end": {**date_opts, "required": True, "help": "inclusive"},
        "--since": {"type": datetime.fromisoformat, "help": "earliest time of filing"},
        "--before": {
            "type": datetime.fromisoformat,
            "help": "end of the range, exclusive",
        },
        "--type": {"help": "complaint type, exactly as stored"},
        "--as-of": {**date_opts, "help": "default: follow the clock from now on"},
        "--first-run": {
            "action": "store_true",
            "help": "cover the 365 days before as well",
        },
        "--partition-mode": {
            "choices": PARTITION_MODES,
            "default": DEFAULT_PARTITION_MODE,
            "help": "of the partitioned table, if it has to be created",
        },
        "--partition-by": {
            "choices": PARTITION_MODES,
            "help": "partition by this of load_date",
        },
        "--slices-per-day": {
            "type": int,
            "default": 1,
            "help": "tasks that fetch one day",
        },
        "--records": {
            "required": True,
            "help": "Parquet data with arrival and the six fields",
        },
        "--select": {"nargs": "+", "default": ["*"], "help": "model names or patterns"},
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild the incremental mart too",
        },
        "--set-aside": {
            "action": "store_true",
            "help": "keep offenders aside, do not abort",
        },
        "--format": {"choices": ("json", "parquet"), "default": "json"},
        "--every": {"help": "keep running at this interval, such as '1 minute'"},
        "--keep": {
            "type": _parse_count,
            "default": 0,
            "help": "earlier versions per table to omit",
        },
        "--data-dir": {
            "required": True,
            "help": "folder with one NAME.parquet per table",
        },
        "--output": {
            "help": "new folder for the whole result; else its first rows are shown"
        },
        "database": {},
        "table": {},
        "path": {},
        "mode": {"choices": PARTITION_MODES},
        "job": {"choices": STREAMS},
        "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of %(choices)s"},
    }


def build_parser(now: datetime) -> ArgumentParser:
    """Build the argument parser, deriving default dates from ``now``."""
    parser = ArgumentParser(prog="civitally", description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_specs = _argument_specs(now)

    def add_command(name: str, handler: Callable, *arg_names: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        return subparser

    warehouse_args = ("--warehouse", "--database")
    load_args = (*warehouse_args, "--run-ts", "--partition-mode")
    single_run_args = ("--run-date", "--load-date", "--first-run")
    for subparser in (
        add_command("daily", _daily, *load_args, *single_run_args, "--slices-per-day"),
        add_command(
            "catch-up", _catch_up, *load_args, "--start", "--end", "--slices-per-day"
        ),
    ):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--url", help="the source's paged JSON endpoint")
        source_group.add_argument(
            "--pages", help="Parquet data with pages that were fetched before"
        )
    add_command("load", _load, *load_args, *single_run_args, "--records")
    add_command("backfill", _backfill, *load_args, "--records", "--start", "--end")
    add_command("resume", _resume, *warehouse_args)
    add_command(
        "import-table",
        _import_table,
        *warehouse_args,
        "table",
        "path",
        "--partition-by",
    )
    add_command(
        "build-models", _build_models, *warehouse_args, "--select", "--full-refresh"
    )
    add_command("merge-locations", _merge_locations, *warehouse_args)
    add_command("check", _check, *warehouse_args, "--run-ts")
    add_command("summarise-logs", _summarise_logs, *warehouse_args, "path")
    add_command("migrate", _migrate, *warehouse_args, "table", "--set-aside")
    add_command("cluster", _cluster, *warehouse_args)
    add_command(
        "read", _read, *warehouse_args, "--since", "--before", "--type", "--output"
    )
    add_command("current-day", _set_current_day, "database", "--as-of")
    add_command("storage", _show_storage, *warehouse_args)
    add_command("repartition", _repartition, *warehouse_args, "mode")
    add_command("compact", _compact, *warehouse_args, "table")
    add_command("superseded", _list_superseded, *warehouse_args, "--keep")
    add_command(
        "stream", _stream, *warehouse_args, "job", "path", "--format", "--every"
    )
    add_command("profile", _profile, "path")
    add_command("query", _query, "name", "--data-dir", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the run failed or its input was rejected."""
    args = build_parser(
        datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    ).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civitally").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(build_session(args.master), args)
    except (RunFailed, ValueError, FileNotFoundError) as exc:
        _log.error("%s", exc)
        return 1
    return 0
