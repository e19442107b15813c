"""Command-line interface for loading reports into a warehouse and running built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from adtally.catalog import discover_jobs
from adtally.ingest.adoption import adopt
from adtally.ingest.loader import Loader
from adtally.plans.windows import Run, utc_now
from adtally.reports import REPORTS, report_named
from adtally.session import create_local_session
from adtally.snapshot import Snapshot
from adtally.sources.fetched import Feed
from adtally.sources.platform import PlatformFeed
from adtally.sources.platform_client import Credentials
from adtally.storage.scratch import scratch_scope
from adtally.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    common_args.add_argument("--data", required=True, help="the snapshot folder")
    storage_args = argparse.ArgumentParser(add_help=False)
    storage_args.add_argument("--warehouse", required=True)
    storage_args.add_argument(
        "--database", help="keep the destinations in the catalog, for SQL"
    )
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    commands = parser.add_subparsers(required=True)

    ingest = commands.add_parser(
        "ingest", parents=[common_args, storage_args], help=_ingest.__doc__
    )
    ingest.add_argument(
        "--platform", type=Path, help="JSON with login_url and report_urls"
    )
    ingest.add_argument(
        "--report", type=report_named, action="append", help="default: all three"
    )
    ingest.add_argument("--run-day", type=date.fromisoformat, default=utc_now().date())
    ingest.add_argument(
        "--start-date", type=date.fromisoformat, help="default: from the log"
    )
    ingest.add_argument(
        "--end-date", type=date.fromisoformat, help="default: two days ago"
    )
    ingest.add_argument(
        "--run-id", help="give a retry the id of the attempt that it repeats"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="end at the first failure"
    )
    ingest.add_argument(
        "--dry-run", action="store_true", help="only show what would change"
    )
    ingest.add_argument(
        "--shared-marks",
        action="store_true",
        help="resume from log entries that name no app",
    )
    ingest.add_argument(
        "--any-level",
        action="store_true",
        help="read stats fields at either nesting level",
    )
    ingest.set_defaults(command=_ingest)

    bootstrap = commands.add_parser(
        "adopt", parents=[common_args, storage_args], help=_adopt.__doc__
    )
    bootstrap.set_defaults(command=_adopt)
    for subparser in (ingest, bootstrap):
        subparser.add_argument(
            "--keep-history",
            action="store_true",
            help="let a new warehouse keep old versions",
        )

    rollback = commands.add_parser(
        "undo", parents=[spark_args, storage_args], help=_undo.__doc__
    )
    rollback.add_argument(
        "--start", type=datetime.fromisoformat, required=True, help="included"
    )
    rollback.add_argument(
        "--end", type=datetime.fromisoformat, required=True, help="not included"
    )
    rollback.set_defaults(command=_undo)

    compact = commands.add_parser(
        "compact-log", parents=[spark_args], help=_compact_log.__doc__
    )
    compact.add_argument("--warehouse", required=True)
    compact.add_argument("--before", type=datetime.fromisoformat, required=True)
    compact.set_defaults(command=_compact_log)

    run = commands.add_parser("run", parents=[common_args], help=_run.__doc__)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--output", help="a new folder for the result; default: show the first rows"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job, such as run_day=2024-03-05; lists take commas",
    )
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )
    return parser


def _ingest(options: argparse.Namespace) -> int:
    """Run an incremental load; exit with 1 if an app failed or has no destination."""
    run = Run(options.run_day, options.start_date, options.end_date)
    run = replace(run, id=options.run_id or run.id)
    snapshot = _open_snapshot(options)
    warehouse = Warehouse(snapshot.spark, options.warehouse, options.database)
    loader = Loader(warehouse, _build_feed(options, snapshot, warehouse), snapshot.apps)
    reports = [report for report in REPORTS if report in (options.report or REPORTS)]
    with scratch_scope(snapshot.spark):
        if options.dry_run:
            loads, changes = loader.preview(run, reports, options.strict)
            changes.orderBy("report_name", "appKey", "date").show(
                changes.count(), truncate=False
            )
        else:
            _create_tables(options, snapshot, warehouse)
            loads = loader.run(run, reports, options.strict)
        return 0 if loads.filter("cause IS NOT NULL").isEmpty() else 1


def _adopt(options: argparse.Namespace) -> int:
    """Bootstrap a warehouse from the snapshot's stored rows and import log."""
    snapshot = _open_snapshot(options)
    warehouse = Warehouse(snapshot.spark, options.warehouse, options.database)
    _create_tables(options, snapshot, warehouse)
    adopt(snapshot, warehouse)
    return 0


def _undo(options: argparse.Namespace) -> int:
    """Roll back the loads in a time range. Requires a warehouse with history enabled."""
    warehouse = Warehouse(
        _get_spark_session(options), options.warehouse, options.database
    )
    warehouse.undo(options.start, options.end)
    return 0


def _compact_log(options: argparse.Namespace) -> int:
    """Compact old import log directories; streaming adds one per micro-batch."""
    Warehouse(_get_spark_session(options), options.warehouse).log.compact(
        options.before
    )
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run a built-in job."""
    job = discover_jobs()[options.job]
    job_kwargs = dict(_parse_job_argument(job, setting) for setting in options.set)
    spark = _get_spark_session(options)
    with scratch_scope(spark):
        result = job(spark, options.data, **job_kwargs)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()
    return 0


def _list_jobs(options: argparse.Namespace) -> int:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        summary = inspect.getdoc(job).partition("\n\n")[0]
        print(f"{name:30}{' '.join(summary.split())}")
    return 0


def _parse_job_argument(job: Callable, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    valid_params = list(inspect.signature(job).parameters)[2:]
    if name not in valid_params:
        raise ValueError(
            f"{job.__name__} has no argument {name!r}; it takes {valid_params}"
        )
    return name, _parse_typed_value(text, get_type_hints(job)[name])


def _parse_typed_value(text: str, target_type: type) -> object:
    """Parse text as a string, number, date or datetime, including sequence and optional types."""
    if get_origin(target_type) is Sequence:
        return [
            _parse_typed_value(item, get_args(target_type)[0])
            for item in text.split(",")
        ]
    if get_args(target_type):
        return _parse_typed_value(text, get_args(target_type)[0])
    return (
        target_type.fromisoformat(text)
        if issubclass(target_type, date)
        else target_type(text)
    )


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("adtally")
    return (
        create_local_session(options.local) if options.local else builder.getOrCreate()
    )


def _open_snapshot(options: argparse.Namespace) -> Snapshot:
    return Snapshot(_get_spark_session(options), options.data)


def _create_tables(
    options: argparse.Namespace, snapshot: Snapshot, warehouse: Warehouse
) -> None:
    if options.keep_history:
        warehouse.start_history()
    if options.database:
        for report in REPORTS:
            warehouse.create(report, snapshot.apps.table_names(report))


def _build_feed(
    options: argparse.Namespace, snapshot: Snapshot, warehouse: Warehouse
) -> Feed:
    if options.platform:
        return replace(
            _load_platform_feed(options.platform), any_level=options.any_level
        )
    if options.dry_run:
        return replace(snapshot.feed, any_level=options.any_level)
    return snapshot.feed_for(warehouse, options.any_level)


def _load_platform_feed(config_path: Path) -> PlatformFeed:
    credentials = Credentials(
        os.environ["ADTALLY_SECRET_KEY"], os.environ["ADTALLY_REFRESH_TOKEN"]
    )
    return PlatformFeed(
        credentials=credentials, **json.loads(config_path.read_text(encoding="utf-8"))
    )
