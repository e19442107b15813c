"""Built-in jobs that parse a snapshot's raw responses or round-trip its rows through CSV files."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import day_of
from adtally.plans.windows import Run
from adtally.reports import IMPRESSIONS, STATS, USERS, Report
from adtally.snapshot import RUN_DAY, Snapshot
from adtally.sources.csv_files import archive_pulls, export_csv, read_archive, read_csv
from adtally.sources.detail_files import list_urls, read_details
from adtally.sources.fetched import FetchResult
from adtally.sources.stats_answers import read_stats
from adtally.storage.report_table import ReportTable
from adtally.storage.scratch import ScratchDir

log = logging.getLogger(__name__)

_SCAN_START = date(2024, 2, 15)
_SCAN_END = date(2024, 3, 4)


def scan_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested stats responses into typed rows, and report why any were rejected."""
    result = read_stats(Snapshot(spark, data_dir).responses, ScratchDir(spark))
    _write_problems(STATS, result)
    return result.rows.withColumnRenamed("answer_id", "response_id")


def scan_impression_report(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    start: date = _SCAN_START,
    end: date = _SCAN_END,
) -> DataFrame:
    """Read the impression files listed in the manifests for a date range."""
    return _scan_details(
        Snapshot(spark, data_dir), IMPRESSIONS, Run(run_day, start, end)
    )


def scan_user_report(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    start: date = _SCAN_START,
    end: date = _SCAN_END,
) -> DataFrame:
    """Read the user files listed in the manifests for a date range."""
    return _scan_details(Snapshot(spark, data_dir), USERS, Run(run_day, start, end))


def expand_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file URLs to download for all valid manifests."""
    return list_urls(Snapshot(spark, data_dir).manifests).drop("status_code")


def export_staging_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the stats rows as CSV, overwriting any previous export, and read them back."""
    target = target or ScratchDir(spark).path
    export_csv(Snapshot(spark, data_dir).stored(STATS), target)
    return read_csv(spark, target, STATS.schema)


def load_csv_append(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2024, 2, 15)
) -> DataFrame:
    """Stage the user rows as two CSV batches and append both to a new table by column position.

    The second batch has the placeholder header ``c1, c2, ...``, which a positional load ignores.
    """
    user_rows = Snapshot(spark, data_dir).stored(USERS)
    staging_dir = ScratchDir(spark).path
    is_first_batch = day_of("import_time") < second_load_from
    aliases = [f"c{i}" for i in range(1, len(user_rows.columns) + 1)]
    batches = {
        "first": user_rows.filter(is_first_batch),
        "second": user_rows.filter(~is_first_batch).toDF(*aliases),
    }
    table = ReportTable(spark, f"{staging_dir}/table", USERS)
    for name, batch_df in batches.items():
        export_csv(batch_df, f"{staging_dir}/{name}")
        table.append(
            read_csv(spark, f"{staging_dir}/{name}", USERS.schema, by_position=True)
        )
    return table.read()


def gzip_folder_window_scan(
    spark: SparkSession, data_dir: str, run_day: date = date(2024, 3, 1)
) -> DataFrame:
    """Archive all impression pulls as gzip CSV, and read back the run day's lookback window."""
    archive_dir = ScratchDir(spark).path
    run = Run(run_day)
    archive_pulls(
        Snapshot(spark, data_dir).stored(IMPRESSIONS), IMPRESSIONS, archive_dir
    )
    return read_archive(
        spark, archive_dir, IMPRESSIONS, run.earliest_day(IMPRESSIONS), run.last_day
    )


def _scan_details(snapshot: Snapshot, report: Report, run: Run) -> DataFrame:
    first_day = max(run.start, run.earliest_day(report))
    if first_day > run.start:
        skipped_days = (first_day - run.start).days
        log.warning(
            "%s: the lookback limit cut %d days before %s",
            report.name,
            skipped_days,
            first_day,
        )
    manifests = snapshot.manifests.filter(
        F.col("date").between(first_day, run.last_day)
    )
    result = read_details(report, manifests, snapshot.files, ScratchDir(snapshot.spark))
    _write_problems(report, result)
    return result.rows.withColumnRenamed("answer_id", "manifest_id")


def _write_problems(report: Report, result: FetchResult) -> None:
    """Write all errors to a separate Parquet table, and log the count for each reason."""
    errors_dir = ScratchDir(result.problems.sparkSession).path
    result.problems.write.parquet(errors_dir)
    for reason, count in sorted(result.problems.groupBy("reason").count().collect()):
        log.warning(
            "%s: %d times %s, listed in %s", report.name, count, reason, errors_dir
        )
