"""Built-in audit jobs that run against a snapshot directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.audits import coverage, feed, history, reconcile
from adtally.operators.frames import union_by_name
from adtally.plans.windows import Run, earliest_day, explode_window_dates
from adtally.reports import DETAIL_REPORTS, IMPRESSIONS, REPORTS, STATS, USERS
from adtally.snapshot import ROW_TABLES, RUN_DAY, Snapshot
from adtally.storage.scratch import ScratchDir

_CLOSING_TIMESTAMPS = (
    datetime(2024, 2, 1),
    datetime(2024, 2, 15),
    datetime(2024, 3, 1),
)


def rows_pulled_per_app_day(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """List every detail request in the lookback window with the number of rows pulled."""
    snapshot = Snapshot(spark, data_dir)
    run = Run(run_day)
    windows = snapshot.apps.pairs(spark, DETAIL_REPORTS).withColumns(
        {"start_date": earliest_day(run), "end_date": F.lit(run.last_day)}
    )
    return feed.rows_pulled(
        explode_window_dates(windows), snapshot.manifests, snapshot.files
    )


def days_to_refetch(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """List detail report dates whose latest pull is invalid, with the days left to refetch them."""
    snapshot = Snapshot(spark, data_dir)
    return feed.find_days_to_refetch(snapshot.manifests, snapshot.files, Run(run_day))


def detect_error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platform responses that must fail a load, with the failure reason."""
    snapshot = Snapshot(spark, data_dir)
    return feed.find_error_responses(snapshot.responses, snapshot.manifests)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Write the CSV lines that would fail a load to a new quarantine table, and return it."""
    quarantine = quarantine or ScratchDir(spark).path
    malformed_lines = feed.find_malformed_lines(Snapshot(spark, data_dir).files)
    malformed_lines.write.parquet(quarantine)
    return spark.read.schema(malformed_lines.schema).parquet(quarantine)


def manifest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manifests with downloads to find missing files, orphans and duplicate listings."""
    snapshot = Snapshot(spark, data_dir)
    return feed.reconcile_manifest_files(snapshot.manifests, snapshot.files)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header variants in the platform's CSV files to detect schema drift."""
    snapshot = Snapshot(spark, data_dir)
    return feed.audit_csv_headers(snapshot.manifests, snapshot.files)


def stats_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and JSON types in stats responses to detect schema drift."""
    return feed.profile_json_fields(Snapshot(spark, data_dir).responses)


def stats_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stats row's versions with their validity periods."""
    return history.build_version_history(Snapshot(spark, data_dir).versions(STATS))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later pulls changed each network's first reported revenue."""
    return history.restatement_impact(Snapshot(spark, data_dir).versions(USERS))


def revenue_as_known_at(
    spark: SparkSession,
    data_dir: str,
    closings: Sequence[datetime] = _CLOSING_TIMESTAMPS,
) -> DataFrame:
    """Reconstruct daily revenue as of past closing times."""
    return history.revenue_as_known_at(
        Snapshot(spark, data_dir).versions(IMPRESSIONS), closings
    )


def vanished_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user rows that were deleted at the source but are retained by upserts."""
    return history.vanished_keys(Snapshot(spark, data_dir).versions(USERS))


def rename_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue that is double-counted because an app or instance was renamed between pulls."""
    return history.find_rename_double_counts(Snapshot(spark, data_dir).versions(STATS))


def collapsed_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rows and revenue lost by deduplicating impressions within a pull."""
    return history.collapsed_impressions(
        Snapshot(spark, data_dir).versions(IMPRESSIONS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between an impression and its first import."""
    return history.compute_ingestion_lag(
        Snapshot(spark, data_dir).versions(IMPRESSIONS)
    )


def ratio_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stats rows whose reported rates are inconsistent with their counts."""
    return reconcile.find_inconsistent_rates(Snapshot(spark, data_dir).current(STATS))


def reconcile_three_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare impressions and revenue across the three reports per app, day and network."""
    current = Snapshot(spark, data_dir).current
    return reconcile.reconcile_reports(
        current(STATS), current(IMPRESSIONS), current(USERS)
    )


def reconcile_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List device-level mismatches between the user and impression reports."""
    current = Snapshot(spark, data_dir).current
    return reconcile.find_device_mismatches(current(IMPRESSIONS), current(USERS))


def missing_day_gaps(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Find date gaps in each configured app's tables and count the days available for backfill."""
    snapshot = Snapshot(spark, data_dir)
    pairs = snapshot.apps.pairs(spark, REPORTS)
    return coverage.find_missing_days(snapshot.all_stored(), pairs, Run(run_day))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three stored reports."""
    return union_by_name(
        coverage.profile_columns(df).select(
            F.lit(ROW_TABLES[report]).alias("table_name"), "*"
        )
        for report, df in Snapshot(spark, data_dir).all_stored().items()
    )
