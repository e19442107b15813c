"""Ingestion jobs. Each reads a snapshot directory and builds a warehouse in scratch space."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import day_of, date_range
from adtally.functions.measures import revenue_micros
from adtally.ingest.adoption import ADOPTED, adopt, bootstrap_from_snapshot
from adtally.ingest.drill import run_with_injected_failures
from adtally.ingest.failures import (
    FAILURE_SCHEMA,
    find_failed_responses,
    build_failure_messages,
)
from adtally.ingest.loader import Loader
from adtally.operators.frames import union_by_name, union_reports
from adtally.plans.windows import (
    Run,
    plan_load_windows,
    get_watermarks,
    explode_window_dates,
)
from adtally.reports import IMPRESSIONS, REPORTS, STATS, USERS, Report
from adtally.session import map_concurrently, create_local_dataframe, run_concurrently
from adtally.snapshot import RUN_DAY, Snapshot
from adtally.storage.journal import Journal, compute_batch_totals
from adtally.storage.scratch import ScratchDir, materialize
from adtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_APP_KEYS = ["report_name", "appKey"]


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Incrementally load all reports for every listed app; return results with table totals."""
    loader = _create_bootstrapped_loader(spark, data_dir, REPORTS)
    loads = loader.run(Run(run_day, start, end))
    return (
        loads.select(
            *_REPORT_APP_KEYS,
            "start_date",
            "end_date",
            "status",
            "rows_imported",
            "data_date",
        )
        .join(
            _summarise_destinations(loader.warehouse, REPORTS), _REPORT_APP_KEYS, "left"
        )
        .fillna(0)
    )


def preview_next_load(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Preview the rows the next run would insert, update or move, and the impact on revenue."""
    return (
        _create_bootstrapped_loader(spark, data_dir, REPORTS)
        .preview(Run(run_day))
        .changes
    )


def ingest_stats_report(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Incrementally load the stats report and return the listed apps' destination rows."""
    return _ingest_report(spark, data_dir, STATS, run_day)


def ingest_impression_report(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Incrementally load the impression report and return the listed apps' destination rows."""
    return _ingest_report(spark, data_dir, IMPRESSIONS, run_day)


def ingest_user_report(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Incrementally load the user report and return the listed apps' destination rows."""
    return _ingest_report(spark, data_dir, USERS, run_day)


def strict_ingest_run(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Load in report and app order, stopping at the first failure; earlier loads stay committed."""
    loader = _create_bootstrapped_loader(spark, data_dir, REPORTS)
    loads = loader.run(Run(run_day), strict=True)
    report_names = F.lit([report.name for report in REPORTS])
    report_index = F.array_position(report_names, F.col("report_name")) - 1
    app_number = F.row_number().over(
        Window.partitionBy("report_name").orderBy("appKey")
    )
    load_order = (report_index * len(loader.apps.listed) + app_number).cast("int")
    return (
        loads.withColumn("load_order", load_order)
        .join(get_watermarks(loader.warehouse.log.read()), _REPORT_APP_KEYS, "left")
        .join(
            _summarise_destinations(loader.warehouse, REPORTS), _REPORT_APP_KEYS, "left"
        )
        .select(
            "load_order",
            *_REPORT_APP_KEYS,
            "status",
            "rows_imported",
            "mark",
            "table_rows",
        )
        .fillna(0)
    )


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    start: date = date(2024, 2, 20),
    end: date = date(2024, 2, 22),
) -> DataFrame:
    """Backfill a date range regardless of watermarks and return each requested day's status."""
    run = Run(run_day, start, end)
    loader = _create_bootstrapped_loader(spark, data_dir, REPORTS)
    day = F.col("date")
    rows_imported = F.col("daily_rows")[day]
    status = (
        F.when(day < F.col("start_date"), "cut")
        .when(F.col("status") == "failed", "failed")
        .otherwise("done")
    )
    return (
        loader.run(run)
        .filter(F.col("table_name").isNotNull())
        .withColumn("date", F.explode(date_range(F.lit(start), F.lit(end))))
        .select(
            *_REPORT_APP_KEYS,
            day,
            status.alias("status"),
            rows_imported.alias("rows_imported"),
        )
        .join(
            _summarise_destinations(loader.warehouse, REPORTS, "date"),
            [*_REPORT_APP_KEYS, "date"],
            "left",
        )
        .join(get_watermarks(loader.warehouse.log.read()), _REPORT_APP_KEYS, "left")
        .fillna(0)
    )


def first_run_bootstrap(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Load an empty warehouse at noon and return the new log with each app's stored row count."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    run = Run(run_day, started_at=datetime.combine(run_day, time(12)))
    Loader(warehouse, snapshot.feed_for(warehouse), snapshot.apps).run(run)
    entries = warehouse.log.read().drop("load_id")
    return entries.join(
        _summarise_destinations(warehouse, REPORTS, "table_name"), _REPORT_APP_KEYS
    ).select(*entries.columns, "table_name", F.col("table_rows").alias("kept_rows"))


def restart_after_stop(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run the impression load with injected failures and summarise the resulting tables and log."""
    loader = _create_bootstrapped_loader(spark, data_dir, [IMPRESSIONS])
    run = Run(run_day)
    run_with_injected_failures(loader, run, [IMPRESSIONS])
    entries = loader.warehouse.log.read()
    is_new = F.col("load_id") != ADOPTED
    log_summary = entries.groupBy(*_REPORT_APP_KEYS).agg(
        F.count_if(is_new).alias("new_log_entries"),
        F.sum(F.when(is_new, F.col("rows_imported"))).alias("rows_imported"),
        F.max("data_date").alias("mark"),
    )
    daily_totals = loader.apps.only_listed(
        _summarise_destinations(loader.warehouse, [IMPRESSIONS], "date")
    )
    return (
        daily_totals.join(log_summary, _REPORT_APP_KEYS, "left")
        .drop("report_name")
        .fillna(0)
    )


def consecutive_daily_runs(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, runs: int = 3
) -> DataFrame:
    """Incrementally load the user report on consecutive days, ending on ``run_day``."""
    loader = _create_bootstrapped_loader(spark, data_dir, [USERS])
    results = []
    for day in (
        run_day - timedelta(days=days_ago) for days_ago in reversed(range(runs))
    ):
        loads = loader.run(Run(day), [USERS]).filter(F.col("table_name").isNotNull())
        totals = materialize(
            _summarise_destinations(loader.warehouse, [USERS]).drop("revenue_micros")
        )
        results.append(
            loads.join(totals, _REPORT_APP_KEYS, "left").withColumn(
                "run_day", F.lit(day)
            )
        )
    window_cols = ["run_day", "appKey", "start_date", "end_date"]
    result_cols = ["status", "rows_imported", "data_date", "table_rows"]
    return union_by_name(results).select(*window_cols, *result_cols).fillna(0)


def load_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route one stats batch for all apps to their destination tables and log per-app totals."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    for app in snapshot.apps.unmapped(STATS):
        log.error("%s of app %s has no destination in the registry", STATS.name, app)
    batch = snapshot.apps.route(snapshot.stored(STATS), STATS)
    warehouse.create(STATS, snapshot.apps.table_names(STATS))
    warehouse.load("batch", STATS, batch)
    stored_totals = _summarise_destinations(warehouse, [STATS]).withColumnRenamed(
        "table_rows", "kept_rows"
    )
    return (
        snapshot.apps.mapped(spark, STATS)
        .join(compute_batch_totals(batch), "appKey", "left")
        .join(stored_totals.drop("report_name"), "appKey", "left")
        .withColumn(
            "table_rows", F.sum("kept_rows").over(Window.partitionBy("table_name"))
        )
        .fillna(0)
    )


def load_named_tables(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Load the stored rows in two batches into tables of a new database and query them by name.

    Returns each destination's daily totals after each load; an empty table gets a row of zeros.
    """
    snapshot = Snapshot(spark, data_dir)
    apps, scratch = snapshot.apps, ScratchDir(spark)
    warehouse = Warehouse(spark, scratch.path, database=scratch.name.replace("-", "_"))
    sql_args = {"name": warehouse.database, "path": scratch.path}
    spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :path", args=sql_args)
    in_first_batch = day_of("import_time") < second_load_from

    def load_in_two_batches(report: Report) -> DataFrame:
        df = snapshot.versions(report)
        table_names = apps.table_names(report)
        summaries = []
        apps.report_left_out(df, report)
        for load_no, batch in enumerate(
            [df.filter(in_first_batch), df.filter(~in_first_batch)], start=1
        ):
            warehouse.create(report, table_names)
            warehouse.load(
                f"load-{load_no}-{report.name}", report, apps.route(batch, report)
            )
            daily_totals = _summarise_named_tables(
                warehouse, report, sorted(table_names)
            )
            summaries.append(
                materialize(daily_totals.select(F.lit(load_no).alias("load_no"), "*"))
            )
        return union_by_name(summaries)

    return union_by_name(map_concurrently(spark, load_in_two_batches, REPORTS))


def resume_from_shared_log(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Migrate a log without app keys, resume from its shared watermarks and report skipped days."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    bootstrap_from_snapshot(snapshot, warehouse)
    snapshot.import_log.drop("appKey").write.parquet(warehouse.log.folder(ADOPTED))
    daily_totals = _summarise_destinations(warehouse, REPORTS, "date")
    latest_dates = materialize(
        daily_totals.groupBy(*_REPORT_APP_KEYS).agg(F.max("date").alias("newest"))
    )

    loader = Loader(warehouse, snapshot.feed_for(warehouse), snapshot.apps)
    loads = loader.run(Run(run_day, shared_marks=True)).filter(
        F.col("table_name").isNotNull()
    )
    gap_days = F.datediff("start_date", "newest") - 1
    skipped_days = F.when(gap_days < 0, 0).otherwise(gap_days)
    loads = loads.join(latest_dates, _REPORT_APP_KEYS, "left").withColumn(
        "skipped_days", skipped_days
    )
    for row in (
        loads.filter(F.col("skipped_days") > 0)
        .select(*_REPORT_APP_KEYS, "skipped_days")
        .collect()
    ):
        log.warning("%s of app %s skips %d days before the shared mark", *row)
    return (
        loads.select(
            *_REPORT_APP_KEYS,
            "start_date",
            "status",
            "rows_imported",
            "data_date",
            "skipped_days",
        )
        .join(_summarise_destinations(warehouse, REPORTS), _REPORT_APP_KEYS, "left")
        .fillna(0, ["table_rows", "revenue_micros"])
    )


def explain_failed_loads(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    target: str | None = None,
) -> DataFrame:
    """Record every response that would fail an app's next load, with the platform's error."""
    snapshot = Snapshot(spark, data_dir)
    run = Run(run_day)
    mapped_apps = snapshot.apps.pairs(spark, REPORTS).filter(
        F.col("table_name").isNotNull()
    )
    window_dates = explode_window_dates(
        plan_load_windows(mapped_apps, snapshot.import_log, run)
    )
    journal = Journal(spark, target or ScratchDir(spark).path, FAILURE_SCHEMA)
    with ScratchDir(spark) as scratch:

        def find_report_failures(report: Report) -> DataFrame:
            requests = window_dates.filter(F.col("report_name") == report.name).select(
                "appKey", "date"
            )
            responses = snapshot.responses if report is STATS else snapshot.manifests
            bodies = responses.select(
                F.col(responses.columns[0]).alias("answer_id"), "body"
            )
            fetched = snapshot.feed.fetch(report, requests, scratch)
            failures = find_failed_responses(fetched, requests, bodies)
            return failures.withColumn("report_name", F.lit(report.name))

        journal.record(
            run.id,
            union_by_name(map_concurrently(spark, find_report_failures, REPORTS)),
        )
    recorded_failures = (
        journal.read().filter(F.col("load_id") == run.id).drop("load_id")
    )
    for failure in sorted(build_failure_messages(recorded_failures).collect()):
        log.error("%s of app %s fails on %s", *failure)
    return recorded_failures


def _summarise_named_tables(
    warehouse: Warehouse, report: Report, table_names: Sequence[str]
) -> DataFrame:
    """Aggregate row counts, app counts and revenue per table and day, reading via the catalog."""
    spark = warehouse.spark
    tables = [
        spark.table(warehouse.catalog_name(report, name)).withColumn(
            "table_name", F.lit(name)
        )
        for name in table_names
    ]
    df = union_by_name([warehouse.destinations(report).read([]), *tables])
    daily_totals = df.groupBy("table_name", "date").agg(
        F.count("*").alias("table_rows"),
        F.count_distinct("appKey").alias("apps"),
        revenue_micros(),
    )
    pairs = [(report.name, name) for name in table_names]
    destinations = create_local_dataframe(
        spark, pairs, "report_name string, table_name string"
    )
    summary = destinations.join(daily_totals, "table_name", "left")
    return summary.select("report_name", *daily_totals.columns).fillna(0)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, ScratchDir(spark).path)


def _create_bootstrapped_loader(
    spark: SparkSession, data_dir: str, reports: Sequence[Report]
) -> Loader:
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    feed = snapshot.feed_for(warehouse)
    run_concurrently(
        spark,
        lambda: adopt(snapshot, warehouse, reports),
        lambda: feed.refresh(reports),
    )
    return Loader(warehouse, feed, snapshot.apps)


def _ingest_report(
    spark: SparkSession, data_dir: str, report: Report, run_day: date
) -> DataFrame:
    loader = _create_bootstrapped_loader(spark, data_dir, [report])
    loader.run(Run(run_day), [report])
    return loader.apps.only_listed(loader.warehouse.destinations(report).read())


def _summarise_destinations(
    warehouse: Warehouse, reports: Sequence[Report], *group_cols: str
) -> DataFrame:
    """Aggregate destination row counts and revenue by report, app and ``group_cols``."""
    destinations = [warehouse.destinations(report) for report in reports]
    tables = map_concurrently(warehouse.spark, lambda table: table.read(), destinations)
    df = union_reports(
        dict(zip(reports, tables, strict=True)), "appKey", *group_cols, "revenue"
    )
    return df.groupBy(*_REPORT_APP_KEYS, *group_cols).agg(
        F.count("*").alias("table_rows"), revenue_micros()
    )
