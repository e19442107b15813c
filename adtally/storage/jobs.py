"""Table maintenance jobs. Each job runs on a copy of a snapshot's rows in scratch storage."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.dates import day_of, week_start
from adtally.functions.measures import micros, revenue_micros, total, sum_columns
from adtally.operators.frames import join_null_safe, union_by_name
from adtally.operators.versions import build_key_date_filter
from adtally.plans.windows import get_watermarks, utc_now
from adtally.reports import DETAIL_REPORTS, IMPRESSIONS, REPORTS, STATS, USERS, Report
from adtally.session import map_concurrently, create_local_dataframe
from adtally.snapshot import Snapshot
from adtally.storage.history import BatchHistory, in_time_range
from adtally.storage.journal import ImportLog, build_log_entries, infer_past_loads
from adtally.storage.report_table import ReportTable
from adtally.storage.rollup import DailyRollup
from adtally.storage.scratch import ScratchDir, materialize
from adtally.storage.withholding import get_latest_rulings, quarantine_devices

_BATCH_FROM = date(2024, 3, 1)
_REPLAY_STEP_SCHEMA = (
    "load_week date, appKey string, rows_imported bigint, inserted_keys bigint, "
    "replaced_keys bigint, change_micros bigint"
)


def dedup_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stats table in place, keeping the latest version of each row."""
    return _deduplicate_table(spark, data_dir, STATS)


def dedup_latest_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the impression table in place, keeping each impression in one date partition."""
    return _deduplicate_table(spark, data_dir, IMPRESSIONS)


def dedup_latest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the user table in place, keeping the latest version of each row."""
    return _deduplicate_table(spark, data_dir, USERS)


def upsert_touched_days(
    spark: SparkSession, data_dir: str, batch_from: date = _BATCH_FROM
) -> DataFrame:
    """Upsert the impressions imported on or after ``batch_from`` into a table of earlier imports,
    and return change metrics per app and date."""
    versions_df = Snapshot(spark, data_dir).versions(IMPRESSIONS)
    in_batch = day_of("import_time") >= batch_from
    table = ReportTable(spark, ScratchDir(spark).path, IMPRESSIONS)
    table.upsert(versions_df.filter(~in_batch))
    group_cols = ["appKey", "date"]
    before_df = materialize(
        table.read().groupBy(*group_cols).agg(F.count("*").alias("rows_before"))
    )
    changes_df = table.upsert_and_count(versions_df.filter(in_batch))
    after_df = (
        table.read()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("rows_after"), revenue_micros())
    )
    change_cols = ["inserted", "replaced", "moved_in", "moved_out"]
    agg_exprs = sum_columns("rows_before", *change_cols, "rows_after", "revenue_micros")
    return (
        union_by_name([before_df, changes_df, after_df])
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def replay_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user table by upserting its past loads week by week, recording each step."""
    versions_df = Snapshot(spark, data_dir).versions(USERS)
    work_dir = ScratchDir(spark).path
    table = ReportTable(spark, f"{work_dir}/table", USERS)
    import_log = ImportLog(spark, f"{work_dir}/import_log")
    step_dfs = [create_local_dataframe(spark, [], _REPLAY_STEP_SCHEMA)]
    with ScratchDir(spark) as scratch:
        # Partition by week once so each step scans only its batch instead of the full history.
        with_week_df = versions_df.withColumn(
            "load_week", week_start(day_of("import_time"))
        )
        with_week_df.write.partitionBy("load_week").parquet(scratch.path)
        batches_df = spark.read.schema(with_week_df.schema).parquet(scratch.path)
        for (week,) in sorted(batches_df.select("load_week").distinct().collect()):
            step_df = _replay_batch(
                table, batches_df.filter(F.col("load_week") == week)
            )
            import_log.record(
                f"replay-{week}", build_log_entries(step_df, USERS, utc_now())
            )
            step_dfs.append(step_df.withColumn("load_week", F.lit(week)))
    cumulative_window = Window.partitionBy("appKey").orderBy("load_week")
    return union_by_name(step_dfs).select(
        "load_week",
        "appKey",
        "rows_imported",
        "inserted_keys",
        "replaced_keys",
        F.sum("inserted_keys").over(cumulative_window).alias("table_rows"),
        F.sum("change_micros").over(cumulative_window).alias("revenue_micros"),
    )


def refresh_daily_rollup(
    spark: SparkSession, data_dir: str, batch_from: date = _BATCH_FROM
) -> DataFrame:
    """Build a daily rollup of the stats imported before ``batch_from``, refresh it with the
    remaining rows, and return it with the pre-refresh revenue for comparison."""
    versions_df = Snapshot(spark, data_dir).versions(STATS)
    in_batch = day_of("import_time") >= batch_from
    group_cols = ["date", "appKey", "providerName"]
    rollup = DailyRollup(
        spark,
        ScratchDir(spark).path,
        STATS,
        lambda df: df.groupBy(*group_cols).agg(
            *sum_columns("impressions"), revenue_micros()
        ),
    )
    rollup.apply(versions_df.filter(~in_batch))
    previous_df = materialize(
        rollup.summary.read().select(
            *group_cols, F.col("revenue_micros").alias("previous_micros")
        )
    )
    batch_df = versions_df.filter(in_batch)
    rollup.apply(batch_df)
    refreshed_keys_df = batch_df.select(
        "date", "appKey", F.lit(True).alias("refreshed")
    ).distinct()
    comparison_df = join_null_safe(
        rollup.summary.read(), previous_df, group_cols, "left"
    )
    return join_null_safe(
        comparison_df, refreshed_keys_df, ["date", "appKey"], "left"
    ).fillna(False)


def rebuild_import_log(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Infer past loads from the stored rows and write a log with the missing entries backfilled."""
    snapshot = Snapshot(spark, data_dir)
    versions_by_report = {report: snapshot.versions(report) for report in REPORTS}
    loads_df = materialize(infer_past_loads(versions_by_report, snapshot.import_log))
    rebuilt_log_df = union_by_name(
        [snapshot.import_log, loads_df.filter(~F.col("logged"))]
    )
    ImportLog(spark, output_path or ScratchDir(spark).path).record(
        "rebuilt", rebuilt_log_df
    )
    return loads_df


def rollback_load(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 3, 2),
) -> DataFrame:
    """Roll back the loads in ``[start, end)`` and return daily totals before and after.

    ``removed`` counts deleted keys, ``restored`` counts keys reverted to an earlier version, and
    ``mark`` is the watermark from which the app's next load will resume.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = ScratchDir(spark).path
    import_log = ImportLog(spark, f"{work_dir}/import_log")
    import_log.record("stored", snapshot.import_log)
    import_log.withdraw(in_time_range("import_date", start, end))

    def rollback_report(report: Report) -> DataFrame:
        table = ReportTable(spark, f"{work_dir}/{report.name}", report)
        history = BatchHistory(table, f"{work_dir}/history/{report.name}")
        history.record("stored", snapshot.versions(report))
        table.upsert(snapshot.versions(report))
        totals_before_df = materialize(
            _aggregate_daily_totals(table.read(), "rows_before", "micros_before")
        )
        rolled_back_df = materialize(
            table.read().filter(in_time_range("import_time", start, end))
        )
        history.undo(start, end)

        after_df = table.read()
        join_keys = list(report.key)
        candidates_df = after_df.filter(build_key_date_filter(rolled_back_df, report))
        removed_df = join_null_safe(
            rolled_back_df, candidates_df.select(*join_keys), join_keys, "left_anti"
        )
        restored_df = join_null_safe(
            candidates_df, rolled_back_df.select(*join_keys), join_keys, "left_semi"
        )
        metric_dfs = [
            totals_before_df,
            _aggregate_daily_totals(after_df, "rows_after", "micros_after"),
            removed_df.select("appKey", "date", F.lit(1).alias("removed")),
            restored_df.select("appKey", "date", F.lit(1).alias("restored")),
        ]
        return union_by_name(metric_dfs).withColumn("report_name", F.lit(report.name))

    count_cols = ("rows_before", "rows_after", "removed", "restored")
    agg_exprs = sum_columns(*count_cols, "micros_before", "micros_after")
    daily_groups = union_by_name(
        map_concurrently(spark, rollback_report, REPORTS)
    ).groupBy("report_name", "appKey", "date")
    return daily_groups.agg(*agg_exprs).join(
        get_watermarks(import_log.read()), ["report_name", "appKey"], "left"
    )


def withhold_invalid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid devices' rows from both detail tables; return kept and withheld totals."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = ScratchDir(spark).path
    invalid_devices_df = get_latest_rulings(snapshot.reviews).filter(
        F.col("ruling") == "invalid"
    )

    def quarantine_and_summarize(report: Report) -> DataFrame:
        table = ReportTable(spark, f"{work_dir}/{report.name}", report)
        quarantine_table = ReportTable(
            spark, f"{work_dir}/withheld/{report.name}", report
        )
        table.upsert(snapshot.stored(report))
        quarantine_devices(table, quarantine_table, invalid_devices_df)
        valid_totals_df = _aggregate_daily_totals(
            table.read(), "kept_rows", "kept_micros", "ad_network"
        )
        device_totals_df = _aggregate_daily_totals(
            quarantine_table.read(),
            "withheld_rows",
            "withheld_micros",
            "ad_network",
            "advertising_id",
        )
        report_totals_df = union_by_name(
            [valid_totals_df, device_totals_df.withColumn("withheld_devices", F.lit(1))]
        )
        return report_totals_df.withColumn("report_name", F.lit(report.name))

    withheld_cols = ("withheld_rows", "withheld_micros", "withheld_devices")
    agg_exprs = sum_columns("kept_rows", "kept_micros", *withheld_cols)
    totals_df = union_by_name(
        map_concurrently(spark, quarantine_and_summarize, DETAIL_REPORTS)
    )
    return totals_df.groupBy("report_name", "appKey", "date", "ad_network").agg(
        *agg_exprs
    )


def _aggregate_daily_totals(
    df: DataFrame, count_alias: str, micros_alias: str, *group_cols: str
) -> DataFrame:
    agg_exprs = [F.count("*").alias(count_alias), total(micros()).alias(micros_alias)]
    return df.groupBy("appKey", "date", *group_cols).agg(*agg_exprs)


def _replay_batch(table: ReportTable, batch: DataFrame) -> DataFrame:
    """Upsert a batch and return its change metrics per app."""
    changes_df = table.upsert_and_count(batch)
    return changes_df.groupBy("appKey").agg(
        F.max("date").alias("data_date"),
        F.sum("inserted").alias("inserted_keys"),
        F.sum("matched").alias("replaced_keys"),
        *sum_columns("rows_imported", "change_micros"),
    )


def _deduplicate_table(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    table = ReportTable(spark, ScratchDir(spark).path, report)
    table.append(Snapshot(spark, data_dir).stored(report))
    table.deduplicate()
    return table.read()
