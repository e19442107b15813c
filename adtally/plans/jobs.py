"""Dry-run jobs that preview a snapshot's loads without writing anything."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import revenue_micros
from adtally.operators.frames import union_reports
from adtally.plans.windows import Run, plan_load_windows
from adtally.reports import REPORTS
from adtally.snapshot import RUN_DAY, Snapshot


def resolve_load_window(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Preview the next run's load window for each report and app.

    ``report_mark`` is the report's highest watermark across all apps. ``mark_ahead`` flags a
    watermark that is ahead of the stored data, in which case a run would skip the missing days.
    """
    snapshot = Snapshot(spark, data_dir)
    join_keys = ["report_name", "appKey"]
    import_log = snapshot.import_log
    report_watermarks = import_log.groupBy("report_name").agg(
        F.max("data_date").alias("report_mark")
    )
    stored_df = union_reports(snapshot.all_stored(), "appKey", "date")
    latest_stored_dates = stored_df.groupBy(*join_keys).agg(
        F.max("date").alias("newest_stored")
    )
    watermark = F.col("mark")
    return (
        plan_load_windows(snapshot.apps.pairs(spark, REPORTS), import_log, Run(run_day))
        .join(report_watermarks, "report_name", "left")
        .join(latest_stored_dates, join_keys, "left")
        .select(
            *join_keys,
            "table_name",
            "mark",
            "report_mark",
            "newest_stored",
            "start_date",
            "end_date",
            F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0)).alias(
                "days"
            ),
            "days_cut",
            F.coalesce(F.col("newest_stored") < watermark, watermark.isNotNull()).alias(
                "mark_ahead"
            ),
        )
    )


def lookup_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the destination table for each report and app, and the revenue that loads would skip.

    ``routing`` is ``routed``, ``unmapped`` (listed, but not in the registry) or ``unlisted``.
    """
    snapshot = Snapshot(spark, data_dir)
    join_keys = ["report_name", "appKey"]
    current_tables = {report: snapshot.current(report) for report in REPORTS}
    stored_summary = (
        union_reports(current_tables, "appKey", "date", "revenue")
        .groupBy(*join_keys)
        .agg(
            F.max("date").alias("newest_date"),
            F.count("*").alias("row_count"),
            revenue_micros(),
        )
    )
    routing = F.when(F.col("table_name").isNull(), "unmapped").otherwise("routed")
    listed_apps = snapshot.apps.pairs(spark, REPORTS).withColumn("routing", routing)
    return (
        listed_apps.join(stored_summary, join_keys, "full")
        .fillna("unlisted", ["routing"])
        .fillna(0)
    )
