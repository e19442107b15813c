"""Plan incremental load windows from per-app watermarks and the platform's lookback limits."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import date_range
from adtally.reports import REPORTS, Report

# Reporting lag: days until the platform's data for a date is stable enough to load.
SETTLING_DAYS = 2


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Run:
    """One run of the loader on ``day``; ``start`` and ``end`` override the windows of all apps.

    Retrying an interrupted run with the same ``id`` gives the same result as an uninterrupted run.
    With ``shared_marks``, an app with no import log entries falls back to the watermark of the
    entries with a null ``appKey``.
    """

    day: date
    start: date | None = None
    end: date | None = None
    started_at: datetime = field(default_factory=utc_now)
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    shared_marks: bool = False

    def __post_init__(self) -> None:
        if self.start and self.start > self.last_day:
            raise ValueError(f"the start {self.start} is after the end {self.last_day}")

    @property
    def last_day(self) -> date:
        return self.end or self.day - timedelta(days=SETTLING_DAYS)

    def earliest_day(self, report: Report) -> date | None:
        """Return the earliest date within the report's lookback limit, or None if it has no limit."""
        if report.lookback_days is None:
            return None
        return self.day - timedelta(days=report.lookback_days)

    def load_id(self, report: Report) -> str:
        return f"{self.id}-{report.name}"


def earliest_day(run: Run) -> Column:
    """Return :meth:`Run.earliest_day` for each row's ``report_name``."""
    report_names = F.array(*(F.lit(report.name) for report in REPORTS))
    earliest_days = F.array(*(F.lit(run.earliest_day(report)) for report in REPORTS))
    return F.map_from_arrays(report_names, earliest_days)[F.col("report_name")]


def get_watermarks(import_log: DataFrame) -> DataFrame:
    """Return the maximum logged date per report and app as ``mark``, so backfills cannot lower it."""
    return import_log.groupBy("report_name", "appKey").agg(
        F.max("data_date").alias("mark")
    )


def plan_load_windows(
    report_apps: DataFrame, import_log: DataFrame, run: Run
) -> DataFrame:
    """Add ``mark``, ``shared_mark``, ``start_date``, ``end_date`` and ``days_cut`` to each
    (report, app) pair.

    The window includes the app's watermark, so the last loaded day is reloaded to pick up
    restatements. An app without a watermark starts on the latest settled day or, with
    ``run.shared_marks``, on the watermark of the entries with a null ``appKey``. ``days_cut`` is the
    number of days trimmed by the lookback limit. A window that starts after its end is empty.
    """
    last_settled_day = run.day - timedelta(days=SETTLING_DAYS)
    fallback_watermark = F.when(F.lit(run.shared_marks), F.col("shared_mark"))
    requested_start = F.coalesce(
        F.lit(run.start), "mark", fallback_watermark, F.lit(last_settled_day)
    )
    start = F.greatest(requested_start, earliest_day(run))
    shared_watermarks = get_watermarks(import_log.filter(F.isnull("appKey")))
    shared_watermarks = shared_watermarks.select(
        "report_name", F.col("mark").alias("shared_mark")
    )
    with_shared_watermarks = report_apps.join(shared_watermarks, "report_name", "left")
    return with_shared_watermarks.join(
        get_watermarks(import_log), ["report_name", "appKey"], "left"
    ).withColumns(
        {
            "start_date": start,
            "end_date": F.lit(run.last_day),
            "days_cut": F.datediff(start, requested_start),
        }
    )


def explode_window_dates(windows: DataFrame) -> DataFrame:
    """Explode each load window into one row per ``date``."""
    days = date_range(F.col("start_date"), F.col("end_date"))
    return windows.withColumn("date", F.explode(days))
