"""Batch loader: plan windows from the import log, fetch, validate, upsert, then write the log."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adtally.operators.frames import union_by_name
from adtally.plans.apps import AppConfig
from adtally.plans.windows import Run, plan_load_windows, explode_window_dates
from adtally.reports import REPORTS, Report
from adtally.session import map_concurrently, create_local_dataframe, run_concurrently
from adtally.sources.fetched import Feed, FetchResult
from adtally.storage.journal import build_log_entries
from adtally.storage.scratch import ScratchDir
from adtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class Load(NamedTuple):
    """The plan and result of loading one report for one app.

    The final ``status`` is ``loaded``, ``empty`` (no rows in the window), ``failed`` (a day in the
    window is invalid), ``unmapped`` (no destination) or ``skipped`` (a strict run aborted earlier).
    A failed load has a ``cause``, and ``said`` holds the platform's HTTP status and error message.
    """

    report_name: str
    appKey: str
    table_name: str | None
    start_date: date
    end_date: date
    days_cut: int
    status: str = "skipped"
    cause: str | None = None
    said: str | None = None
    rows_imported: int = 0
    data_date: date | None = None
    daily_rows: dict[date, int] | None = None


_LOAD_SCHEMA = (
    "report_name string, appKey string, table_name string, start_date date, end_date date, "
    "days_cut int, status string, cause string, said string, rows_imported bigint, "
    "data_date date, daily_rows map<date, bigint>"
)


class LoadPreview(NamedTuple):
    """Dry-run result: the expected outcome of each :class:`Load` and its changes per day."""

    loads: DataFrame
    changes: DataFrame


@dataclass(frozen=True)
class Loader:
    """Loads report data for ``apps`` from ``feed`` into ``warehouse``.

    All apps of a report are loaded by the same Spark jobs; only one summary row per app is
    collected to the driver. An app's batch is written in full or not at all, and is logged only
    after it is published, so a run interrupted at any point can safely be restarted.
    """

    warehouse: Warehouse
    feed: Feed
    apps: AppConfig

    def run(
        self, run: Run, reports: Sequence[Report] = REPORTS, strict: bool = False
    ) -> DataFrame:
        """Load the reports and return one :class:`Load` row per report and listed app.

        By default, failures are isolated per app. A ``strict`` run processes the reports in order
        and the apps by key, and aborts at the first load that is invalid or unmapped.
        """
        return self._by_report(run, reports, strict, partial(self._load, run))

    def preview(
        self, run: Run, reports: Sequence[Report] = REPORTS, strict: bool = False
    ) -> LoadPreview:
        """Fetch and validate as :meth:`run` does, without modifying any table or the import log."""
        changes = []

        def preview_report(
            report: Report, planned: list[Load], strict: bool
        ) -> list[Load]:
            with ScratchDir(self.warehouse.spark) as scratch:
                fetched, loads = self._fetch(report, planned, scratch, strict)
                batch = _build_valid_batch(fetched, self._frame(loads))
                daily_changes = self.warehouse.destinations(report).upsert_and_count(
                    batch, dry_run=True
                )
            changes.append(
                daily_changes.select(F.lit(report.name).alias("report_name"), "*")
            )
            return loads

        return LoadPreview(
            self._by_report(run, reports, strict, preview_report),
            union_by_name(changes),
        )

    def _by_report(
        self,
        run: Run,
        reports: Sequence[Report],
        strict: bool,
        load_fn: Callable[[Report, list[Load], bool], list[Load]],
    ) -> DataFrame:
        planned = self._plan(run, reports)
        if strict:
            results: list[Load] = []
            for report in reports:
                has_failed = any(load.status == "failed" for load in results)
                results += (
                    planned[report]
                    if has_failed
                    else load_fn(report, planned[report], True)
                )
        else:
            loads_by_report = map_concurrently(
                self.warehouse.spark, lambda r: load_fn(r, planned[r], False), reports
            )
            results = [load for loads in loads_by_report for load in loads]
        for load in results:
            _log_load_result(load)
        return self._frame(results)

    def _plan(self, run: Run, reports: Sequence[Report]) -> dict[Report, list[Load]]:
        # A restarted run must not resume from log entries written by its own earlier attempts.
        is_current_run = F.col("load_id").isin(
            [run.load_id(report) for report in reports]
        )
        history = self.warehouse.log.read().filter(~is_current_run)
        windows = plan_load_windows(
            self.apps.pairs(self.warehouse.spark, reports), history, run
        )
        rows = windows.collect()
        _warn_on_shared_watermarks(rows, run)
        loads = sorted(Load(*(row[name] for name in Load._fields[:6])) for row in rows)
        return {
            r: [load for load in loads if load.report_name == r.name] for r in reports
        }

    def _load(
        self, run: Run, report: Report, planned: list[Load], strict: bool
    ) -> list[Load]:
        destinations = self.warehouse.destinations(report)
        load_id = run.load_id(report)
        destinations.recover()
        with ScratchDir(self.warehouse.spark) as scratch:
            fetched, loads = self._fetch(report, planned, scratch, strict)
            loads_df = self._frame(loads)
            partition_keys = [
                (load.table_name, day)
                for load in loads
                for day in load.daily_rows or ()
            ]
            partitions = set(map(destinations.partition_name, partition_keys))
            batch = _build_valid_batch(fetched, loads_df)
            _, was_written = run_concurrently(
                self.warehouse.spark,
                lambda: self.warehouse.set_aside(load_id, report, fetched.problems),
                lambda: self.warehouse.upsert(
                    load_id, report, batch, partitions, resumable=True
                ),
            )
            if was_written:
                self.warehouse.log.record(
                    load_id, build_log_entries(loads_df, report, run.started_at)
                )
        return loads

    def _fetch(
        self, report: Report, planned: list[Load], scratch: ScratchDir, strict: bool
    ) -> tuple[FetchResult, list[Load]]:
        mapped_loads = [load for load in planned if load.table_name is not None]
        requests = explode_window_dates(self._frame(mapped_loads)).select(
            "appKey", "date"
        )
        fetched = self.feed.fetch(report, requests, scratch)
        return fetched, _validate_loads(
            planned, _summarise_fetched(fetched, requests), strict
        )

    def _frame(self, loads: Sequence[Load]) -> DataFrame:
        return create_local_dataframe(self.warehouse.spark, loads, _LOAD_SCHEMA)


def _summarise_fetched(fetched: FetchResult, requests: DataFrame) -> dict[str, Row]:
    """Return daily row counts and the first error per app with rows or errors in its window."""
    day = F.col("date")
    row_count = F.col("count")
    cause = F.concat(day.cast("string"), F.lit(": "), "cause")
    daily_counts = fetched.rows_for(requests).groupBy("appKey", "date").count()
    daily_results = union_by_name([daily_counts, fetched.spoiled(requests)])
    summaries = daily_results.groupBy("appKey").agg(
        F.map_from_entries(
            F.collect_list(F.when(row_count > 0, F.struct(day, row_count)))
        ).alias("days"),
        F.min(cause).alias("cause"),
        F.min_by("said", cause).alias("said"),
    )
    return {row.appKey: row for row in summaries.collect()}


def _validate_loads(
    planned: list[Load], summaries: dict[str, Row], strict: bool
) -> list[Load]:
    """Determine the status of every load before any of them is written."""
    results = []
    for index, load in enumerate(planned):
        summary = summaries.get(load.appKey)
        if load.table_name is None:
            load = load._replace(
                status="unmapped", cause="no destination in the registry"
            )
        elif summary is None:
            load = load._replace(status="empty")
        elif summary.cause:
            load = load._replace(
                status="failed", cause=summary.cause, said=summary.said
            )
        else:
            load = load._replace(
                status="loaded",
                rows_imported=sum(summary.days.values()),
                data_date=max(summary.days),
                daily_rows=summary.days,
            )
        if strict and load.cause:
            return [*results, load._replace(status="failed"), *planned[index + 1 :]]
        results.append(load)
    return results


def _build_valid_batch(fetched: FetchResult, loads: DataFrame) -> DataFrame:
    """Return rows within the windows of loads that passed validation, with their ``table_name``."""
    in_window = F.col("date").between(F.col("start_date"), F.col("end_date"))
    return fetched.rows.join(
        loads.filter(F.col("status") == "loaded"), "appKey"
    ).filter(in_window)


def _warn_on_shared_watermarks(windows: list[Row], run: Run) -> None:
    app_counts = Counter(
        (row.report_name, row.shared_mark)
        for row in windows
        if row.shared_mark and row.table_name and not row.mark and not run.start
    )
    action = (
        "resume there" if run.shared_marks else "ignore them, as shared marks are off"
    )
    for (report_name, watermark), app_count in sorted(app_counts.items()):
        log.warning(
            "%s: the log has entries up to %s that name no app; %d apps without a mark of their "
            "own %s, and may skip days",
            *(report_name, watermark, app_count, action),
        )


def _log_load_result(load: Load) -> None:
    prefix = f"{load.report_name} of app {load.appKey}"
    if load.days_cut:
        log.warning("%s: the lookback limit cut %d days", prefix, load.days_cut)
    if load.cause:
        platform_error = f" ({load.said})" if load.said else ""
        log.error("%s %s: %s%s", prefix, load.status, load.cause, platform_error)
    else:
        log.info("%s %s: %d rows", prefix, load.status, load.rows_imported)
