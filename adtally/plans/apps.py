"""The apps to load and their destination tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.reports import Report
from adtally.session import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppConfig:
    """A publisher's app configuration. Its size depends on the app count, not the data volume.

    ``listed`` holds the apps to load. ``tables`` maps an app and a report name to a destination
    table; several apps may share one.
    """

    listed: frozenset[str]
    tables: Mapping[tuple[str, str], str]

    @classmethod
    def from_tables(cls, app_list: DataFrame, app_registry: DataFrame) -> AppConfig:
        entries = app_registry.select("appKey", "report_name", "table_name").collect()
        tables = {(app, report): table for app, report, table in entries}
        if len(tables) < len(set(entries)):
            raise ValueError(
                "the registry gives an app two destinations for one report"
            )
        return cls(
            frozenset(row.appKey for row in app_list.select("appKey").collect()), tables
        )

    def unmapped(self, report: Report) -> list[str]:
        """Return the listed apps that have no destination table for the report."""
        return sorted(
            app for app in self.listed if (app, report.name) not in self.tables
        )

    def table_names(self, report: Report) -> set[str]:
        """Return the listed apps' destination tables for the report."""
        mapped_apps = self.listed.difference(self.unmapped(report))
        return {self.tables[app, report.name] for app in mapped_apps}

    def pairs(self, spark: SparkSession, reports: Sequence[Report]) -> DataFrame:
        """Return one row per report and listed app, with its ``table_name`` (null if unmapped)."""
        rows = [
            (report.name, app, self.tables.get((app, report.name)))
            for report in reports
            for app in sorted(self.listed)
        ]
        return create_local_dataframe(
            spark, rows, "report_name string, appKey string, table_name string"
        )

    def mapped(self, spark: SparkSession, report: Report) -> DataFrame:
        """Return ``appKey`` and ``table_name`` for the listed apps that have a destination."""
        report_apps = self.pairs(spark, [report])
        return report_apps.filter(F.col("table_name").isNotNull()).drop("report_name")

    def only_listed(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("appKey").isin(sorted(self.listed)))

    def route(self, df: DataFrame, report: Report) -> DataFrame:
        """Keep the rows of listed apps that have a destination, and add it as ``table_name``."""
        return df.join(self.mapped(df.sparkSession, report), "appKey")

    def report_left_out(self, df: DataFrame, report: Report) -> dict[str, int]:
        """Return the number of rows :meth:`route` drops per app, logging each count and reason."""
        routed_apps = sorted(self.listed.difference(self.unmapped(report)))
        dropped_counts_df = (
            df.filter(~F.col("appKey").isin(routed_apps)).groupBy("appKey").count()
        )
        dropped_counts = dict(dropped_counts_df.collect())
        for app, count in dropped_counts.items():
            reason = (
                "is not listed"
                if (app, report.name) in self.tables
                else "has no destination"
            )
            log.warning(
                "%s: %d rows are left out, since app %s %s",
                report.name,
                count,
                app,
                reason,
            )
        return dropped_counts
