"""Storage for a publisher's destination tables, import log and rejected responses."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.text import strip_url_queries
from adtally.plans.windows import utc_now
from adtally.reports import REPORTS, Report
from adtally.session import map_concurrently
from adtally.sources.fetched import PROBLEM_SCHEMA
from adtally.storage.day_table import parse_partition_values
from adtally.storage.files import HadoopPath
from adtally.storage.history import BatchHistory, in_time_range
from adtally.storage.journal import (
    ImportLog,
    Journal,
    compute_batch_totals,
    build_log_entries,
)
from adtally.storage.report_table import ReportTable


class Warehouse:
    """Manages the following directory layout under ``root``::

        <report>/table_name=<destination>/date=<day>/*.parquet
        import_log/load_id=<load>/*.parquet
        rejects/load_id=<load>/*.parquet
        history/<report>/load_id=<load>/date=<day>/*.parquet      (if history is enabled)

    Each ``table_name=`` directory is a standalone date-partitioned table. Storing a report's
    destinations under one path lets a single Spark job load any number of apps. If ``database``
    is set, every write also syncs the affected destinations to the catalog under their
    :meth:`catalog_name`.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = database
        self._log_path = f"{root}/import_log"

    def exists(self) -> bool:
        """Return whether any load has been logged in this warehouse."""
        return HadoopPath(self.spark, self._log_path).exists()

    @property
    def log(self) -> ImportLog:
        return ImportLog(self.spark, self._log_path)

    @property
    def rejects(self) -> Journal:
        return Journal(
            self.spark, f"{self.root}/rejects", f"report_name string, {PROBLEM_SCHEMA}"
        )

    @property
    def landing_index(self) -> str:
        """Path to the index that tracks the contents of landed files."""
        return f"{self.root}/_landed"

    def destinations(self, report: Report) -> ReportTable:
        """Return all of a report's destinations as one table partitioned by ``table_name``."""
        return ReportTable(
            self.spark, f"{self.root}/{report.name}", report, ["table_name"]
        )

    def location(self, report: Report, table_name: str) -> str:
        destinations = self.destinations(report)
        return f"{destinations.path}/{destinations.partition_name([table_name])}"

    def catalog_name(self, report: Report, table_name: str) -> str:
        """Return ``<database>.<report>__<table>``, with a hash suffix if the name was sanitized."""
        sanitized_name = re.sub("[^a-z0-9_]", "_", table_name.lower())
        if sanitized_name != table_name:
            sanitized_name += f"_{hashlib.sha256(table_name.encode()).hexdigest()[:8]}"
        return f"{self.database}.{report.name}__{sanitized_name}"

    def create(self, report: Report, table_names: Iterable[str]) -> None:
        """Create any missing destinations as empty tables with the report's schema."""
        unique_names = sorted(set(table_names))
        for name in unique_names:
            HadoopPath(self.spark, self.location(report, name)).declare_schema(
                report.schema
            )
        if self.database:
            table_exists = self.spark.catalog.tableExists
            unregistered_names = [
                name
                for name in unique_names
                if not table_exists(self.catalog_name(report, name))
            ]
            self._offer(report, unregistered_names)

    def register(self, report: Report, table_name: str, catalog_name: str) -> None:
        """Register a destination as a date-partitioned catalog table and sync its partitions."""
        location = self.location(report, table_name)
        HadoopPath(self.spark, location).make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({report.schema.toDDL()}) "
            "USING parquet PARTITIONED BY (date) LOCATION :location",
            args={"name": catalog_name, "location": location},
        )
        self.spark.sql(
            "REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", args=[catalog_name]
        )

    def start_history(self) -> None:
        """Enable retention of all row versions, for restatement audits and :meth:`undo`."""
        if self.exists() and not self.keeps_history():
            raise ValueError(
                f"{self.root} has been loaded before, so its history would have gaps"
            )
        HadoopPath(self.spark, f"{self.root}/history/_KEPT").write_text("")

    def keeps_history(self) -> bool:
        return HadoopPath(self.spark, f"{self.root}/history/_KEPT").exists()

    def history(self, report: Report) -> BatchHistory:
        if not self.keeps_history():
            raise ValueError(
                f"{self.root} holds only the newest version of each row; "
                "this needs all versions, which a warehouse has only if it keeps history"
            )
        return BatchHistory(
            self.destinations(report), f"{self.root}/history/{report.name}"
        )

    def upsert(
        self,
        load_id: str,
        report: Report,
        batch_df: DataFrame,
        batch_partitions: set[str] | None = None,
        resumable: bool = False,
    ) -> bool:
        """Upsert a batch with a ``table_name`` column and return whether it had any rows.

        A ``resumable`` load that is restarted with the same rows skips a merge it has completed.
        """
        if self.keeps_history():
            self.history(report).record(load_id, batch_df)
        table = self.destinations(report)
        rewritten_partitions = table.upsert(
            batch_df, batch_partitions, load_id if resumable else None
        )
        self._offer(
            report,
            {
                parse_partition_values(partition)[0]
                for partition in rewritten_partitions
            },
        )
        return bool(rewritten_partitions)

    def load(self, load_id: str, report: Report, batch_df: DataFrame) -> None:
        """Upsert a batch with a ``table_name`` column, then log it once under ``load_id``."""
        if self.upsert(load_id, report, batch_df):
            self.log.record(
                load_id,
                build_log_entries(compute_batch_totals(batch_df), report, utc_now()),
            )

    def undo(self, start: datetime, end: datetime) -> None:
        """Roll back all loads from ``start`` up to ``end``, preserving later loads.

        Rows are selected by ``import_time`` and log entries by ``import_date``. The log is rolled
        back first, so it never references dates that have been removed from the tables.
        """
        histories = {report: self.history(report) for report in REPORTS}
        self.log.withdraw(in_time_range("import_date", start, end))
        for report, history in histories.items():
            self._offer(
                report,
                {
                    parse_partition_values(partition)[0]
                    for partition in history.undo(start, end)
                },
            )

    def set_aside(self, load_id: str, report: Report, rejects_df: DataFrame) -> None:
        """Record a load's rejected responses and files with their rejection reasons.

        Query strings are stripped from URLs to avoid storing signatures.
        """
        columns = {
            "report_name": F.lit(report.name),
            "url": strip_url_queries(F.col("url")),
        }
        self.rejects.record(load_id, rejects_df.withColumns(columns))

    def _offer(self, report: Report, table_names: Iterable[str]) -> None:
        def register_table(name: str) -> None:
            self.register(report, name, self.catalog_name(report, name))

        if self.database:
            map_concurrently(self.spark, register_table, sorted(table_names))
