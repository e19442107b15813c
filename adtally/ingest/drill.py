"""Fault injection: fail a load mid-publish and again before logging, restarting it each time.

Run it against a copy of the warehouse to verify that recovery works on your file system.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame

from adtally.ingest.loader import Loader
from adtally.plans.windows import Run
from adtally.reports import Report
from adtally.storage.files import HadoopPath
from adtally.storage.journal import ImportLog
from adtally.storage.report_table import ReportTable
from adtally.storage.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised deliberately to simulate a crash during a run."""


class _PartialPublishTable(ReportTable):
    def _publish(
        self,
        staging: HadoopPath,
        staged_partitions: set[str],
        emptied_partitions: set[str],
    ) -> None:
        super()._publish(staging, set(sorted(staged_partitions)[:1]), set())
        raise InjectedFailure("after publishing one partition")


class _FailingLog(ImportLog):
    def record(self, load_id: str, entries: DataFrame) -> None:
        raise InjectedFailure("between publishing and logging")


class PublishFailureWarehouse(Warehouse):
    """A warehouse whose loads fail after publishing only their first partition."""

    def destinations(self, report: Report) -> ReportTable:
        table = super().destinations(report)
        return _PartialPublishTable(self.spark, table.path, report, table.split_by)


class LogFailureWarehouse(Warehouse):
    """A warehouse whose loads fail after publishing their data but before logging it."""

    @property
    def log(self) -> ImportLog:
        return _FailingLog(self.spark, super().log.path)


def run_with_injected_failures(
    loader: Loader, run: Run, reports: Sequence[Report]
) -> DataFrame:
    """Fail the run twice, then run it to completion. The attempts share only persisted state."""
    spark = loader.warehouse.spark
    root = loader.warehouse.root
    for warehouse_cls in (PublishFailureWarehouse, LogFailureWarehouse):
        with suppress(InjectedFailure):
            warehouse = warehouse_cls(spark, root, loader.warehouse.database)
            replace(loader, warehouse=warehouse).run(run, reports)
    return loader.run(run, reports)
