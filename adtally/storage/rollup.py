"""A materialized daily aggregate that stays in sync with restatements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtally.reports import Report
from adtally.storage.day_table import DatePartitionedTable
from adtally.storage.report_table import ReportTable


class DailyRollup:
    """Maintains ``<path>/summary`` by applying ``aggregate_fn`` to the rows in ``<path>/rows``.

    ``aggregate_fn`` must group by ``date``. Affected partitions are recomputed rather than
    adjusted by a delta, so a restated row replaces its previous contribution. Loads are
    idempotent: applying one twice, or retrying after a crash, gives the same totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        report: Report,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.rows = ReportTable(spark, f"{path}/rows", report)
        self.summary = DatePartitionedTable(
            spark, f"{path}/summary", aggregate_fn(self.rows.read([])).schema
        )
        self._summarize = aggregate_fn

    def apply(self, batch_df: DataFrame) -> None:
        self.summary.recover()
        if partitions := self.rows.upsert(batch_df):
            self.summary.replace(
                partitions, self._summarize(self.rows.read(partitions))
            )
