"""Audit tables for loads: the import log and rejected responses."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.dates import day_of, moment
from adtally.operators.frames import union_reports
from adtally.reports import Report
from adtally.storage.day_table import DatePartitionedTable

LOG_SCHEMA = (
    "data_date date, import_date timestamp_ntz, report_name string, rows_imported bigint, "
    "appKey string"
)
_COMPACTED = "compacted"


class Journal:
    """A Parquet table partitioned by ``load_id``, so rerunning a load overwrites its entries."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._table = DatePartitionedTable(
            spark, path, StructType.fromDDL(f"{schema}, load_id string"), ["load_id"]
        )

    def read(self) -> DataFrame:
        """Return all entries with their ``load_id``, or an empty DataFrame if none were written."""
        self._table.check_published()
        return self._table.read()

    def folder(self, load_id: str) -> str:
        return f"{self.path}/{self._table.partition_name([load_id])}"

    def record(self, load_id: str, entries_df: DataFrame) -> None:
        projected_df = entries_df.select(*self._table.schema.fieldNames()[:-1])
        projected_df.write.mode("overwrite").parquet(self.folder(load_id))

    def withdraw(self, condition: Column) -> None:
        """Delete the entries matching ``condition``. Rerun if interrupted."""
        self._table.recover()
        if partitions := self._table.partitions_of(self.read().filter(condition)):
            self._table.replace(
                partitions, self._table.read(partitions).filter(~condition)
            )


class ImportLog(Journal):
    """Tracks load progress. Each app's next load resumes from its latest logged date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, LOG_SCHEMA)

    def record(self, load_id: str, entries_df: DataFrame) -> None:
        """Write a load's entries as a single file so they become visible atomically."""
        if not entries_df.filter("data_date IS NULL OR import_date IS NULL").isEmpty():
            raise ValueError(
                "every import log entry needs a data_date and an import_date"
            )
        super().record(load_id, entries_df.repartition(1))

    def compact(self, before: datetime) -> None:
        """Compact the partitions of loads older than ``before``. Those loads must not be rerun."""
        self._table.recover()
        old_entries_df = self.read().filter(F.col("import_date") < moment(before))
        if partitions := self._table.partitions_of(old_entries_df):
            partitions.add(self._table.partition_name([_COMPACTED]))
            self._table.replace(
                partitions,
                self._table.read(partitions).withColumn("load_id", F.lit(_COMPACTED)),
            )


def compute_batch_totals(batch_df: DataFrame) -> DataFrame:
    """Return a batch's latest date and row count per app, before deduplication."""
    return batch_df.groupBy("appKey").agg(
        F.count("*").alias("rows_imported"), F.max("date").alias("data_date")
    )


def build_log_entries(
    totals_df: DataFrame, report: Report, loaded_at: datetime
) -> DataFrame:
    """Build log entries from :func:`compute_batch_totals`, skipping apps with no dated rows."""
    return totals_df.filter(F.col("data_date").isNotNull()).withColumns(
        {"import_date": moment(loaded_at), "report_name": F.lit(report.name)}
    )


def infer_past_loads(
    report_dfs: Mapping[Report, DataFrame], log_df: DataFrame
) -> DataFrame:
    """Infer log entries from appended rows, flagging those already in the log as ``logged``.

    Rows are grouped into loads by report, app and calendar day of import (``load_day``).
    """
    join_keys = ["report_name", "appKey", "load_day"]
    stored_df = union_reports(report_dfs, "appKey", "date", "import_time")
    loads_df = stored_df.groupBy(
        "report_name", "appKey", day_of("import_time").alias("load_day")
    ).agg(
        F.max("date").alias("data_date"),
        F.max("import_time").alias("import_date"),
        F.count("*").alias("rows_imported"),
    )
    logged_df = (
        log_df.withColumn("load_day", day_of("import_date"))
        .select(*join_keys)
        .distinct()
    )
    return (
        loads_df.filter(F.col("data_date").isNotNull())
        .join(logged_df.withColumn("logged", F.lit(True)), join_keys, "left")
        .fillna(False)
    )
