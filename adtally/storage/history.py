"""History of all loaded row versions, used to audit and roll back loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adtally.functions.dates import moment
from adtally.operators.frames import join_null_safe
from adtally.operators.versions import keep_latest, build_key_date_filter
from adtally.storage.day_table import DatePartitionedTable
from adtally.storage.report_table import ReportTable
from adtally.storage.scratch import ScratchDir


def in_time_range(column: str, start: datetime, end: datetime) -> Column:
    """Check that a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    timestamp = F.col(column)
    return (
        timestamp.isNotNull() & (timestamp >= moment(start)) & (timestamp < moment(end))
    )


class BatchHistory:
    """Stores the original batches upserted into a table, partitioned by load ID and date."""

    def __init__(self, table: ReportTable, path: str) -> None:
        self.table = table
        schema = StructType([*table.schema, StructField("load_id", StringType())])
        self._batches = DatePartitionedTable(
            table.spark, path, schema, ["load_id", "date"]
        )

    def read(self) -> DataFrame:
        return self._batches.read().drop("load_id")

    def record(self, load_id: str, batch: DataFrame) -> None:
        """Save a batch before it is upserted. Rerunning a load does not create duplicates."""
        self._batches.recover()
        self._batches.overwrite(batch.withColumn("load_id", F.lit(load_id)))

    def undo(self, start: datetime, end: datetime) -> set[str]:
        """Roll back the rows imported in ``[start, end)`` and return the rewritten partitions.

        A key whose current row is rolled back is restored to its latest remaining version, or
        deleted if it has none. Only affected partitions are rewritten. An interrupted rollback can
        be retried, and rerunning a completed one is a no-op.
        """
        table = self.table
        is_rolled_back = in_time_range("import_time", start, end)
        self._batches.recover()
        if history_partitions := self._batches.partitions_of(
            self._batches.read().filter(is_rolled_back)
        ):
            self._batches.replace(
                history_partitions,
                self._batches.read(history_partitions).filter(~is_rolled_back),
            )

        table.recover()
        join_keys = [*table.split_by, *table.report.key]
        with ScratchDir(table.spark) as scratch:
            rolled_back_df = scratch.keep(table.read().filter(is_rolled_back))
            candidates_df = self.read().filter(
                build_key_date_filter(rolled_back_df, table.report)
            )
            remaining_df = join_null_safe(
                candidates_df, rolled_back_df.select(*join_keys), join_keys, "left_semi"
            )
            restored_df = scratch.keep(
                keep_latest(remaining_df, table.report, table.split_by)
            )
            if partitions := table.partitions_of(
                rolled_back_df.unionByName(restored_df)
            ):
                table.replace(
                    partitions,
                    table.read(partitions)
                    .filter(~is_rolled_back)
                    .unionByName(restored_df),
                )
        return partitions
