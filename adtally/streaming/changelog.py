"""A sink that publishes the rows changed by each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.session import create_local_dataframe
from adtally.storage.files import HadoopPath


@dataclass(frozen=True)
class Changelog:
    """A Parquet log with one ``changes/batch_id=`` partition per batch, overwritten on replay.

    Consumers can read the partitions incrementally or query the :meth:`latest` row per ``key``.
    The producing stream never reads the changelog.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df.write.mode("overwrite").parquet(self._folder(batch_id))

    def changes(self) -> DataFrame:
        """Return all published changes with their ``batch_id``."""
        schema = f"{self.schema}, batch_id bigint"
        changes_path = f"{self.path}/changes"
        if not HadoopPath(self.spark, changes_path).exists():
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(changes_path)

    def latest(self) -> DataFrame:
        changes_df = self.changes()
        value_columns = [
            name for name in changes_df.columns if name not in (*self.key, "batch_id")
        ]
        latest_values = F.max_by(F.struct(*value_columns), "batch_id").alias("newest")
        return (
            changes_df.groupBy(*self.key)
            .agg(latest_values)
            .select(*self.key, "newest.*")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/changes/batch_id={batch_id}"
