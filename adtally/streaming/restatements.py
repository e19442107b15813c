"""Streaming revenue totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adtally.functions.measures import revenue_micros, sum_columns
from adtally.reports import USERS
from adtally.storage.rollup import DailyRollup


class RestatedRevenue:
    """Daily totals of the user report that retract a row's previous value when it is restated.

    Previous values are stored in a date-partitioned table instead of the state store, so the cost
    of a micro-batch depends on the partitions it touches, not on the length of the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rollup = DailyRollup(spark, path, USERS, _aggregate_daily_totals)

    def writer(self, users: DataFrame) -> DataStreamWriter:
        return users.writeStream.foreachBatch(
            lambda batch_df, _: self._rollup.apply(batch_df)
        )

    def result(self) -> DataFrame:
        return self._rollup.summary.read()


def _aggregate_daily_totals(users: DataFrame) -> DataFrame:
    return users.groupBy("appKey", "date", "ad_unit").agg(
        F.count("*").alias("row_count"),
        *sum_columns("impressions"),
        revenue_micros(),
        F.max("import_time").alias("last_import_time"),
    )
