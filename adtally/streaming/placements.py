"""Streaming impression counts per placement and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from adtally.functions.dates import day_of
from adtally.functions.identifiers import is_zero_id
from adtally.operators.sharing import reduce_by_key
from adtally.reports import IMPRESSIONS
from adtally.storage.day_table import DatePartitionedTable
from adtally.streaming.changelog import Changelog

_HOURLY_KEY = ["appKey", "ad_unit", "placement", "hour_start"]
_COUNTS_SCHEMA = (
    "appKey string, ad_unit string, placement string, hour_start timestamp_ntz, "
    "impressions bigint, zero_id_impressions bigint"
)


class HourlyPlacements:
    """Deduplicated impression counts per placement and event-time hour.

    Duplicates can arrive weeks late, so keys never expire. They are stored in a table partitioned
    by event date and first-seen batch ID rather than in executor memory. Each micro-batch reads
    only the dates it touches and writes only new keys. ``path`` is tied to a single checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.counts = Changelog(spark, f"{path}/counts", _COUNTS_SCHEMA, _HOURLY_KEY)
        key_schema = StructType([IMPRESSIONS.schema[name] for name in IMPRESSIONS.key])
        schema = key_schema.add("date", "date").add("batch_id", "long")
        self._seen = DatePartitionedTable(
            spark, f"{path}/seen", schema, ["date", "batch_id"]
        )

    def writer(self, impressions: DataFrame) -> DataStreamWriter:
        ads = impressions.filter(F.col("event_timestamp").isNotNull()).select(
            *IMPRESSIONS.key
        )
        return ads.writeStream.foreachBatch(self._advance)

    def result(self) -> DataFrame:
        return self.counts.latest()

    def _advance(self, ads: DataFrame, batch_id: int) -> None:
        seen_table = self._seen
        event_date = day_of("event_timestamp")
        batch_col = F.col("batch_id")
        seen_table.recover()
        partitions = {
            seen_table.partition_name(day)
            for day in ads.select(event_date).distinct().collect()
        }
        previous_df = (
            seen_table.read(partitions).filter(batch_col < batch_id).drop("date")
        )
        combined_df = previous_df.unionByName(
            ads.withColumn("batch_id", F.lit(batch_id))
        )
        first_seen_df = reduce_by_key(
            combined_df, IMPRESSIONS, _deduplicate_impressions, ["event_timestamp"]
        )
        seen_table.overwrite(
            first_seen_df.filter(batch_col == batch_id).withColumn("date", event_date),
            clustered=True,
        )
        hourly_df = (
            seen_table.read(partitions)
            .withColumn("hour_start", F.window("event_timestamp", "1 hour")["start"])
            .groupBy(*_HOURLY_KEY)
            .agg(
                F.count("*").alias("impressions"),
                F.count_if(is_zero_id()).alias("zero_id_impressions"),
                F.bool_or(batch_col == batch_id).alias("changed"),
            )
        )
        self.counts.publish(hourly_df.filter("changed").drop("changed"), batch_id)


def _deduplicate_impressions(ads: DataFrame) -> DataFrame:
    return ads.groupBy(*IMPRESSIONS.key).agg(F.min("batch_id").alias("batch_id"))
