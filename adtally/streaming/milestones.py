"""Impression milestone events for user-acquisition campaigns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from adtally.functions.identifiers import VIEWER_KEYS, is_trackable, viewer_window
from adtally.reports import IMPRESSION_DIMENSIONS
from adtally.storage.day_table import DatePartitionedTable
from adtally.streaming.changelog import Changelog

_MILESTONE_SCHEMA = (
    "appKey string, advertising_id string, milestone int, reached_at timestamp_ntz"
)
_EARLIEST_ADS_SCHEMA = (
    "appKey string, advertising_id string, ads array<struct<shown: timestamp_ntz, ad: bigint>>, "
    "moved array<int>, batch_id bigint, bucket int"
)


class ImpressionMilestones:
    """Tracks when each device reaches its 10th, 50th and 100th impression in an app.

    Only a device's earliest impressions can affect a milestone, so only those are stored, which
    bounds the state per device. The state table is hash-partitioned into ``buckets``, and a batch
    rewrites only the buckets containing its devices. If a late impression changes a milestone's
    timestamp, a correction is published. ``path`` and ``buckets`` are tied to one checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        milestones: Sequence[int] = (10, 50, 100),
        buckets: int = 64,
    ) -> None:
        self._milestones = list(milestones)
        self._bucket = (
            F.pmod(F.xxhash64(*VIEWER_KEYS), F.lit(buckets)).cast("int").alias("bucket")
        )
        schema = StructType.fromDDL(_EARLIEST_ADS_SCHEMA)
        self._earliest = DatePartitionedTable(
            spark, f"{path}/earliest", schema, ["bucket"]
        )
        self.reached = Changelog(
            spark, f"{path}/reached", _MILESTONE_SCHEMA, [*VIEWER_KEYS, "milestone"]
        )

    def writer(self, impressions_df: DataFrame) -> DataStreamWriter:
        return _select_ad_events(impressions_df).writeStream.foreachBatch(self._advance)

    def result(self) -> DataFrame:
        return self.reached.latest()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self._earliest
        state_table.recover()
        if buckets := state_table.partitions_of(batch_df.select(self._bucket)):
            merged_df = self._merged(state_table.read(buckets), batch_df, batch_id)
            state_table.replace(buckets, merged_df.select("*", self._bucket))
        changed_df = state_table.read(buckets).filter(F.col("batch_id") == batch_id)
        milestones_df = changed_df.withColumn("milestone", F.explode("moved"))
        reached_at = _get_impression_time("ads", F.col("milestone")).alias("reached_at")
        self.reached.publish(
            milestones_df.select(*VIEWER_KEYS, "milestone", reached_at), batch_id
        )

    def _merged(
        self, state_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge a batch into the per-viewer state.

        Each row holds a viewer's earliest impressions, the last batch that changed them and the
        milestones that batch updated. A replayed batch leaves the state unchanged, so it
        republishes the same milestones.
        """
        max_milestone = max(self._milestones)
        # Filter directly after ranking so Spark prunes high-volume devices' rows before the shuffle.
        incoming_df = (
            batch_df.withColumn(
                "place", F.dense_rank().over(viewer_window().orderBy("shown", "ad"))
            )
            .filter(F.col("place") <= max_milestone)
            .groupBy("advertising_id", "appKey")
            .agg(F.collect_set(F.struct("shown", "ad")).alias("arrived"))
        )
        merged_impressions = F.coalesce(
            F.array_union("before", "arrived"), "before", "arrived"
        )
        changed_milestones = F.filter(
            F.lit(self._milestones),
            lambda n: ~_get_impression_time("after", n).eqNullSafe(
                _get_impression_time("before", n)
            ),
        )
        is_unchanged = F.col("after").eqNullSafe(F.col("before"))
        return (
            state_df.withColumnRenamed("ads", "before")
            .join(incoming_df, ["advertising_id", "appKey"], "full")
            .withColumn(
                "after", F.slice(F.sort_array(merged_impressions), 1, max_milestone)
            )
            .select(
                *VIEWER_KEYS,
                F.col("after").alias("ads"),
                F.when(is_unchanged, F.col("moved"))
                .otherwise(changed_milestones)
                .alias("moved"),
                F.when(is_unchanged, F.col("batch_id"))
                .otherwise(batch_id)
                .alias("batch_id"),
            )
        )


def _get_impression_time(impressions_col: str, position: Column) -> Column:
    return F.try_element_at(impressions_col, position)["shown"]


def _select_ad_events(impressions_df: DataFrame) -> DataFrame:
    """Select each impression's viewer keys, event time (``shown``) and a hash of its other keys."""
    # The hash only needs to distinguish impressions with the same device and timestamp. xxhash64
    # skips nulls, so null flags are hashed as well.
    impression_hash = F.xxhash64(
        *IMPRESSION_DIMENSIONS, *map(F.isnull, IMPRESSION_DIMENSIONS)
    )
    valid_df = impressions_df.filter(
        is_trackable() & F.col("event_timestamp").isNotNull()
    )
    return valid_df.select(
        *VIEWER_KEYS,
        F.col("event_timestamp").alias("shown"),
        impression_hash.alias("ad"),
    )
