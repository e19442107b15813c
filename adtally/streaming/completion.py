"""Track download completion for each manifest."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from adtally.operators.frames import filter_not_null, union_by_name
from adtally.sources.detail_files import validate_manifests
from adtally.storage.day_table import DatePartitionedTable
from adtally.storage.scratch import ScratchDir
from adtally.streaming.changelog import Changelog

_STATUS_SCHEMA = (
    "manifest_id bigint, expected_files bigint, arrived_files bigint, completed_at timestamp_ntz, "
    "status string"
)
_ARRIVAL_SCHEMA = "url string, fetched_at timestamp_ntz, batch_id bigint, bucket int"
_PENDING_SCHEMA = "manifest_id bigint, pulled_at timestamp_ntz, url string, arrived_at timestamp_ntz, turn int"


class ManifestCompletion:
    """Tracks whether each manifest is fully downloaded and whether it met the deadline.

    Manifests and files may arrive in either order, with any delay. Only a URL's first download
    counts, so redelivered files and manifests have no effect. State is stored in two tables: the
    entries of pending manifests, and the downloaded URLs, hash-partitioned into ``buckets``. A
    batch reads only the buckets that its new manifests reference. The bucket count must stay
    the same for the lifetime of the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: timedelta = timedelta(minutes=10),
        buckets: int = 16,
    ) -> None:
        self._spark = spark
        self._deadline = deadline
        self._bucket = F.pmod(F.hash("url"), F.lit(buckets)).alias("bucket")
        self._arrivals = DatePartitionedTable(
            spark, f"{path}/arrivals", StructType.fromDDL(_ARRIVAL_SCHEMA), ["bucket"]
        )
        self._open = DatePartitionedTable(
            spark, f"{path}/open", StructType.fromDDL(_PENDING_SCHEMA), ["turn"]
        )
        self.states = Changelog(spark, path, _STATUS_SCHEMA, ["manifest_id"])

    def writer(self, manifests_df: DataFrame, files_df: DataFrame) -> DataStreamWriter:
        entries_df = filter_not_null(validate_manifests(manifests_df), "urls").select(
            "manifest_id", "pulled_at", F.explode_outer("urls").alias("url")
        )
        events_df = union_by_name([entries_df, files_df.select("url", "fetched_at")])
        return events_df.writeStream.foreachBatch(self._advance)

    def result(self) -> DataFrame:
        return self.states.latest()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        # Double-buffer pending entries in two partitions so a replayed batch reads the same state.
        read_slot = batch_id % 2
        write_slot = (batch_id + 1) % 2
        self._open.recover()
        pending_df = self._open.read([f"turn={read_slot}"])
        with ScratchDir(self._spark) as scratch:
            events_df = scratch.keep(batch_df)
            downloads = events_df.filter(F.isnull("manifest_id")).groupBy("url")
            downloads = scratch.keep(
                downloads.agg(F.min("fetched_at").alias("fetched_at"))
            )
            incoming_df = (
                events_df.dropna(subset="manifest_id").drop("fetched_at").distinct()
            )
            new_df = incoming_df.join(pending_df, "manifest_id", "left_anti")
            new_df = new_df.join(
                scratch.keep(self._arrived_before(batch_id, new_df)), "url", "left"
            )

            is_new_arrival = F.isnull("arrived_at") & F.isnotnull("fetched_at")
            entries_df = scratch.keep(
                union_by_name([pending_df, new_df.withColumn("fresh", F.lit(True))])
                .join(downloads, "url", "left")
                .withColumn("changed", F.isnotnull("fresh") | is_new_arrival)
                .withColumn("arrived_at", F.coalesce("arrived_at", "fetched_at"))
            )
            has_changed = F.bool_or("changed").alias("changed")
            status_df = entries_df.groupBy("manifest_id").agg(
                *self._state(), has_changed
            )
            self.states.publish(status_df.filter("changed").drop("changed"), batch_id)

            incomplete_df = status_df.filter(F.col("status") == "incomplete")
            next_pending_df = entries_df.join(incomplete_df, "manifest_id", "left_semi")
            next_pending_df = next_pending_df.withColumn("turn", F.lit(write_slot))
            self._open.replace({f"turn={write_slot}"}, next_pending_df)
            self._arrivals.append(
                downloads.select("*", F.lit(batch_id).alias("batch_id"), self._bucket)
            )

    def _arrived_before(self, batch_id: int, entries_df: DataFrame) -> DataFrame:
        """Return the first arrival time of each listed URL downloaded in an earlier batch."""
        arrivals_df = self._arrivals.read(
            self._arrivals.partitions_of(entries_df.select(self._bucket))
        )
        prior_arrivals_df = arrivals_df.filter(F.col("batch_id") < batch_id).join(
            entries_df, "url", "left_semi"
        )
        first_fetched_at = F.min(F.struct("batch_id", "fetched_at"))["fetched_at"]
        return prior_arrivals_df.groupBy("url").agg(
            first_fetched_at.alias("arrived_at")
        )

    def _state(self) -> list[Column]:
        is_complete = F.count("arrived_at") == F.count("url")
        completed_at = F.when(is_complete, F.max(F.greatest("pulled_at", "arrived_at")))
        status = (
            F.when(~is_complete, "incomplete")
            .when(completed_at > F.max("pulled_at") + self._deadline, "late")
            .otherwise("on_time")
        )
        return [
            F.count("url").alias("expected_files"),
            F.count("arrived_at").alias("arrived_files"),
            completed_at.alias("completed_at"),
            status.alias("status"),
        ]
