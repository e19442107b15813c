"""Quarantine traffic from devices that a review has marked invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.identifiers import is_trackable
from adtally.session import setting
from adtally.storage.report_table import ReportTable
from adtally.storage.scratch import ScratchDir

REVIEW_SCHEMA = (
    "review_id bigint, advertising_id string, reviewed_at timestamp_ntz, verdict string"
)

# About 25 MB as a broadcast hash table. Larger device lists use a shuffle join.
BROADCAST_DEVICES = 250_000
# Keep splits small: write tasks sort their input, which takes 20x its on-disk size in memory.
_SPLIT_BYTES = 8 << 20


def get_latest_rulings(reviews_df: DataFrame) -> DataFrame:
    """Return each reviewed device's latest ``valid`` or ``invalid`` verdict as ``ruling``."""
    conclusive_df = reviews_df.filter(
        is_trackable() & F.col("verdict").isin("valid", "invalid")
    )
    latest_review = F.max(F.struct("reviewed_at", "review_id", "verdict"))
    return conclusive_df.groupBy("advertising_id").agg(
        latest_review["verdict"].alias("ruling")
    )


def quarantine_devices(
    table: ReportTable, quarantine_table: ReportTable, devices_df: DataFrame
) -> None:
    """Move rows with the given ``advertising_id`` values from ``table`` to ``quarantine_table``.

    Rows are written before they are deleted, so an interrupted job loses no data and can be rerun.
    Partitions without matching rows are not rewritten. The remaining rows are already clustered by
    date, so they are not shuffled unless the device list is too large to broadcast.
    """
    table.recover()
    with ScratchDir(table.spark) as scratch:
        devices_df = scratch.keep(devices_df.select("advertising_id"))
        if can_broadcast := devices_df.count() <= BROADCAST_DEVICES:
            devices_df = F.broadcast(devices_df)
        quarantined_df = scratch.keep(
            table.read().join(devices_df, "advertising_id", "left_semi")
        )
        if partitions := table.partitions_of(quarantined_df):
            quarantine_table.upsert(quarantined_df)
            remaining_df = table.read(partitions).join(
                devices_df, "advertising_id", "left_anti"
            )
            with (
                setting(table.spark, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES),
                setting(
                    table.spark, "spark.sql.files.openCostInBytes", _SPLIT_BYTES // 32
                ),
            ):
                table.replace(partitions, remaining_df, clustered=can_broadcast)
