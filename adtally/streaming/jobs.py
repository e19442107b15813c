"""Predefined jobs that replay a snapshot directory as a stream and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.ingest.adoption import adopt
from adtally.operators.sharing import small_splits
from adtally.reports import IMPRESSIONS, STATS, USERS
from adtally.snapshot import Snapshot
from adtally.storage.scratch import ScratchDir
from adtally.storage.warehouse import Warehouse
from adtally.streaming import loads
from adtally.streaming.completion import ManifestCompletion
from adtally.streaming.milestones import ImpressionMilestones
from adtally.streaming.placements import HourlyPlacements
from adtally.streaming.replay import replay
from adtally.streaming.restatements import RestatedRevenue


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stats responses into each app's table as they arrive."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, ScratchDir(spark).path)
    replay(
        lambda responses_df: loads.load_stats_responses(
            responses_df, warehouse, snapshot.apps, "stats"
        ),
        (snapshot.responses, "pulled_at"),
    )
    return warehouse.destinations(STATS).read()


def stream_ingest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming impressions into each app's table, keeping the latest version across days."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, ScratchDir(spark).path)
    with small_splits(spark):
        replay(
            lambda df: loads.load_rows(
                df, IMPRESSIONS, warehouse, snapshot.apps, "impressions"
            ),
            (snapshot.stored(IMPRESSIONS), "import_time"),
        )
    return warehouse.destinations(IMPRESSIONS).read()


def stream_ingest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user-level files into the existing tables whenever their manifest arrives."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, ScratchDir(spark).path)
    adopt(snapshot, warehouse, [USERS])
    feed = snapshot.feed_for(warehouse)
    replay(
        lambda manifests_df: loads.load_manifests(
            manifests_df, feed.files_of, USERS, warehouse, snapshot.apps, "users"
        ),
        (snapshot.manifests, "manifest_id"),
    )
    return snapshot.apps.only_listed(warehouse.destinations(USERS).read())


def stream_restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily revenue totals in sync with restatements of the user report."""
    totals = RestatedRevenue(spark, ScratchDir(spark).path)
    replay(totals.writer, (Snapshot(spark, data_dir).stored(USERS), "import_time"))
    return totals.result()


def stream_hourly_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct impressions per placement and hour as they arrive."""
    counts = HourlyPlacements(spark, ScratchDir(spark).path)
    replay(
        counts.writer, (Snapshot(spark, data_dir).stored(IMPRESSIONS), "import_time")
    )
    return counts.result()


def stream_manifest_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming downloads to manifests and report which manifests completed on time."""
    snapshot = Snapshot(spark, data_dir)
    completion = ManifestCompletion(spark, ScratchDir(spark).path)
    downloads_df = snapshot.files.drop("body")
    replay(
        completion.writer, (snapshot.manifests, "manifest_id"), (downloads_df, "url")
    )
    return completion.result()


def stream_impression_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event when a device reaches its 10th, 50th and 100th impression in an app."""
    milestones = ImpressionMilestones(spark, ScratchDir(spark).path)
    replay(
        milestones.writer,
        (Snapshot(spark, data_dir).stored(IMPRESSIONS), "import_time"),
    )
    return milestones.result()
