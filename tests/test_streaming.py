"""Tests for streaming output per micro-batch and idempotent batch replay."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adtally.plans.apps import AppConfig
from adtally.reports import IMPRESSIONS, STATS, USERS
from adtally.session import create_local_dataframe
from adtally.sources.detail_files import FILE_SCHEMA, MANIFEST_SCHEMA
from adtally.sources.stats_answers import RESPONSE_SCHEMA
from adtally.storage.rollup import DailyRollup
from adtally.storage.warehouse import Warehouse
from adtally.streaming import loads
from adtally.streaming.changelog import Changelog
from adtally.streaming.completion import ManifestCompletion
from adtally.streaming.milestones import ImpressionMilestones
from adtally.streaming.placements import HourlyPlacements
from adtally.streaming.restatements import RestatedRevenue
from tests.support import DAY, PULL_TIME, make_report_df, values


class StreamHarness:
    """Manage the input directories and checkpoint of a streaming job under test."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder

    def deliver(self, job, *input_dfs) -> None:
        """Append one DataFrame to each source and run the job on all available data."""
        for index, df in enumerate(input_dfs):
            df.write.mode("append").parquet(f"{self.folder}/{index}")
        self.resume(job, *input_dfs)

    def resume(self, job, *input_dfs) -> None:
        streams = [
            self.spark.readStream.schema(df.schema).parquet(f"{self.folder}/{index}")
            for index, df in enumerate(input_dfs)
        ]
        writer = job(*streams).option("checkpointLocation", f"{self.folder}/progress")
        writer.trigger(availableNow=True).start().awaitTermination()

    def deliver_with_crash(self, job, *input_dfs, after: tuple[type, str]) -> None:
        """Inject a failure once the `after` method returns, then restart to replay the batch."""
        original_method = getattr(*after)

        def call_then_fail(*args):
            original_method(*args)
            raise OSError("lost the connection")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(*after, call_then_fail)
            self.deliver(job, *input_dfs)
        self.resume(job, *input_dfs)


@pytest.fixture
def inbox(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def make_impressions_at(spark, *hours: int):
    event_times = [datetime(2024, 3, 3, hour) for hour in hours]
    impressions = [
        {"advertising_id": "d", "event_timestamp": time} for time in event_times
    ]
    return make_report_df(spark, IMPRESSIONS, *impressions)


def test_replayed_responses_are_logged_and_quarantined_once(spark, inbox, output):
    warehouse = Warehouse(spark, output)
    apps = AppConfig(frozenset("a"), {("a", STATS.name): "table"})

    def job(stream):
        return loads.load_stats_responses(stream, warehouse, apps, "stats")

    def make_responses(fetched_at: datetime, revenue: float):
        body = json.dumps(
            [{"date": str(DAY), "appKey": "a", "data": [{"revenue": revenue}]}]
        )
        # The second body is deliberately truncated.
        rows = [
            (n, DAY, DAY, fetched_at, 200, text)
            for n, text in enumerate([body, body[:-1]])
        ]
        return create_local_dataframe(spark, rows, RESPONSE_SCHEMA)

    inbox.deliver_with_crash(
        job, make_responses(PULL_TIME, 1.0), after=(Warehouse, "load")
    )
    inbox.deliver(job, make_responses(PULL_TIME - timedelta(days=1), 9.0))

    assert values(warehouse.destinations(STATS).read(), "revenue") == [(1.0,)]
    assert values(warehouse.log.read(), "load_id") == [("stats-0",), ("stats-1",)]
    assert values(warehouse.rejects.read(), "reason") == [("not_json",)] * 2


def test_changelog_returns_latest_row_per_key(spark, output):
    changelog = Changelog(spark, output, "name string, n int", ["name"])
    names = [None, "a", "b", "a", "c", "a", "d"]
    for batch_id, name in enumerate(names):
        changelog.publish(
            create_local_dataframe(spark, [(name, batch_id)], changelog.schema),
            batch_id,
        )
    assert values(changelog.latest()) == [
        (None, 0),
        ("a", 5),
        ("b", 2),
        ("c", 4),
        ("d", 6),
    ]
    assert changelog.changes().count() == len(names)


def test_restatement_retracts_previous_value(spark, inbox, output):
    totals = RestatedRevenue(spark, output)
    inbox.deliver(
        totals.writer, make_report_df(spark, USERS, {"revenue": 5.0}, {"user_id": "u"})
    )
    assert values(totals.result(), "row_count", "revenue_micros") == [(2, 5_000_000)]
    restated_df = make_report_df(
        spark, USERS, {"revenue": 2.0, "import_time": PULL_TIME + timedelta(days=1)}
    )
    inbox.deliver_with_crash(totals.writer, restated_df, after=(DailyRollup, "apply"))
    assert values(totals.result(), "row_count", "revenue_micros") == [(2, 2_000_000)]


def test_only_changed_hours_are_published(spark, inbox, output):
    hourly = HourlyPlacements(spark, output)
    inbox.deliver(hourly.writer, make_impressions_at(spark, 1, 1))
    inbox.deliver_with_crash(
        hourly.writer, make_impressions_at(spark, 1, 2), after=(Changelog, "publish")
    )
    published = values(hourly.counts.changes(), "batch_id", "hour_start", "impressions")
    assert published == [
        (0, datetime(2024, 3, 3, 1), 1),
        (1, datetime(2024, 3, 3, 2), 1),
    ]


def test_seen_impressions_are_written_once_without_state_store(spark, inbox, output):
    hourly = HourlyPlacements(spark, output)
    inbox.deliver(hourly.writer, make_impressions_at(spark, 1, 2))
    files_before = set(Path(output).glob("seen/date=*/*/*.parquet"))
    inbox.deliver(hourly.writer, make_impressions_at(spark, 2, 3))
    assert not (inbox.folder / "progress" / "state").exists()
    assert files_before and all(map(Path.exists, files_before))
    assert values(spark.read.parquet(f"{output}/seen"), "batch_id") == [
        (0,),
        (0,),
        (1,),
    ]
    assert values(hourly.result(), "impressions") == [(1,)] * 3


def test_milestones_persist_across_other_device_batches_without_state_store(
    spark, inbox, output
):
    milestones = ImpressionMilestones(spark, output, milestones=(2,), buckets=1)
    other_device_df = make_impressions_at(spark, 7, 8, 9).withColumn(
        "advertising_id", F.lit("other")
    )
    for batch_df in (
        make_impressions_at(spark, 4),
        other_device_df,
        make_impressions_at(spark, 4, 2),
        other_device_df,
    ):
        inbox.deliver(milestones.writer, batch_df)
    assert not (inbox.folder / "progress" / "state").exists()
    assert values(
        milestones.reached.changes(), "batch_id", "advertising_id", "reached_at"
    ) == [
        (1, "other", datetime(2024, 3, 3, 8)),
        (2, "d", datetime(2024, 3, 3, 4)),
    ]


def test_late_impression_corrects_milestone(spark, inbox, output):
    milestones = ImpressionMilestones(spark, output, milestones=(1, 2, 3))
    inbox.deliver(milestones.writer, make_impressions_at(spark, 1, 5))
    late_df = make_impressions_at(spark, 1, 3, 9)
    inbox.deliver_with_crash(milestones.writer, late_df, after=(Changelog, "publish"))
    published = values(
        milestones.reached.changes(), "batch_id", "milestone", "reached_at"
    )
    assert [
        (batch_id, milestone, ts.hour) for batch_id, milestone, ts in published
    ] == [
        (0, 1, 1),
        (0, 2, 5),
        (1, 2, 3),
        (1, 3, 5),
    ]


def test_counts_files_arriving_before_or_after_manifest(spark, inbox, output):
    def make_file_df(url: str, minutes: int):
        return create_local_dataframe(
            spark, [(url, PULL_TIME + timedelta(minutes=minutes), None)], FILE_SCHEMA
        )

    completion = ManifestCompletion(spark, output)
    manifest_row = (
        1,
        USERS.name,
        "a",
        DAY,
        PULL_TIME,
        200,
        '{"urls": ["x", "y", "y"]}',
    )
    manifest_df = create_local_dataframe(spark, [manifest_row], MANIFEST_SCHEMA)
    inbox.deliver(completion.writer, manifest_df.limit(0), make_file_df("x", -1))
    inbox.deliver(completion.writer, manifest_df, make_file_df("unlisted", 0))
    inbox.deliver_with_crash(
        completion.writer,
        manifest_df.limit(0),
        make_file_df("y", 11),
        after=(Changelog, "publish"),
    )
    published = values(
        completion.states.changes(), "batch_id", "arrived_files", "status"
    )
    assert published == [(1, 1, "incomplete"), (2, 2, "late")]


def test_duplicate_downloads_and_manifests_are_ignored(spark, inbox, output):
    completion = ManifestCompletion(spark, output)
    manifest_row = (1, USERS.name, "a", DAY, PULL_TIME, 200, '{"urls": ["x", "y"]}')
    manifest_df = create_local_dataframe(spark, [manifest_row], MANIFEST_SCHEMA)
    duplicate_files_df = create_local_dataframe(
        spark, [("x", PULL_TIME, None)] * 2, FILE_SCHEMA
    )
    batch_handler = (ManifestCompletion, "_advance")
    inbox.deliver_with_crash(
        completion.writer, manifest_df, duplicate_files_df, after=batch_handler
    )
    inbox.deliver(completion.writer, manifest_df, duplicate_files_df)
    published = values(
        completion.states.changes(), "batch_id", "arrived_files", "status"
    )
    assert published == [(0, 1, "incomplete")]
