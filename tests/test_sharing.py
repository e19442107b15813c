"""Tests that large aggregations use bounded partition sizes and loads shuffle rows only once."""

import re
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from adtally.catalog import discover_jobs
from adtally.definitions import load_definitions
from adtally.operators import sharing
from adtally.operators.versions import keep_latest, build_key_date_filter
from adtally.reports import IMPRESSIONS
from adtally.storage.day_table import DatePartitionedTable
from tests.support import assert_matches_sql, assert_same_rows, make_report_df, values

JOBS = discover_jobs()
LOAD_JOBS = [
    "rollback_load",
    "stream_ingest_impressions",
    "resume_from_shared_log",
    "incremental_ingest",
    "preview_next_load",
    "restart_after_stop",
    "backfill_range",
    "strict_ingest_run",
    "ingest_impression_report",
    "load_named_tables",
    "withhold_invalid_traffic",
    "upsert_touched_days",
]
ANALYSIS_JOBS = [
    "collapsed_impressions",
    "late_arrival_profile",
    "approx_price_quantiles",
    "device_lifetime_profile",
    "impute_impression_price",
    "reconcile_three_reports",
]

latest = partial(keep_latest, report=IMPRESSIONS)


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sharing, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize(
    "cluster_by", [(), ("event_timestamp",)], ids=["by hash", "by range"]
)
def test_row_count_scales_partition_count_not_partition_size(
    spark, tiny_tasks, cluster_by
):
    df = make_report_df(spark, IMPRESSIONS, *({"user_id": str(n)} for n in range(3000)))
    latest_df = sharing.reduce_by_key(df, IMPRESSIONS, latest, cluster_by)
    sizes = [
        size for _, size in latest_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 30 and sum(sizes) == 3000 and max(sizes) < 200


def test_skewed_key_is_partially_aggregated_before_shuffle(spark, tiny_tasks, capsys):
    duplicates = [{"revenue": float(n)} for n in range(500)]
    df = make_report_df(
        spark, IMPRESSIONS, *duplicates, *({"user_id": str(n)} for n in range(50))
    )
    latest_df = sharing.reduce_by_key(df, IMPRESSIONS, latest)
    latest_df.explain()
    assert re.search(r"Exchange.*\n.*partial_max", capsys.readouterr().out)
    assert_same_rows(values(latest_df), values(latest(df)))


def test_key_date_filter_matches_event_date_including_null(spark):
    event_times = [None, datetime(2024, 3, 1, 23), datetime(2024, 3, 2)]
    impressions = [{"event_timestamp": time} for time in event_times]
    df = make_report_df(spark, IMPRESSIONS, *impressions)
    for size in range(3):
        matched_df = df.filter(
            build_key_date_filter(
                make_report_df(spark, IMPRESSIONS, *impressions[:size]), IMPRESSIONS
            )
        )
        assert values(matched_df, "event_timestamp") == [
            (time,) for time in event_times[:size]
        ]


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_merged_rows_are_written_without_a_second_shuffle(
    spark, awkward, tiny_tasks, monkeypatch, capsys, name
):
    rebalance = DatePartitionedTable._clustered

    def explain_and_rebalance(table, df):
        df.explain()
        return rebalance(table, df)

    monkeypatch.setattr(DatePartitionedTable, "_clustered", explain_and_rebalance)
    assert_matches_sql(JOBS[name](spark, awkward), load_definitions()[name], awkward)
    assert "partial_max(struct(import_time" not in capsys.readouterr().out


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_impressions_are_repartitioned_once_without_changing_results(
    spark, awkward, request, capsys, name
):
    expected = values(JOBS[name](spark, awkward))
    request.getfixturevalue("tiny_tasks")
    result_df = JOBS[name](spark, awkward)
    result_df.explain()
    (exchange,) = re.findall(
        r"Exchange hashpartitioning\(event_timestamp.*", capsys.readouterr().out
    )
    assert "REPARTITION_BY_NUM" in exchange
    assert_same_rows(values(result_df), expected)
