"""Tests that merges cluster rows by device before the shuffle to improve compression."""

import re
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest

from adtally.catalog import discover_jobs
from adtally.operators import sharing
from adtally.reports import DETAIL_REPORTS, IMPRESSIONS, USERS
from adtally.storage.report_table import ReportTable
from tests.support import make_report_df

LOAD_JOBS = [
    "resume_from_shared_log",
    "incremental_ingest",
    "restart_after_stop",
    "backfill_range",
    "strict_ingest_run",
    "ingest_impression_report",
    "load_named_tables",
]
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
SORT_BEFORE_SHUFFLE = r"Exchange rangepartitioning.*\n(?:.*\n){1,2}.*Sort \[xxhash64\("


class MergePlanned(Exception):
    """Raised to abort a load once its first merge has been planned."""


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sharing, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize(("ads", "packed"), [(300, True), (310, False)])
def test_impressions_are_clustered_by_device_unless_sort_may_spill(spark, ads, packed):
    interleaved_rows = [
        {"user_id": str(n % 3), "placement": f"{n:03}"} for n in range(ads)
    ]
    df = make_report_df(spark, IMPRESSIONS, *interleaved_rows).coalesce(1)
    partitioned_df = sharing.reduce_by_key(
        df, IMPRESSIONS, lambda part_df: part_df, ["placement"], pack=True
    )
    device_ids = [row.user_id for row in partitioned_df.collect()]
    num_runs = len(list(groupby(device_ids)))
    assert len(device_ids) == ads
    assert (
        num_runs <= 3 * partitioned_df.rdd.getNumPartitions()
        if packed
        else num_runs == ads
    )


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_existing_rows_are_clustered_in_small_splits(
    spark, awkward, monkeypatch, capsys, name
):
    original_split_size = spark.conf.get(SPLIT_SIZE_KEY)
    split_sizes = []

    def explain_and_stop(table, partitions, rows, clustered):
        if table.report in DETAIL_REPORTS:
            split_sizes.append(spark.conf.get(SPLIT_SIZE_KEY))
            rows.explain()
        raise MergePlanned

    monkeypatch.setattr(sharing, "_TASKS_PER_SORT", 100)
    monkeypatch.setattr(ReportTable, "_swap_in", explain_and_stop)
    with pytest.raises(MergePlanned):
        discover_jobs()[name](spark, awkward)
    assert len(re.findall(SORT_BEFORE_SHUFFLE, capsys.readouterr().out)) == len(
        split_sizes
    )
    assert (
        set(split_sizes) == {str(4 << 20)}
        and spark.conf.get(SPLIT_SIZE_KEY) == original_split_size
    )


def count_runs_after_packing(spark, report, audience_col: str) -> list[int]:
    """Count contiguous audience, device and ad runs after the pre-shuffle sort of interleaved rows."""
    interleaved_rows = [
        {audience_col: str(n % 2), "user_id": f"{n % 20:02}", "ad_network": str(n % 3)}
        for n in range(240)
    ]
    df = make_report_df(spark, report, *interleaved_rows).coalesce(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(df), "repartitionByRange", lambda self, *_: self)
        shuffle_input = sharing.reduce_by_key(
            df, report, lambda part_df: part_df, ["date"], pack=True
        ).collect()
    assert Counter(shuffle_input) == Counter(df.collect())
    grouping_keys = [(audience_col,), ("user_id",), ("user_id", "ad_network")]
    return [
        len(list(groupby(shuffle_input, itemgetter(*columns))))
        for columns in grouping_keys
    ]


def test_impressions_are_clustered_by_audience_device_and_ad_before_shuffle(spark):
    assert count_runs_after_packing(spark, IMPRESSIONS, "country") == [2, 20, 60]


def test_user_rows_are_clustered_by_audience_device_and_ad_before_shuffle(spark):
    assert count_runs_after_packing(spark, USERS, "segment") == [2, 20, 60]
