"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from adtally.catalog import discover_jobs
from adtally.reports import REPORTS, USERS
from adtally.snapshot import Snapshot
from tests.support import DAY

JOBS = discover_jobs()
READ_ONLY_JOBS = [
    name for name, job in JOBS.items() if re.search("analytics|audits", job.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan_of(JOBS[name](spark, awkward))
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, awkward, plan_of, report
):
    post_shuffle, pre_shuffle = plan_of(Snapshot(spark, awkward).current(report)).split(
        "Exchange"
    )
    assert "partial_max" in pre_shuffle and "partial_max" not in post_shuffle


def test_date_filter_is_pushed_down_through_deduplication(spark, awkward, plan_of):
    filtered_df = Snapshot(spark, awkward).current(USERS).filter(F.col("date") == DAY)
    assert f"EqualTo(date,{DAY})" in plan_of(filtered_df)


def test_top_devices_applies_group_limit_before_shuffle(spark, awkward, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(JOBS["top_devices"](spark, awkward))
    )


def test_file_audit_prunes_body_column(spark, awkward, plan_of):
    plan = plan_of(JOBS["manifest_file_audit"](spark, awkward))
    assert "ReadSchema: struct<url:string,fetched_at:timestamp_ntz>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "detect_error_responses",
        "expand_manifest",
        "stats_field_drift",
        "csv_header_drift",
    ],
)
def test_filters_do_not_reparse_bodies(spark, awkward, plan_of, name):
    assert not re.search(
        "- Filter .*(from_json|split)", plan_of(JOBS[name](spark, awkward))
    )
