"""Batch loader tests using hand-written API responses. All URLs and bodies are synthetic."""

import json
import logging
import os
from dataclasses import replace
from datetime import date, datetime

import pytest

from adtally.ingest.drill import (
    InjectedFailure,
    LogFailureWarehouse,
    PublishFailureWarehouse,
)
from adtally.ingest.loader import Loader
from adtally.plans.apps import AppConfig
from adtally.plans.windows import (
    Run,
    plan_load_windows,
    get_watermarks,
    explode_window_dates,
)
from adtally.reports import REPORTS, STATS, USERS
from adtally.session import create_local_dataframe
from adtally.sources.detail_files import FILE_SCHEMA, MANIFEST_SCHEMA
from adtally.sources.landed import IndexedFeed, LandedFeed
from adtally.sources.stats_answers import RESPONSE_SCHEMA
from adtally.storage.journal import LOG_SCHEMA
from adtally.storage.warehouse import Warehouse
from tests.support import DAY, PULL_TIME, make_report_df, values

TODAY = date(2024, 3, 5)
APPS = AppConfig(
    listed=frozenset("abcd"),
    tables={(app, report.name): f"{app}_table" for app in "abcz" for report in REPORTS},
)


def march(day: int) -> date:
    return date(2024, 3, day)


def make_user_feed(
    spark, revenues: dict[tuple[str, int], str], pulled_at=PULL_TIME
) -> LandedFeed:
    """Build a feed with one manifest per app and March day; each file has two identical rows."""
    manifests = []
    files = []
    for response_id, ((app, day), revenue) in enumerate(revenues.items()):
        body = json.dumps({"urls": [f"file-{response_id}"]})
        manifests.append(
            (response_id, USERS.name, app, march(day), pulled_at, 200, body)
        )
        files.append(
            (f"file-{response_id}", pulled_at, "user_id,revenue" + f"\nu,{revenue}" * 2)
        )
    return LandedFeed(
        create_local_dataframe(spark, [], RESPONSE_SCHEMA),
        create_local_dataframe(spark, manifests, MANIFEST_SCHEMA),
        create_local_dataframe(spark, files, FILE_SCHEMA),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def test_windows_resume_from_watermark_within_lookback_limit(spark):
    watermarks = {
        "a": date(2024, 2, 20),
        "b": date(2024, 2, 21),
        "c": march(4),
        None: march(1),
    }
    entries = [
        (day, PULL_TIME, report.name, 1, app)
        for app, day in watermarks.items()
        for report in REPORTS
    ]
    log_df = create_local_dataframe(spark, entries, LOG_SCHEMA)
    windows_df = plan_load_windows(
        APPS.pairs(spark, [STATS, USERS]), log_df, Run(TODAY)
    )
    assert values(
        windows_df.filter("appKey <> 'c'"), "appKey", "start_date", "days_cut"
    ) == [
        ("a", date(2024, 2, 20), 0),
        ("a", date(2024, 2, 21), 1),
        *[("b", date(2024, 2, 21), 0)] * 2,
        *[("d", DAY, 0)] * 2,
    ]
    assert explode_window_dates(windows_df).filter("appKey = 'c'").isEmpty()


@pytest.mark.parametrize("end", [march(1), None])
def test_rejects_start_date_after_end_date(end):
    with pytest.raises(ValueError, match="after the end"):
        Run(TODAY, start=march(4), end=end)


def test_rejects_app_with_two_destinations(spark):
    entries = [("a", USERS.name, "one"), ("a", USERS.name, "two")]
    registry_df = create_local_dataframe(
        spark, entries, "appKey string, report_name string, table_name string"
    )
    with pytest.raises(ValueError, match="two destinations"):
        AppConfig.from_tables(registry_df, registry_df)


def test_app_failure_is_reported_and_isolated(spark, warehouse, tmp_path, caplog):
    feed = make_user_feed(
        spark, {("a", 2): "1", ("b", 2): "1", ("b", 3): "abc", ("z", 2): "1"}
    )
    run = Run(TODAY, start=march(1), started_at=PULL_TIME)
    with caplog.at_level(logging.ERROR, "adtally"):
        loads_df = Loader(warehouse, feed, APPS).run(run, [USERS])
    assert values(loads_df, "appKey", "status", "cause") == [
        ("a", "loaded", None),
        ("b", "failed", "2024-03-03: bad_value in answer 2"),
        ("c", "empty", None),
        ("d", "unmapped", "no destination in the registry"),
    ]
    assert len(caplog.records) == 2
    assert values(warehouse.log.read().drop("load_id")) == [
        (march(2), PULL_TIME, USERS.name, 2, "a")
    ]
    assert values(warehouse.rejects.read(), "url", "line_no") == [
        ("file-2", 2),
        ("file-2", 3),
    ]
    (destination,) = tmp_path.glob("user_level/table_name=*")
    assert values(spark.read.parquet(str(destination)), "appKey", "date") == [
        ("a", march(2))
    ]


def test_preview_reports_changes_without_writing(spark, warehouse, tmp_path):
    Loader(warehouse, make_user_feed(spark, {("a", 3): "5"}), APPS).run(
        Run(TODAY), [USERS]
    )
    paths_before = set(tmp_path.rglob("*"))
    restated_feed = make_user_feed(
        spark, {("a", 3): "2", ("b", 3): "1"}, pulled_at=datetime(2024, 3, 6)
    )
    changes_df = Loader(warehouse, restated_feed, APPS).preview(Run(TODAY)).changes
    assert values(changes_df, "appKey", "inserted", "replaced", "change_micros") == [
        ("a", 0, 1, -3_000_000),
        ("b", 1, 0, 1_000_000),
    ]
    assert set(tmp_path.rglob("*")) == paths_before


def test_strict_run_stops_at_first_failure(spark, warehouse):
    feed = make_user_feed(spark, {("a", 3): "1", ("b", 3): "abc", ("c", 3): "1"})
    loads_df = Loader(warehouse, feed, APPS).run(
        Run(TODAY), [USERS, STATS], strict=True
    )
    assert [load.status for load in loads_df.collect()] == [
        "loaded",
        "failed",
        *["skipped"] * 6,
    ]
    assert values(warehouse.destinations(USERS).read(), "appKey") == [("a",)]
    assert values(warehouse.log.read(), "appKey") == [("a",)]


def test_backfill_updates_rows_without_moving_watermark(spark, warehouse):
    initial_feed = make_user_feed(spark, {("a", 1): "5", ("a", 3): "5"})
    Loader(warehouse, initial_feed, APPS).run(Run(TODAY, start=march(1)), [USERS])
    restated_feed = make_user_feed(
        spark, {("a", 1): "2", ("a", 3): "2"}, pulled_at=datetime(2024, 3, 6)
    )
    Loader(warehouse, restated_feed, APPS).run(Run(TODAY, march(1), march(1)), [USERS])
    users_df = warehouse.destinations(USERS).read()
    assert values(users_df, "date", "revenue") == [(march(1), 2.0), (march(3), 5.0)]
    assert values(get_watermarks(warehouse.log.read()), "mark") == [(march(3),)]


def test_registered_destination_is_queryable_by_name(spark, warehouse):
    warehouse.register(USERS, "a_table", "users_of_a")
    assert spark.table("users_of_a").isEmpty()
    for import_day, revenue in ((5, 5.0), (6, 2.0)):
        row = {
            "appKey": "a",
            "revenue": revenue,
            "import_time": datetime(2024, 3, import_day),
        }
        warehouse.load(
            "load", USERS, APPS.route(make_report_df(spark, USERS, row), USERS)
        )
        warehouse.register(USERS, "a_table", "users_of_a")
        assert values(spark.sql("SELECT date, revenue FROM users_of_a")) == [
            (DAY, revenue)
        ]


def test_run_is_logged_exactly_once_across_restarts(spark, warehouse):
    existing_df = make_report_df(
        spark, USERS, {"appKey": "a", "user_id": "kept", "date": march(1)}
    )
    warehouse.load("earlier", USERS, APPS.route(existing_df, USERS))
    loader = Loader(
        warehouse, make_user_feed(spark, {("a", 1): "1", ("a", 3): "3"}), APPS
    )
    run = Run(TODAY)
    table = warehouse.destinations(USERS)

    for failing_warehouse_cls, expected_count in (
        (PublishFailureWarehouse, 2),
        (LogFailureWarehouse, 3),
    ):
        with pytest.raises(InjectedFailure):
            replace(loader, warehouse=failing_warehouse_cls(spark, warehouse.root)).run(
                run, [USERS]
            )
        assert (
            spark.read.parquet(table.path).count(),
            warehouse.log.read().count(),
        ) == (expected_count, 1)
    for _ in range(2):
        loader.run(run, [USERS])
        assert values(table.read(), "user_id", "revenue") == [
            ("kept", None),
            ("u", 1),
            ("u", 3),
        ]
        log_entries = values(warehouse.log.read(), "data_date", "rows_imported")
        assert log_entries == [(march(1), 1), (march(3), 4)]


def test_preview_after_partial_publish_raises_without_modifying_files(
    spark, warehouse, tmp_path
):
    loader = Loader(
        warehouse, make_user_feed(spark, {("a", 2): "1", ("a", 3): "3"}), APPS
    )
    run = Run(TODAY, start=march(2))
    with pytest.raises(InjectedFailure):
        replace(loader, warehouse=PublishFailureWarehouse(spark, warehouse.root)).run(
            run, [USERS]
        )
    mtimes_before = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
    with pytest.raises(RuntimeError, match="partly published"):
        loader.preview(run, [USERS])
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")
    } == mtimes_before


def test_destinations_are_created_empty_and_reflect_later_loads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="default")
    warehouse.create(USERS, APPS.table_names(USERS))
    Loader(warehouse, make_user_feed(spark, {("a", 3): "5"}), APPS).run(
        Run(TODAY), [USERS]
    )
    warehouse.create(USERS, APPS.table_names(USERS))
    for table_name, expected in (("a_table", [(DAY, 5.0)]), ("b_table", [])):
        parquet_df = spark.read.parquet(warehouse.location(USERS, table_name))
        assert (
            parquet_df.schema == USERS.schema
            and values(parquet_df, "date", "revenue") == expected
        )
        assert (
            values(spark.sql(f"SELECT date, revenue FROM user_level__{table_name}"))
            == expected
        )


def test_api_error_is_recorded_with_url_signatures_redacted(spark, warehouse, caplog):
    body = (
        '{"code": 7, "message": "see https://help.invalid/quota?token=made-up first"}'
    )
    error_df = create_local_dataframe(
        spark, [(1, USERS.name, "a", DAY, PULL_TIME, 429, body)], MANIFEST_SCHEMA
    )
    feed = replace(make_user_feed(spark, {}), manifests=error_df)
    Loader(warehouse, feed, APPS).run(Run(TODAY), [USERS])
    message = "see https://help.invalid/quota first"
    assert values(
        warehouse.rejects.read(), "status_code", "error_body", "error_message"
    ) == [(429, body.replace("?token=made-up", ""), message)]
    assert f"(HTTP 429: {message})" in caplog.text and "made-up" not in caplog.text


@pytest.mark.parametrize(("asked", "start"), [(False, DAY), (True, march(1))])
def test_shared_watermark_warns_and_applies_only_when_enabled(
    spark, warehouse, caplog, asked, start
):
    entries = [
        (march(1), PULL_TIME, USERS.name, 1, None),
        (march(2), PULL_TIME, USERS.name, 1, "a"),
    ]
    warehouse.log.record("adopted", create_local_dataframe(spark, entries, LOG_SCHEMA))
    loader = Loader(warehouse, make_user_feed(spark, {}), APPS)
    loads_df = loader.run(Run(TODAY, shared_marks=asked), [USERS]).filter(
        "appKey < 'c'"
    )
    assert values(loads_df, "appKey", "start_date") == [("a", march(2)), ("b", start)]
    assert "entries up to 2024-03-01 that name no app" in caplog.text


def test_landed_files_outside_window_are_not_reread(spark, tmp_path):
    def write_landing_files(day: int) -> None:
        # The date in the stats response body differs from the requested date.
        stats_body = json.dumps(
            [{"date": str(march(day)), "appKey": "a", "data": [{"revenue": day}]}]
        )
        tables = {
            "stats_responses": (
                (day, march(9), march(9), PULL_TIME, 200, stats_body),
                RESPONSE_SCHEMA,
            ),
            "report_manifests": (
                (
                    day,
                    USERS.name,
                    "a",
                    march(day),
                    PULL_TIME,
                    200,
                    json.dumps({"urls": [str(day)]}),
                ),
                MANIFEST_SCHEMA,
            ),
            "report_files": ((str(day), PULL_TIME, f"revenue\n{day}"), FILE_SCHEMA),
        }
        for table_name, (row, schema) in tables.items():
            df = create_local_dataframe(spark, [row], schema)
            df.write.mode("append").parquet(f"{landing_dir}/{table_name}.parquet")

    landing_dir = tmp_path / "landed here"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loader = Loader(
        warehouse, IndexedFeed(spark, str(landing_dir), warehouse.landing_index), APPS
    )
    write_landing_files(1)
    loader.run(Run(TODAY, march(1), march(1)), [STATS, USERS])
    # Zero out the files, preserving size and mtime, so that any attempt to reread them fails.
    for file in landing_dir.rglob("part-*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_landing_files(3)
    loader.run(Run(TODAY, start=march(2)), [STATS, USERS])
    for report in (STATS, USERS):
        rows = values(warehouse.destinations(report).read(), "date", "revenue")
        assert rows == [(march(1), 1.0), (march(3), 3.0)]
