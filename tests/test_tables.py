from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from adtally.functions.measures import revenue_micros
from adtally.operators.versions import keep_latest
from adtally.reports import IMPRESSIONS, REPORTS, STATS, USERS
from adtally.session import map_concurrently, create_local_dataframe
from adtally.snapshot import Snapshot
from adtally.storage.day_table import DatePartitionedTable
from adtally.storage.history import BatchHistory
from adtally.storage.journal import LOG_SCHEMA, ImportLog
from adtally.storage.report_table import ReportTable
from adtally.storage.rollup import DailyRollup
from adtally.storage.scratch import (
    ScratchDir,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from adtally.storage.withholding import quarantine_devices
from tests.support import DAY, PULL_TIME, list_data_files, make_report_df, values

EARLIER = datetime(2024, 3, 4)


def ad(event_day: int | None, report_day: int, **overrides) -> dict:
    """Build an impression record with the given event day and report day in March 2024."""
    event_time = event_day and datetime(2024, 3, event_day, 12)
    return {
        "event_timestamp": event_time,
        "date": date(2024, 3, report_day),
        **overrides,
    }


def get_partition_days(files: set[Path]) -> set[int]:
    return {int(file.parent.name[-2:]) for file in files}


def test_missing_and_new_tables_read_as_empty_with_their_schema(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path / "t"), STATS)
    assert table.read().schema == STATS.schema and table.read().isEmpty()
    table.create()
    assert table.read().schema == STATS.schema and table.read().isEmpty()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_out_of_order_upserts_match_full_deduplication(
    spark, awkward, tmp_path, report
):
    df = Snapshot(spark, awkward).stored(report)
    table = ReportTable(spark, str(tmp_path), report)
    for bucket in (2, 0, 1, 0):
        table.upsert(
            df.filter(F.pmod(F.xxhash64("date", "import_time"), F.lit(3)) == bucket)
        )
    assert values(table.read()) == values(keep_latest(df, report))
    assert not any((tmp_path / "_meta" / "staging").iterdir())


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), IMPRESSIONS)
    existing = [
        ad(1, 1),
        ad(2, 2),
        ad(3, 4),
        ad(None, 5),
        ad(None, 6, country="other"),
        ad(7, 7),
    ]
    table.append(
        make_report_df(
            spark, IMPRESSIONS, *({**row, "import_time": EARLIER} for row in existing)
        )
    )
    files_before = list_data_files(tmp_path)

    batch = [ad(1, 9), ad(3, 9), ad(None, 9), ad(7, 9, country="new")]
    table.upsert(make_report_df(spark, IMPRESSIONS, *batch))

    assert get_partition_days(files_before & list_data_files(tmp_path)) == {2, 6, 7}
    assert [day.day for (day,) in values(table.read(), "date")] == [2, 6, 7, 9, 9, 9, 9]


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), IMPRESSIONS)
    table.append(
        make_report_df(
            spark, IMPRESSIONS, ad(1, 1), ad(1, 2), ad(3, 3), *[ad(4, 4)] * 2
        )
    )
    files_before = list_data_files(tmp_path)
    table.deduplicate()
    files_after = list_data_files(tmp_path)
    table.deduplicate()
    assert [day.day for (day,) in values(table.read(), "date")] == [2, 3, 4]
    assert (
        get_partition_days(files_before & files_after) == {3}
        and list_data_files(tmp_path) == files_after
    )


def test_inserted_replaced_and_moved_counts_are_mutually_exclusive(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), IMPRESSIONS)
    existing = [
        ad(1, 1, import_time=EARLIER),
        ad(2, 2, import_time=EARLIER),
        ad(None, 2),
    ]
    table.append(make_report_df(spark, IMPRESSIONS, *existing))
    batch = [
        ad(1, 2),
        ad(2, 2),
        ad(None, 2),
        ad(2, 2, country="new"),
        ad(2, 2, country="new"),
    ]
    changes_df = table.upsert_and_count(make_report_df(spark, IMPRESSIONS, *batch))
    count_columns = [
        "rows_imported",
        "inserted",
        "matched",
        "replaced",
        "moved_in",
        "moved_out",
    ]
    assert values(changes_df, "date", *count_columns) == [
        (date(2024, 3, 1), 0, 0, 0, 0, 0, 1),
        (date(2024, 3, 2), 5, 1, 3, 1, 1, 0),
    ]


def test_stale_row_does_not_replace_newer_version_in_another_partition(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), IMPRESSIONS)
    table.upsert(make_report_df(spark, IMPRESSIONS, ad(1, 2)))
    table.upsert(make_report_df(spark, IMPRESSIONS, ad(1, 1, import_time=EARLIER)))
    assert values(table.read(), "date", "import_time") == [
        (date(2024, 3, 2), PULL_TIME)
    ]


def test_upsert_finds_misdated_rows_in_externally_written_table(spark, tmp_path):
    path = str(tmp_path / "t")
    existing_df = make_report_df(spark, IMPRESSIONS, ad(1, 5, import_time=EARLIER))
    existing_df.write.partitionBy("date").parquet(path)
    ReportTable(spark, path, IMPRESSIONS).upsert(
        make_report_df(spark, IMPRESSIONS, ad(1, 2))
    )
    assert values(spark.read.parquet(path), "date") == [(date(2024, 3, 2),)]


def test_crash_after_partition_removal_causes_no_data_loss(
    spark, tmp_path, monkeypatch
):
    def remove_partitions_then_fail(
        table, staging, staged_partitions, emptied_partitions
    ):
        DatePartitionedTable._publish(table, staging, set(), staged_partitions)
        raise OSError("lost the connection")

    table = ReportTable(spark, str(tmp_path), USERS)
    table.append(make_report_df(spark, USERS, {"user_id": "stored"}))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ReportTable, "_publish", remove_partitions_then_fail)
        table.upsert(make_report_df(spark, USERS, {"user_id": "interrupted"}))
    assert spark.read.parquet(str(tmp_path)).isEmpty()

    reopened_table = ReportTable(spark, str(tmp_path), USERS)
    with pytest.raises(RuntimeError, match="partly published"):
        reopened_table.replace({f"date={DAY}"}, reopened_table.read())
    reopened_table.upsert(make_report_df(spark, USERS, {"user_id": "next"}))
    reopened_table.recover()
    assert values(reopened_table.read(), "user_id") == [
        ("interrupted",),
        ("next",),
        ("stored",),
    ]


@pytest.mark.parametrize(
    "days", [{"date=2024-03-05"}, None], ids=["named days", "its own days"]
)
def test_upsert_finds_misdated_row_after_explicit_or_dynamic_overwrite(
    spark, tmp_path, days
):
    table = ReportTable(spark, str(tmp_path), IMPRESSIONS)
    table.upsert(make_report_df(spark, IMPRESSIONS, ad(9, 9)))
    misdated_df = make_report_df(spark, IMPRESSIONS, ad(1, 5, import_time=EARLIER))
    table.replace(days, misdated_df)
    table.upsert(make_report_df(spark, IMPRESSIONS, ad(1, 2)))
    assert [day.day for (day,) in values(table.read(), "date")] == [2, 9]


def test_repeated_upsert_indexes_misdated_rows_once(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), IMPRESSIONS)
    for _ in range(3):
        table.upsert(
            make_report_df(spark, IMPRESSIONS, ad(1, 2), ad(1, 2), ad(None, 2))
        )
    index_files = (tmp_path / "_meta" / "strays_by_month").rglob("*.parquet")
    assert spark.read.parquet(*map(str, index_files)).count() == 2


def test_staged_files_are_published_without_copying(spark, tmp_path, monkeypatch):
    staged_inodes = set()

    def record_inodes_and_publish(table, *args):
        staged_inodes.update(
            file.stat().st_ino for file in tmp_path.glob("_meta/staging/**/*.parquet")
        )
        DatePartitionedTable._publish(table, *args)

    table = ReportTable(spark, str(tmp_path), USERS)
    table.append(make_report_df(spark, USERS, {"user_id": "stored"}))
    monkeypatch.setattr(ReportTable, "_publish", record_inodes_and_publish)
    table.upsert(make_report_df(spark, USERS, {"user_id": "new"}))
    assert staged_inodes == {file.stat().st_ino for file in list_data_files(tmp_path)}


def test_undo_restores_replaced_versions_and_keeps_later_loads(spark, tmp_path):
    later = datetime(2024, 3, 6)
    loads = {
        EARLIER: [ad(1, 1), ad(7, 7)],
        PULL_TIME: [ad(1, 2), ad(3, 3), ad(4, 4)],
        later: [ad(4, 4)],
    }
    table = ReportTable(spark, str(tmp_path / "table"), IMPRESSIONS)
    history = BatchHistory(table, str(tmp_path / "history"))
    for import_time, rows in loads.items():
        batch_df = make_report_df(
            spark, IMPRESSIONS, *({**row, "import_time": import_time} for row in rows)
        )
        history.record(str(import_time), batch_df)
        table.upsert(batch_df)
    files_before = list_data_files(table.path)

    history.undo(PULL_TIME, later)

    remaining_rows = values(table.read(), F.day("date"), "import_time")
    assert remaining_rows == [(1, EARLIER), (4, later), (7, EARLIER)]
    assert get_partition_days(files_before & list_data_files(table.path)) == {4, 7}
    assert history.undo(PULL_TIME, later) == set()
    history.undo(later, datetime.max)
    assert values(table.read(), F.day("date")) == [(1,), (7,)]


def test_quarantine_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table, quarantine_table = (
        ReportTable(spark, str(tmp_path / name), IMPRESSIONS) for name in "tw"
    )
    events = [(1, "bot"), (2, "bot"), (2, "d"), (3, "BOT")]
    impressions = [ad(day, day, advertising_id=device) for day, device in events]
    table.upsert(make_report_df(spark, IMPRESSIONS, *impressions))
    files_before = list_data_files(tmp_path)
    invalid_df = create_local_dataframe(spark, [("bot",)], "advertising_id string")
    quarantine_devices(table, quarantine_table, invalid_df)
    files_after = list_data_files(tmp_path)
    quarantine_devices(table, quarantine_table, invalid_df)
    assert values(table.read(), F.day("date"), "advertising_id") == [
        (2, "d"),
        (3, "BOT"),
    ]
    assert values(quarantine_table.read(), F.day("date")) == [(1,), (2,)]
    assert (
        get_partition_days(files_before & files_after) == {3}
        and list_data_files(tmp_path) == files_after
    )


def test_replace_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), USERS)
    table.append(make_report_df(spark, USERS, {"user_id": "stored"}))
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(
            {"date=2024-01-01"}, make_report_df(spark, USERS, {"user_id": "misplaced"})
        )
    assert values(table.read(), "user_id") == [("stored",)]


def test_log_rejects_incomplete_entries_and_records_each_load_once(spark, tmp_path):
    log = ImportLog(spark, str(tmp_path / "log"))
    assert log.read().isEmpty()
    entry = (DAY, PULL_TIME, USERS.name, 3, "007")
    for _ in range(2):
        log.record(
            "2024-03-05T06:00/a b", create_local_dataframe(spark, [entry], LOG_SCHEMA)
        )
    for incomplete in ((None, *entry[1:]), (DAY, None, *entry[2:])):
        with pytest.raises(ValueError, match="needs a data_date and an import_date"):
            log.record(
                "other", create_local_dataframe(spark, [entry, incomplete], LOG_SCHEMA)
            )
    assert values(log.read()) == [(*entry, "2024-03-05T06:00/a b")]


def test_compaction_merges_old_loads_and_preserves_all_entries(spark, tmp_path):
    log = ImportLog(spark, str(tmp_path))
    entries = [(DAY, datetime(2024, 3, day), USERS.name, day, "a") for day in (4, 5, 6)]
    for batch_id, entry in enumerate(entries):
        log.record(
            f"batch-{batch_id}", create_local_dataframe(spark, [entry], LOG_SCHEMA)
        )
        log.compact(before=entry[1])
    assert values(log.read().drop("load_id")) == entries
    partitions = {path.name for path in tmp_path.glob("load_id=*")}
    assert partitions == {"load_id=compacted", "load_id=batch-2"}


def test_rollup_is_idempotent_and_refreshes_only_affected_partitions(spark, tmp_path):
    rollup = DailyRollup(
        spark, str(tmp_path), STATS, lambda df: df.groupBy("date").agg(revenue_micros())
    )
    initial_rows = [
        {"date": date(2024, 3, day), "revenue": 2.0, "import_time": EARLIER}
        for day in (1, 3)
    ]
    rollup.apply(make_report_df(spark, STATS, *initial_rows))
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        rollup.apply(make_report_df(spark, STATS, {"revenue": 0.5}))
        assert values(rollup.summary.read()) == [
            (date(2024, 3, 1), 2_000_000),
            (DAY, 500_000),
        ]
    assert get_partition_days(files_before & list_data_files(tmp_path)) == {1}


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_dir_defaults_to_checkpoint_root_and_removes_only_itself(
    spark, tmp_path
):
    assert ScratchDir(spark).path.startswith(get_checkpoint_root(spark))
    (tmp_path / "other").mkdir()
    with ScratchDir(spark, parent=str(tmp_path)) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scratch_scope_deletes_materialized_files_on_exit(spark):
    with scratch_scope(spark):
        (df,) = map_concurrently(spark, materialize, [spark.range(3)])
        files = [Path(urlsplit(file).path) for file in df.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
