import pytest

from adtally.catalog import discover_jobs
from adtally.cli import main
from adtally.definitions import load_definitions
from adtally.operators.versions import keep_latest
from adtally.reports import USERS
from adtally.snapshot import Snapshot
from adtally.storage.warehouse import Warehouse
from tests.support import assert_matches_sql, values

HISTORY_JOBS = (
    "collapsed_impressions",
    "late_arrival_profile",
    "rebuild_import_log",
    "replay_load_history",
    "restatement_impact",
    "revenue_as_known_at",
    "stats_version_history",
    "vanished_keys",
)


def test_adopt_then_ingest_loads_warehouse_and_reports_unmapped_apps(
    spark, awkward, tmp_path
):
    path_args = ["--data", awkward, "--warehouse", str(tmp_path)]
    assert main(["adopt", *path_args]) == 0
    assert (
        main(["ingest", *path_args, "--run-day", "2024-03-05", "--report", USERS.name])
        == 1
    )
    loaded_df = Warehouse(spark, str(tmp_path)).destinations(USERS).read()
    listed_df = loaded_df.filter("appKey <> 'unlisted'")
    assert_matches_sql(listed_df, load_definitions()["ingest_user_report"], awkward)
    assert listed_df.count() < loaded_df.count()


def test_job_results_match_between_warehouse_and_snapshot(spark, awkward, tmp_path):
    main(["adopt", "--data", awkward, "--warehouse", str(tmp_path)])
    job = discover_jobs()["reconcile_three_reports"]
    expected_df = job(spark, awkward).filter("appKey <> 'unmapped'")
    assert values(job(spark, str(tmp_path))) == values(expected_df)
    with pytest.raises(FileExistsError, match="already has an import log"):
        main(["adopt", "--data", str(tmp_path), "--warehouse", str(tmp_path)])


def test_history_audits_reject_warehouse_without_history(
    spark, awkward, tmp_path, caplog
):
    main(["adopt", "--data", awkward, "--warehouse", str(tmp_path)])
    assert "rows are left out, since app unmapped has no destination" in caplog.text
    for name in HISTORY_JOBS:
        with pytest.raises(ValueError, match="needs all versions"):
            discover_jobs()[name](spark, str(tmp_path))


def test_warehouse_with_history_supports_audits_and_rollback(spark, awkward, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path)]
    main(["adopt", "--data", awkward, *warehouse_args, "--keep-history"])
    job = discover_jobs()["stats_version_history"]
    expected_df = job(spark, awkward).filter("appKey <> 'unmapped'")
    assert values(job(spark, str(tmp_path))) == values(expected_df)

    main(["undo", *warehouse_args, "--start", "2024-02-20", "--end", "2025-01-01"])
    before = Snapshot(spark, awkward)
    after = Snapshot(spark, str(tmp_path))
    remaining_df = before.stored(USERS).filter(
        "appKey <> 'unmapped' AND import_time < '2024-02-20'"
    )
    assert values(after.current(USERS)) == values(keep_latest(remaining_df, USERS))
    assert values(after.import_log) == values(
        before.import_log.filter("import_date < '2024-02-20'")
    )


def test_dry_run_reports_failures_without_writing(spark, awkward, tmp_path):
    options = [
        "--run-day",
        "2024-03-05",
        "--report",
        USERS.name,
        "--dry-run",
        "--strict",
    ]
    assert (
        main(["ingest", "--data", awkward, "--warehouse", str(tmp_path), *options]) == 1
    )
    assert not any(tmp_path.iterdir())


def test_rejects_inverted_date_range_without_writing(awkward, tmp_path):
    date_args = ["--start-date", "2024-03-02", "--end-date", "2024-03-01"]
    with pytest.raises(ValueError, match="after the end"):
        main(["ingest", "--data", awkward, "--warehouse", str(tmp_path), *date_args])
    assert not any(tmp_path.iterdir())


def test_run_writes_job_result_to_output_path(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["run", "daily_network_revenue", "--data", awkward, "--output", output_path]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        load_definitions()["daily_network_revenue"],
        awkward,
    )


@pytest.mark.parametrize(
    ("job", "setting", "shown"),
    [
        ("resolve_load_window", "run_day=2025-06-10", "2025-06-08"),
        ("breakdown_report", "breakdowns=att,adSource", "providerName"),
        ("revenue_as_known_at", "closings=2024-02-10T08:30", "2024-02-10 08:30:00"),
    ],
)
def test_job_arguments_are_parsed_by_type(spark, awkward, capsys, job, setting, shown):
    main(["run", job, "--data", awkward, "--set", setting])
    assert shown in capsys.readouterr().out


def test_rejects_unknown_job_argument(awkward):
    with pytest.raises(ValueError, match="no argument 'day'"):
        main(
            ["run", "resolve_load_window", "--data", awkward, "--set", "day=2024-03-05"]
        )


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
