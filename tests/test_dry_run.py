from adtally.reports import IMPRESSIONS
from adtally.storage import report_table
from tests.support import make_report_df, values


def test_dry_run_counts_changes_without_joining_existing_rows(
    spark, tmp_path, monkeypatch, capsys
):
    table = report_table.ReportTable(spark, str(tmp_path / "table"), IMPRESSIONS)
    table.upsert(make_report_df(spark, IMPRESSIONS, {"user_id": "a"}, {"user_id": "b"}))
    batch_df = make_report_df(
        spark, IMPRESSIONS, {"user_id": "b", "revenue": 2.0}, {"user_id": "c"}
    )
    monkeypatch.setattr(report_table, "materialize", lambda df: df)
    changes_df = table.upsert_and_count(batch_df, dry_run=True)
    changes_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert values(changes_df, "inserted", "replaced", "change_micros") == [
        (1, 1, 2_000_000)
    ]
