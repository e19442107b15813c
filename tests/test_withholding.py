import pytest

from adtally.reports import USERS
from adtally.storage import withholding
from adtally.storage.day_table import DatePartitionedTable
from adtally.storage.report_table import ReportTable
from tests.support import make_report_df, values


@pytest.mark.parametrize("few_devices", [True, False])
def test_retained_rows_are_shuffled_only_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, few_devices
):
    table, quarantine_table = (
        ReportTable(spark, str(tmp_path / name), USERS) for name in "ab"
    )
    table.upsert(
        make_report_df(
            spark, USERS, *({"advertising_id": ad_id} for ad_id in ("x", "y", None))
        )
    )
    if few_devices:
        monkeypatch.delattr(DatePartitionedTable, "_clustered")
    else:
        monkeypatch.setattr(withholding, "BROADCAST_DEVICES", 0)
    withholding.quarantine_devices(
        table, quarantine_table, make_report_df(spark, USERS, {"advertising_id": "x"})
    )
    assert values(table.read(), "advertising_id") == [(None,), ("y",)]
    assert values(quarantine_table.read(), "advertising_id") == [("x",)]
