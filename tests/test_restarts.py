"""Tests that a restarted load does not repeat a completed upsert. All responses are synthetic."""

from dataclasses import replace

import pytest

from adtally.ingest.drill import (
    InjectedFailure,
    PublishFailureWarehouse,
    run_with_injected_failures,
)
from adtally.ingest.loader import Loader
from adtally.plans.windows import Run
from adtally.reports import USERS
from adtally.storage.report_table import ReportTable
from adtally.storage.warehouse import Warehouse
from tests.support import DAY, make_report_df, values
from tests.test_loader import APPS, TODAY, march, make_user_feed


@pytest.fixture
def loader(spark, tmp_path) -> Loader:
    feed = make_user_feed(spark, {("a", 2): "1", ("a", 3): "3"})
    return Loader(Warehouse(spark, str(tmp_path)), feed, APPS)


def test_load_interrupted_twice_writes_partitions_once(loader, tmp_path):
    run_with_injected_failures(loader, Run(TODAY, start=march(2)), [USERS])
    assert values(loader.warehouse.destinations(USERS).read(), "revenue") == [
        (1,),
        (3,),
    ]
    assert values(loader.warehouse.log.read(), "data_date", "rows_imported") == [
        (march(3), 4)
    ]
    assert not list(tmp_path.glob("*/_meta/retired/**/*.parquet"))


def test_restart_upserts_rows_restated_since_failure(spark, loader):
    run = Run(TODAY, start=march(2))
    failing_warehouse = PublishFailureWarehouse(spark, loader.warehouse.root)
    with pytest.raises(InjectedFailure):
        replace(loader, warehouse=failing_warehouse).run(run, [USERS])
    replace(loader, feed=make_user_feed(spark, {("a", 2): "1", ("a", 3): "4"})).run(
        run, [USERS]
    )
    assert values(loader.warehouse.destinations(USERS).read(), "revenue") == [
        (1,),
        (4,),
    ]


def test_same_value_in_different_column_counts_as_new_batch(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path), USERS)
    for column in ("user_id", "segment"):
        table.upsert(make_report_df(spark, USERS, {column: "x"}), load_id="load")
    assert values(table.read(), "user_id", "segment") == [(None, "x"), ("x", None)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_upsert_is_reapplied_after_intervening_write(spark, tmp_path, write):
    table = ReportTable(spark, str(tmp_path), USERS)
    batch_df = make_report_df(spark, USERS, {})
    partitions = table.upsert(batch_df, load_id="load")
    if write == "append":
        table.append(batch_df)
    else:
        table.replace(partitions, batch_df.limit(0))
    for _ in range(2):
        assert table.upsert(batch_df, load_id="load") == {f"date={DAY}"}
        assert values(table.read()) == values(batch_df)
