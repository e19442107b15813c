"""Test that bulk writes are compressed and avoid unnecessary sorts and shuffles."""

import pytest
from pyspark.sql import DataFrameWriter

from adtally.reports import IMPRESSIONS
from adtally.session import create_local_dataframe
from adtally.sources.detail_files import FILE_SCHEMA, MANIFEST_SCHEMA, read_details
from adtally.storage.report_table import ReportTable
from adtally.storage.scratch import ScratchDir
from adtally.streaming.replay import replay
from tests.support import DAY, PULL_TIME, make_report_df, values

CODEC_KEY = "spark.sql.parquet.compression.codec"


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path, chosen):
    table = ReportTable(spark, str(tmp_path / "table"), IMPRESSIONS)
    try:
        if chosen:
            spark.conf.set(CODEC_KEY, chosen)
        table.upsert(make_report_df(spark, IMPRESSIONS, {}))
    finally:
        spark.conf.unset(CODEC_KEY)
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {
        chosen or "zstd"
    }


def test_replay_delivers_each_row_once_without_partitioned_write(spark, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    df = make_report_df(
        spark, IMPRESSIONS, *({"user_id": str(n % 20)} for n in range(60)), {}
    )
    batches = []

    def record_batch(batch_df, _):
        batches.append(values(batch_df, "user_id"))

    replay(
        lambda stream_df: stream_df.writeStream.foreachBatch(record_batch),
        (df, "user_id"),
    )
    assert len(batches) == 3 and sum(map(len, batches)) == 61
    assert sum(len(set(batch)) for batch in batches) == 21


def test_upsert_into_empty_table_skips_key_lookup_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_partitions_of = ReportTable.partitions_of

    def explain_and_get_partitions(table, rows):
        rows.explain()
        return original_partitions_of(table, rows)

    monkeypatch.setattr(ReportTable, "partitions_of", explain_and_get_partitions)
    table = ReportTable(spark, str(tmp_path / "table"), IMPRESSIONS)
    table.create()
    table.upsert(make_report_df(spark, IMPRESSIONS, {}))
    assert "key_hash" not in capsys.readouterr().out
    assert table.read().count() == 1


def test_parsed_lines_use_same_codec_as_tables(spark):
    # The manifest and its file are synthetic test data.
    manifest = (1, IMPRESSIONS.name, "app", DAY, PULL_TIME, 200, '{"urls": ["file"]}')
    manifests_df = create_local_dataframe(spark, [manifest], MANIFEST_SCHEMA)
    files_df = create_local_dataframe(
        spark, [("file", PULL_TIME, "revenue\n5")], FILE_SCHEMA
    )
    with ScratchDir(spark) as scratch:
        result = read_details(IMPRESSIONS, manifests_df, files_df, scratch)
        assert values(result.rows, "revenue") == [(5.0,)]
        assert {path.split(".")[-2] for path in result.problems.inputFiles()} == {
            "zstd"
        }
