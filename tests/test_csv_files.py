import gzip
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from adtally.reports import IMPRESSIONS, USERS
from adtally.sources.csv_files import archive_pulls, export_csv, read_archive, read_csv
from adtally.storage.report_table import ReportTable
from tests.support import DAY, make_report_df, values

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_export_writes_plain_csv_with_header_and_overwrites_previous_export(
    spark, tmp_path
):
    export_csv(make_report_df(spark, USERS, {"user_id": "earlier"}), str(tmp_path))
    row = {"user_id": " 007 ", "segment": 'a,"b"', "placement": "", "impressions": 3}
    export_csv(make_report_df(spark, USERS, row), str(tmp_path))
    (csv_file,) = tmp_path.glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        ",".join(USERS.columns),
        ',,, 007 ,"a,""b""",,,,3,,app,2024-03-03,2024-03-05 06:00:00',
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep")
    for target in (tmp_path, notes_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_csv(make_report_df(spark, USERS, {}), str(target))
    assert notes_file.read_text() == "keep"


def test_export_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    texts = [
        "\r",
        "a\r",
        "\r\n",
        "\n\n",
        '"',
        '""',
        '\\"',
        "\\",
        "#x",
        " ",
        "\t",
        "null",
        "\\N",
    ]
    texts += ["a\0b", "\ufeffx", "\u2028", "ad_unit", "x" * 100_000]
    rows = [{"ad_unit": text, "AB_Testing": text} for text in texts]
    rows += [
        {"revenue": number}
        for number in (5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1e-7)
    ]
    df = make_report_df(spark, USERS, *rows)
    export_csv(df, str(tmp_path))
    assert values(read_csv(spark, str(tmp_path), USERS.schema)) == values(df)


def test_header_mismatch_fails_unless_reading_by_position(spark, tmp_path):
    df = make_report_df(spark, USERS, {"ad_unit": "banner"})
    export_csv(df.toDF(*reversed(df.columns)), str(tmp_path))
    assert values(
        read_csv(spark, str(tmp_path), USERS.schema, by_position=True)
    ) == values(df)
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), USERS.schema).collect()


def test_append_with_type_mismatch_leaves_table_unchanged(spark, tmp_path):
    staging_dir = tmp_path / "staged"
    table = ReportTable(spark, str(tmp_path / "table"), USERS)
    table.append(make_report_df(spark, USERS, {"user_id": "stored"}))
    export_csv(make_report_df(spark, USERS, {"user_id": "good"}), str(staging_dir))
    # Synthetic malformed row with a non-numeric revenue value.
    (staging_dir / "bad.csv").write_text(
        "header\n,,,,,,,,1,abc,app,2024-03-03,2024-03-05 06:00:00\n"
    )
    with pytest.raises(SPARK_ERRORS):
        table.append(read_csv(spark, str(staging_dir), USERS.schema, by_position=True))
    assert values(table.read(), "user_id") == [("stored",)]


def test_archive_partitions_by_lineage_columns_and_prunes_by_date(spark, tmp_path):
    expected_rows = [
        {"appKey": "007"},
        {"appKey": ""},
        {"appKey": "1e3", "country": "NA"},
    ]
    df = make_report_df(spark, IMPRESSIONS, *expected_rows, {"date": date(2024, 3, 4)})
    for _ in range(2):
        archive_pulls(df, IMPRESSIONS, str(tmp_path))
    (out_of_range_file,) = tmp_path.glob(
        "appKey=app/date=2024-03-04/import_time=*/*.csv.gz"
    )
    header = gzip.decompress(out_of_range_file.read_bytes()).decode().splitlines()[0]
    assert header.split(",") == IMPRESSIONS.file_columns
    # Corrupt the file so that the read fails unless its partition is pruned.
    out_of_range_file.write_bytes(b"not gzip")
    result_df = read_archive(spark, str(tmp_path), IMPRESSIONS, DAY, DAY)
    assert values(result_df) == values(
        make_report_df(spark, IMPRESSIONS, *expected_rows)
    )
