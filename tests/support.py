"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from adtally.reports import Report
from adtally.session import create_local_dataframe

DAY = date(2024, 3, 3)
PULL_TIME = datetime(2024, 3, 5, 6)


def make_report_df(spark: SparkSession, report: Report, *rows: dict) -> DataFrame:
    """Build a report DataFrame. Omitted columns are null, except appKey, date and import_time."""
    full_rows = [
        {"appKey": "app", "date": DAY, "import_time": PULL_TIME, **row} for row in rows
    ]
    return create_local_dataframe(
        spark, [map(row.get, report.columns) for row in full_rows], report.schema
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def run_sql(sql: str, snapshot_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, snapshot_dir: str) -> None:
    columns, expected = run_sql(sql, snapshot_dir)
    assert actual_df.columns == columns, f"{actual_df.columns} != {columns}"
    assert_same_rows(values(actual_df), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def list_data_files(table_dir: Path | str) -> set[Path]:
    """Return the Parquet files in a table's date partitions, excluding metadata."""
    return {
        file
        for file in Path(table_dir).glob("**/date=*/*.parquet")
        if "_meta" not in file.parts
    }


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> list:
        rounded = (float(f"{v:.7g}") if isinstance(v, float) else v for v in row)
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)
