"""Read and write reports as CSV directories: staging exports and a gzip archive.

Values round-trip unchanged, except that empty strings become null and timestamps are truncated to
whole seconds.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from adtally.functions.dates import DATE_FORMAT, TIMESTAMP_FORMAT, truncate_to_seconds
from adtally.reports import LINEAGE_COLUMNS, Report
from adtally.session import create_local_dataframe
from adtally.storage.files import HadoopPath

# Spark's defaults would trim spaces and escape quotes with a backslash, which changes key values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "multiLine": True,
    "enableDateTimeParsingFallback": False,
}
_EXPORT_FILE = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")


def export_csv(df: DataFrame, path: str) -> None:
    """Write a directory of UTF-8 CSV files with headers, overwriting any previous export.

    Raises ``FileExistsError`` if the path contains anything else, so a typo cannot cause data loss.
    """
    existing_names = HadoopPath(df.sparkSession, path).children()
    if unexpected := sorted(
        name for name in existing_names if not _EXPORT_FILE.fullmatch(name)
    ):
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected[0]}"
        )
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, by_position: bool = False
) -> DataFrame:
    """Read plain or gzip CSV files with headers, failing on any value that does not match its type.

    A header that differs from the schema also fails the job, unless ``by_position`` is set.
    """
    return _create_reader(spark, schema).csv(path, enforceSchema=by_position)


def archive_pulls(df: DataFrame, report: Report, path: str) -> None:
    """Archive detail rows as gzip CSV, partitioned as ``appKey=/date=/import_time=``.

    The files match the platform's format. Re-archiving a pull overwrites its partition.
    """
    archive_df = df.select(*report.columns).withColumn(
        "import_time", truncate_to_seconds("import_time")
    )
    # Dynamic partition overwrite is slow to commit, and unnecessary for a new archive.
    mode = "overwrite" if HadoopPath(df.sparkSession, path).exists() else "error"
    writer = (
        archive_df.hint("rebalance", *LINEAGE_COLUMNS)
        .write.mode(mode)
        .partitionBy(*LINEAGE_COLUMNS)
    )
    writer.options(
        **_CSV_OPTIONS, compression="gzip", partitionOverwriteMode="dynamic"
    ).csv(path)


def read_archive(
    spark: SparkSession, path: str, report: Report, first_day: date, last_day: date
) -> DataFrame:
    """Read a date range from the archive without listing or opening files in other partitions."""
    days = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    path_glob = f"{path}/appKey=*/date={{{','.join(map(str, days))}}}"
    if not HadoopPath(spark, path_glob).has_matches():
        return create_local_dataframe(spark, [], report.schema)
    df = (
        _create_reader(spark, report.schema)
        .option("basePath", path)
        .csv(path_glob, enforceSchema=False)
    )
    # An empty app key is written to the null partition. Detail rows never have a null app key.
    return df.select(*report.columns).fillna("", ["appKey"])


def _create_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
