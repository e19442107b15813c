"""Read the impression and user reports from CSV files listed in one manifest per app and day.

Columns are resolved from each file's own header, so files with reordered, missing or extra columns
are read together in one pass.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from adtally.functions.json_text import (
    is_string,
    null_unless,
    parse_json,
    rejection_reason,
)
from adtally.functions.text import csv_fields, empty_as_null, parse_value, split_lines
from adtally.operators.frames import prefilter_by_keys, union_by_name
from adtally.operators.salting import join_salted
from adtally.reports import DETAIL_REPORTS, Report
from adtally.session import get_parquet_codec
from adtally.sources.fetched import FetchResult, build_error_columns
from adtally.storage.scratch import ScratchDir

MANIFEST_SCHEMA = (
    "manifest_id bigint, report_name string, appKey string, date date, pulled_at timestamp_ntz, "
    "status_code int, body string"
)
FILE_SCHEMA = "url string, fetched_at timestamp_ntz, body string"

_MANIFEST_BODY_SCHEMA = (
    StructType().add("code", VariantType()).add("urls", ArrayType(VariantType()))
)
# Data type of every column that can appear in either report's files.
_COLUMN_TYPES = {
    name: report.schema[name].dataType
    for report in DETAIL_REPORTS
    for name in report.file_columns
}


def validate_manifests(manifests: DataFrame) -> DataFrame:
    """Add ``urls`` to valid manifests and a rejection ``reason`` to invalid ones.

    A manifest is valid if it is a JSON object whose ``urls`` is an array of strings and
    that has no ``code`` key, which the platform uses to signal an error.
    """
    body = F.col("body")
    parsed = null_unless(
        parse_json(body, _MANIFEST_BODY_SCHEMA),
        lambda manifest: manifest["code"].isNull()
        & F.forall(manifest["urls"], is_string),
    )
    return manifests.withColumn(
        "urls", parsed["urls"].cast("array<string>")
    ).withColumn("reason", F.when(F.col("urls").isNull(), rejection_reason(body)))


def list_urls(manifests: DataFrame) -> DataFrame:
    """Return one row per ``url`` in each valid manifest, with its zero-based ``position``."""
    return (
        _explode_manifest_urls(manifests)
        .filter(F.col("url").isNotNull())
        .drop("reason", "refused_body")
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into one row per data line.

    Replaces ``body`` with ``line_no``, ``line``, the typed columns of both reports and ``reason``,
    which is null for a valid line and otherwise ``malformed`` or ``bad_value``. A file without a
    header produces a single row with reason ``no_header``.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    fields = F.col("_fields")
    positions = F.col("_positions")
    # Give each raw value its own column; inlining them would exceed the JVM's compilation size limit.
    raw_values = {
        f"_{name}": empty_as_null(F.get(fields, positions[i]))
        for i, name in enumerate(_COLUMN_TYPES)
    }
    lines = (
        _extract_data_lines(files, passthrough_cols)
        .withColumn("_fields", csv_fields(F.col("line")))
        .withColumns(raw_values)
        .withColumns(
            {
                name: parse_value(F.col(f"_{name}"), dtype)
                for name, dtype in _COLUMN_TYPES.items()
            }
        )
    )
    parse_failures = [
        F.col(f"_{name}").isNotNull() & F.col(name).isNull()
        for name, dtype in _COLUMN_TYPES.items()
        if dtype != StringType()
    ]
    reason = (
        F.when(F.col("line").isNull(), "no_header")
        .when(~F.array_size(fields).eqNullSafe(F.col("_width")), "malformed")
        .when(reduce(or_, parse_failures), "bad_value")
    )
    return lines.select(
        *passthrough_cols, "line_no", "line", reason.alias("reason"), *_COLUMN_TYPES
    )


def read_manifest_lines(
    manifests: DataFrame, files: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the parsed lines of each manifest's files, joined with the manifest's columns.

    Each invalid manifest and each URL without a file produces one row with a ``reason`` and no line
    data; the former also includes its ``refused_body``. A manifest can be loaded only if none of its
    rows has a reason.
    """
    manifest_entries = scratch.keep(_explode_manifest_urls(manifests))
    manifest_urls = manifest_entries.filter(F.col("url").isNotNull()).drop(
        "reason", "refused_body"
    )
    invalid_manifests = manifest_entries.filter(F.col("reason").isNotNull())
    # Anti-joining on URL alone keeps the file bodies out of all but one join, and lets
    # Spark avoid shuffling them whenever the URL list is small enough to broadcast.
    missing_files = manifest_urls.join(files.select("url"), "url", "left_anti")
    bodies = prefilter_by_keys(files.select("url", "body"), manifest_urls, "url")
    lines = parse_lines(join_salted(bodies, manifest_urls, "url", scratch))
    return union_by_name(
        [
            lines,
            invalid_manifests,
            missing_files.withColumn("reason", F.lit("missing_file")),
        ]
    )


def read_details(
    report: Report, manifests: DataFrame, files: DataFrame, scratch: ScratchDir
) -> FetchResult:
    """Read rows from the report's error-free manifests, adding the app key, date and pull time."""
    report_manifests = manifests.filter(F.col("report_name") == report.name)
    reason = F.col("reason")
    lines = scratch.keep(
        read_manifest_lines(report_manifests, files, scratch).select(
            F.col("manifest_id").alias("answer_id"),
            *report.file_columns,
            "appKey",
            "date",
            F.col("pulled_at").alias("import_time"),
            "reason",
            "refused_body",
            "status_code",
            *(
                F.when(reason.isNotNull(), F.col(name)).alias(name)
                for name in ("url", "line_no")
            ),
        ),
        get_parquet_codec(scratch.spark),
    )
    errors = lines.filter(reason.isNotNull()).select(
        "answer_id",
        "appKey",
        F.col("date").alias("first_date"),
        F.col("date").alias("last_date"),
        "reason",
        "url",
        "line_no",
        F.lit(None).cast("int").alias("file_status"),
        "status_code",
        *build_error_columns(F.col("refused_body")),
    )
    # Materialize the IDs so that Spark knows their size and can broadcast them to avoid a shuffle.
    failed_manifest_ids = scratch.keep(errors.select("answer_id").distinct())
    valid_rows = lines.join(failed_manifest_ids, "answer_id", "left_anti")
    return FetchResult(valid_rows.select("answer_id", *report.columns), errors)


def _explode_manifest_urls(manifests: DataFrame) -> DataFrame:
    """Explode manifests to one row per URL; an empty or invalid one gets a row with a null URL."""
    exploded_urls = F.posexplode_outer("urls").alias("position", "url")
    rejected_body = F.when(F.col("reason").isNotNull(), F.col("body")).alias(
        "refused_body"
    )
    return (
        validate_manifests(manifests)
        .select("*", rejected_body, exploded_urls)
        .drop("body", "urls")
    )


def _extract_data_lines(files: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Return the non-empty lines after each header, or a single null line if there is no header.

    ``_width`` is the number of header columns. ``_positions`` holds the zero-based index of each
    known column's first occurrence in the header, or -1 if it is missing.
    """
    first_line = F.col("_lines")[0]
    header = F.col("_header")
    line = F.col("line")

    def get_header_index(name: Column) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    return (
        files.withColumn("_lines", split_lines(F.col("body")))
        .withColumn("_header", F.when(first_line != "", F.split(first_line, ",")))
        .select(
            *passthrough_cols,
            F.array_size(header).alias("_width"),
            F.transform(F.lit(list(_COLUMN_TYPES)), get_header_index).alias(
                "_positions"
            ),
            F.when(header.isNotNull(), F.col("_lines")).alias("_lines"),
        )
        .select("*", F.posexplode_outer("_lines").alias("_offset", "line"))
        .filter(line.isNull() | ((F.col("_offset") > 0) & (line != "")))
        .withColumn("line_no", F.coalesce(F.col("_offset") + 1, F.lit(1)).cast("long"))
    )
