"""Audit raw responses for errors, malformed lines, missing files and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from adtally.functions.json_text import (
    TEXT_MAP,
    parse_json,
    tag_strings,
    tagged_type,
    untag,
)
from adtally.functions.text import empty_as_null, split_lines
from adtally.operators.frames import filter_not_null
from adtally.plans.windows import Run, earliest_day
from adtally.reports import DETAIL_REPORTS
from adtally.sources.detail_files import (
    validate_manifests,
    list_urls,
    read_manifest_lines,
    parse_lines,
)
from adtally.sources.stats_answers import (
    ELEMENT_SCHEMA,
    RECORD_SCHEMA,
    validate_responses,
)
from adtally.storage.scratch import ScratchDir

_TEXT_ARRAY = ArrayType(StringType())


def find_error_responses(responses: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return responses whose body must fail a load, with the reason and requested date range."""
    stats_errors = filter_not_null(validate_responses(responses), "reason").select(
        F.lit("stats"), "response_id", "reason", "status_code", "start_date", "end_date"
    )
    manifest_errors = filter_not_null(validate_manifests(manifests), "reason").select(
        F.lit("manifest"), "manifest_id", "reason", "status_code", "date", "date"
    )
    columns = [
        "source",
        "answer_id",
        "reason",
        "status_code",
        "first_date",
        "last_date",
    ]
    return stats_errors.toDF(*columns).union(manifest_errors)


def find_malformed_lines(files: DataFrame) -> DataFrame:
    """Return every line in the downloaded files that would fail a load, with the reason."""
    return filter_not_null(parse_lines(files), "reason").select(
        "url", "line_no", "reason", "line"
    )


def rows_pulled(
    requests: DataFrame, manifests: DataFrame, files: DataFrame
) -> DataFrame:
    """Count rows pulled per request (``report_name``, ``appKey``, ``date``), including zeros."""
    request_keys = ["report_name", "appKey", "date"]
    requested_manifests = manifests.join(requests, request_keys, "left_semi")
    lines = read_manifest_lines(
        requested_manifests, files, ScratchDir(files.sparkSession)
    )
    manifest_results = lines.groupBy(*request_keys, "manifest_id").agg(
        (F.count("reason") > 0).alias("bad"), F.count("*").alias("lines")
    )
    row_counts = manifest_results.groupBy(*request_keys).agg(
        F.count_if("bad").alias("bad_manifests"),
        F.sum(F.when(~F.col("bad"), F.col("lines"))).alias("rows_pulled"),
    )
    pull_counts = requested_manifests.groupBy(*request_keys).agg(
        F.count("*").alias("manifests"), F.count_distinct("pulled_at").alias("pulls")
    )
    spine = requests.select(*request_keys)
    return (
        spine.join(pull_counts, request_keys, "left")
        .join(row_counts, request_keys, "left")
        .fillna(0)
    )


def find_days_to_refetch(manifests: DataFrame, files: DataFrame, run: Run) -> DataFrame:
    """Find detail requests whose latest pull failed validation and must be retried.

    ``days_left`` is the time left in the platform's retention window; negative means expired.
    """
    request_keys = ["report_name", "appKey", "date"]
    details = _filter_detail_reports(manifests)
    scratch = ScratchDir(files.sparkSession)
    latest = scratch.keep(
        details.groupBy(*request_keys).agg(F.max("pulled_at").alias("pulled_at"))
    )
    lines = read_manifest_lines(
        details.join(latest, latest.columns, "left_semi"), files, scratch
    )
    return (
        filter_not_null(lines, "reason")
        .groupBy(*latest.columns)
        .agg(F.array_join(F.sort_array(F.collect_set("reason")), ",").alias("reasons"))
        .withColumn("days_left", F.datediff("date", earliest_day(run)))
    )


def reconcile_manifest_files(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each listed or downloaded URL as ``ok``, ``missing`` (no file) or ``orphan``."""
    listings = list_urls(manifests)
    listing_counts = listings.groupBy("url").agg(
        F.count("*").alias("listings"),
        F.count_distinct("manifest_id").alias("manifests"),
        F.min("manifest_id").alias("first_manifest_id"),
    )
    state = (
        F.when(F.col("fetched_at").isNull(), "missing")
        .when(F.col("listings").isNull(), "orphan")
        .otherwise("ok")
    )
    joined = listing_counts.join(files.select("url", "fetched_at"), "url", "full")
    return joined.withColumn("state", state).fillna(0, ["listings", "manifests"])


def audit_csv_headers(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each detail report's CSV headers with its expected columns."""
    headers = files.select("url", split_lines(F.col("body")).alias("text")).select(
        "url",
        empty_as_null(F.col("text")[0]).alias("header"),
        F.size(F.array_remove("text", "")).alias("lines"),
    )
    header_counts = (
        list_urls(_filter_detail_reports(manifests))
        .select("report_name", "url")
        .distinct()
        .join(filter_not_null(headers, "header"), "url")
        .groupBy("report_name", "header")
        .agg(F.count("*").alias("files"), F.sum(F.col("lines") - 1).alias("data_lines"))
    )
    actual = F.split("header", ",")
    expected = F.coalesce(
        *(
            F.when(F.col("report_name") == report.name, F.lit(report.file_columns))
            for report in DETAIL_REPORTS
        )
    )
    extra = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    return header_counts.withColumns(
        {
            "missing_columns": F.array_join(F.array_except(expected, actual), ","),
            "extra_columns": F.array_join(extra, ","),
            "reordered": F.array_intersect(actual, expected)
            != F.array_intersect(expected, actual),
        }
    )


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Count occurrences of each field by JSON type, in records and their ``data`` elements.

    ``known`` is false for fields that a load drops.
    """
    level = F.col("level")
    field = F.col("field")
    is_known = F.when(
        level == "record", field.isin(RECORD_SCHEMA.fieldNames())
    ).otherwise(field.isin(ELEMENT_SCHEMA.fieldNames()))
    lineage_columns = ["response_id", "pulled_at"]
    members = F.col("members")
    entry = F.col("entry")
    items = F.explode(parse_json(tag_strings(F.col("body")), _TEXT_ARRAY))
    records = responses.select(*lineage_columns, items.alias("item")).select(
        *lineage_columns, _object_entries(F.col("item")).alias("members")
    )

    # Prepend each record to its data elements so that each body is parsed only once.
    data = F.get(F.filter(members, lambda member: untag(member["key"]) == "data"), 0)[
        "value"
    ]
    elements = F.from_json(
        F.when(tagged_type(data) == "array", data).otherwise("[]"), _TEXT_ARRAY
    )
    objects = F.array_prepend(F.transform(elements, _object_entries), members)
    return (
        records.select(
            *lineage_columns, F.posexplode(objects).alias("position", "members")
        )
        .withColumn("entry", F.explode(members))
        .groupBy(
            F.when(F.col("position") == 0, "record").otherwise("data").alias("level"),
            untag(entry["key"]).alias("field"),
            tagged_type(entry["value"]).alias("json_type"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("response_id").alias("responses"),
            F.min("pulled_at").alias("first_pulled_at"),
        )
        .withColumn("known", is_known)
    )


def _filter_detail_reports(manifests: DataFrame) -> DataFrame:
    return manifests.filter(
        F.col("report_name").isin([report.name for report in DETAIL_REPORTS])
    )


def _object_entries(item: Column) -> Column:
    """Return a tagged item's entries if it is an object. Duplicate keys keep the last value."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        count = F.size(entries)

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(F.slice(keys, index + 2, count), entry["key"])

        has_duplicates = F.size(F.array_distinct(keys)) < count
        return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        )

    parsed = F.when(
        tagged_type(item) == "object", F.map_entries(F.from_json(item, TEXT_MAP))
    )
    return F.transform(F.array(parsed), deduplicate_keys)[0]
