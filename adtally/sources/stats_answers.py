"""Parse stats responses: JSON arrays of records with per-country metrics nested in ``data``."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from adtally.functions.dates import date_range
from adtally.functions.json_text import (
    is_absent,
    is_integer,
    is_string,
    null_unless,
    parse_json,
    rejection_reason,
)
from adtally.functions.text import empty_as_null, is_finite, parse_value
from adtally.reports import STATS, STATS_DIMENSIONS, STATS_MEASURES
from adtally.session import setting
from adtally.sources.fetched import FetchResult, build_error_columns
from adtally.storage.scratch import ScratchDir

log = logging.getLogger(__name__)

RESPONSE_SCHEMA = (
    "response_id bigint, start_date date, end_date date, pulled_at timestamp_ntz, "
    "status_code int, body string"
)

# String fields are declared as variants so that validation can detect a number or object value.
ELEMENT_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in STATS_MEASURES]
    + [StructField("countryCode", VariantType())]
)
RECORD_SCHEMA = StructType(
    [StructField(name, VariantType()) for name in ("date", *STATS_DIMENSIONS)]
    + [StructField("data", ArrayType(ELEMENT_SCHEMA))]
)
_RECORD_FIELDS = ("date", *STATS_DIMENSIONS)
_ELEMENT_FIELDS = (*STATS_MEASURES, "countryCode")

# By default a scan decodes 4,096 rows at once into non-spillable memory; a body can be megabytes.
_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
_READER_BATCH_SIZE = 64


def validate_responses(responses: DataFrame, any_level: bool = False) -> DataFrame:
    """Add parsed ``records`` to valid responses and a rejection ``reason`` to invalid ones.

    A single type mismatch invalidates the whole body. The HTTP status is ignored because the
    platform can return errors with any status. See :func:`read_stats` for ``any_level``.
    """
    body = F.col("body")
    records = null_unless(
        parse_json(body, ArrayType(_build_record_schema(any_level))),
        lambda parsed: F.forall(
            parsed, lambda record: _is_valid_record(record, any_level)
        ),
    )
    return responses.withColumn("records", records).withColumn(
        "reason", F.when(F.col("records").isNull(), rejection_reason(body))
    )


def explode_affected_dates(responses: DataFrame, any_level: bool = False) -> DataFrame:
    """Explode each response by ``date``: its record dates, or its requested dates if invalid."""
    records = F.col("records")

    def get_record_dates(record: Column) -> Column:
        element_dates = F.transform(
            record["data"], lambda element: _text(element["date"])
        )
        record_dates = F.array(_text(record["date"]))
        return (
            F.coalesce(F.concat(record_dates, element_dates), record_dates)
            if any_level
            else record_dates
        )

    response_dates = F.array_distinct(
        F.flatten(F.transform(records, get_record_dates))
    ).cast("array<date>")
    affected_dates = F.coalesce(
        response_dates, date_range(F.col("start_date"), F.col("end_date"))
    )
    return validate_responses(responses, any_level).withColumn(
        "date", F.explode_outer(affected_dates)
    )


def read_stats(
    responses: DataFrame,
    scratch: ScratchDir,
    requests: DataFrame | None = None,
    any_level: bool = False,
) -> FetchResult:
    """Flatten responses to one row per ``data`` element, using ``pulled_at`` as ``import_time``.

    A record without elements produces one row with null metrics. Missing fields and empty strings
    become null and unknown fields are dropped. Each body is parsed once, with no shuffle. If
    ``requests`` is given, rows outside its overall date range are filtered out.

    A known field at the wrong nesting level (on the record instead of its elements, or vice versa)
    is logged as a warning. It is read only with ``any_level``, as a fallback when the expected
    level has no value.
    """
    record = F.col("record")
    element = F.col("element")
    reason = F.col("reason")
    fallback_structs = dict.fromkeys(_RECORD_FIELDS, element) | dict.fromkeys(
        _ELEMENT_FIELDS, record
    )

    def extract_field(struct: Column, name: str) -> Column:
        return struct[name] if name in STATS_MEASURES else _text(struct[name])

    flattened_df = (
        validate_responses(responses, any_level)
        .withColumn("body", F.when(reason.isNotNull(), F.col("body")))
        .withColumn("record", F.explode_outer("records"))
        .filter(record.isNotNull() | reason.isNotNull())
        .withColumns({name: extract_field(record, name) for name in _RECORD_FIELDS})
        .withColumn("element", F.explode_outer("record.data"))
        .withColumns({name: extract_field(element, name) for name in _ELEMENT_FIELDS})
    )
    if any_level:
        flattened_df = flattened_df.withColumns(
            {
                name: F.coalesce(name, extract_field(struct, name))
                for name, struct in fallback_structs.items()
            }
        )
    misplaced_fields = [
        F.when(struct[name].isNotNull(), name)
        for name, struct in fallback_structs.items()
    ]
    flattened_df = flattened_df.withColumn("date", F.col("date").cast("date")).select(
        F.col("response_id").alias("answer_id"),
        F.col("start_date").alias("first_date"),
        F.col("end_date").alias("last_date"),
        F.col("pulled_at").alias("import_time"),
        F.concat_ws(" ", *misplaced_fields).alias("moved"),
        "reason",
        "status_code",
        "body",
        *_RECORD_FIELDS,
        *_ELEMENT_FIELDS,
    )
    if requests is not None:
        date_bounds = requests.agg(F.min("date"), F.max("date")).first()
        flattened_df = flattened_df.filter(
            reason.isNotNull() | F.col("date").between(*date_bounds)
        )
    spark = responses.sparkSession
    with setting(
        spark,
        _READER_BATCH_SIZE_KEY,
        min(int(spark.conf.get(_READER_BATCH_SIZE_KEY)), _READER_BATCH_SIZE),
    ):
        flattened_df = scratch.keep(flattened_df)
    _warn_misplaced_fields(flattened_df, any_level)
    errors_df = flattened_df.filter(reason.isNotNull()).select(
        "answer_id",
        "appKey",
        "first_date",
        "last_date",
        "reason",
        F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("int").alias("file_status"),
        "status_code",
        *build_error_columns(F.col("body")),
    )
    return FetchResult(
        flattened_df.filter(reason.isNull()).select("answer_id", *STATS.columns),
        errors_df,
    )


def _build_record_schema(any_level: bool) -> StructType:
    """Build a schema with all known fields at both nesting levels.

    Without ``any_level``, misplaced fields are only detected, so they accept any JSON value.
    """

    def merge_fields(
        expected: list[StructField], misplaced: list[StructField]
    ) -> list[StructField]:
        string_fields = [StructField(field.name, StringType()) for field in misplaced]
        return expected + (misplaced if any_level else string_fields)

    record_fields = RECORD_SCHEMA.fields[:-1]
    element_fields = ELEMENT_SCHEMA.fields
    data_field = StructField(
        "data", ArrayType(StructType(merge_fields(element_fields, record_fields)))
    )
    return StructType([*merge_fields(record_fields, element_fields), data_field])


def _warn_misplaced_fields(df: DataFrame, any_level: bool) -> None:
    misplaced_df = df.filter(F.col("moved") != "").select(
        F.explode(F.split("moved", " ")).alias("field")
    )
    outcome = "read there" if any_level else "ignored, so rows may collapse"
    for field, row_count in sorted(misplaced_df.groupBy("field").count().collect()):
        log.warning(
            "stats field %s is at the unusual level in %d rows: %s",
            field,
            row_count,
            outcome,
        )


def _text(variant: Column) -> Column:
    return empty_as_null(variant.cast("string"))


def _is_valid_record(record: Column, any_level: bool) -> Column:
    def is_valid_element(element: Column) -> Column:
        return _has_valid_fields(element, _ELEMENT_FIELDS + _RECORD_FIELDS * any_level)

    has_valid_elements = record["data"].isNull() | F.forall(
        record["data"], is_valid_element
    )
    return (
        _has_valid_fields(record, _RECORD_FIELDS + _ELEMENT_FIELDS * any_level)
        & has_valid_elements
    )


def _has_valid_fields(struct: Column, names: tuple[str, ...]) -> Column:
    """Check that a struct is non-null and each named field is missing or correctly typed."""
    return reduce(
        and_, (_is_well_typed(struct[name], name) for name in names), struct.isNotNull()
    )


def _is_well_typed(field: Column, name: str) -> Column:
    if name in STATS_MEASURES:
        return field.isNull() | is_finite(field)
    if name == "date":
        return (
            is_absent(field)
            | parse_value(field.try_cast("string"), DateType()).isNotNull()
        )
    is_optional_string = is_absent(field) | is_string(field)
    return (
        is_optional_string | is_integer(field)
        if name == "instanceId"
        else is_optional_string
    )
