"""Deduplicate and merge record versions. The platform restates days, so the latest import wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from adtally.functions.dates import day_of
from adtally.functions.measures import micros, sum_columns
from adtally.operators.sharing import reduce_by_key
from adtally.reports import Report

_MERGE_COUNT_COLUMNS = (
    "rows_imported",
    "inserted",
    "matched",
    "replaced",
    "moved_in",
    "moved_out",
)


def version(report: Report) -> Column:
    """Return the non-key columns as a struct that sorts highest for the latest version."""
    return F.struct(*report.precedence)


def get_grouping_key(report: Report) -> list[Column | str]:
    """Return the business key columns, arranged for efficient grouping.

    Spark sorts rows to compare versions, which is fast when the first column alone distinguishes
    them. A leading timestamp does; any other key is prefixed with ``key_hash``. The key columns
    still determine equality.
    """
    if isinstance(report.schema[report.key[0]].dataType, TimestampNTZType):
        return list(report.key)
    return [F.xxhash64(*report.key).alias("key_hash"), *report.key]


def get_key_time_column(report: Report) -> str:
    """Return the key's time column. Range partitions on it hold similar rows and compress well."""
    return "date" if "date" in report.key else "event_timestamp"


def keep_latest(
    rows: DataFrame, report: Report, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the latest row per business key, separately for each ``within`` group.

    The latest ``import_time`` wins. Ties are broken by the greatest remaining non-key columns in
    table order, so the result is deterministic. Map-side aggregation leaves one row per key in each
    task before the only shuffle, so hot keys do not cause skew.
    """
    latest_df = rows.groupBy(*get_grouping_key(report), *within).agg(
        F.max(version(report)).alias("winner")
    )
    return latest_df.select("*", "winner.*").select(*within, *report.columns)


def build_key_date_filter(rows: DataFrame, report: Report) -> Column:
    """Build a cheap date predicate matching every version of the rows' keys, to prefilter a join.

    Every key includes a report date or an event timestamp. Only the distinct days are collected.
    """
    day = F.col("date") if "date" in report.key else day_of("event_timestamp")
    days = [value for (value,) in rows.select(day).distinct().collect()]
    date_filter = day.isin([value for value in days if value is not None])
    return date_filter | day.isNull() if None in days else date_filter


def merge_with_audit(
    stored_df: DataFrame,
    batch_df: DataFrame,
    report: Report,
    within: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch into stored rows using :func:`keep_latest` semantics, adding audit columns.

    Adds ``batch_rows`` (the key's row count in the batch), ``was_stored``, ``stored_date``,
    ``from_batch`` (whether a batch row was selected; false for a duplicate of the stored row) and
    ``change_micros``. Both inputs are read more than once and should be plain scans.
    """
    columns = [*within, *report.columns]
    is_new = F.col("from_batch")
    combined_df = stored_df.select(
        *columns, F.lit(False).alias("from_batch")
    ).unionByName(batch_df.select(*columns, F.lit(True).alias("from_batch")))

    def compare_versions(versions: DataFrame) -> DataFrame:
        return versions.groupBy(*get_grouping_key(report), *within).agg(
            F.max(F.when(~is_new, version(report))).alias("old"),
            F.max(version(report)).alias("winner"),
            F.count_if(is_new).alias("batch_rows"),
        )

    merged_df = reduce_by_key(
        combined_df, report, compare_versions, [*within, get_key_time_column(report)]
    )
    return merged_df.select("*", "winner.*").select(
        *columns,
        "batch_rows",
        F.col("old").isNotNull().alias("was_stored"),
        F.col("date" if "date" in report.key else "old.date").alias("stored_date"),
        (~F.col("winner").eqNullSafe(F.col("old"))).alias("from_batch"),
        (micros("winner.revenue") - micros("old.revenue")).alias("change_micros"),
    )


def summarize_daily_changes(merged_df: DataFrame) -> DataFrame:
    """Aggregate :func:`merge_with_audit` output per app and day, for keys present in the batch.

    Of the keys dated on a day after the merge, ``inserted`` are new and ``matched`` were already
    stored. Of the matched keys, ``replaced`` kept their date and were updated from the batch, and
    ``moved_in`` had a different date. ``rows_imported`` counts the keys' batch rows, and
    ``change_micros`` is their net revenue change. ``moved_out`` counts keys moved to another day.
    """
    batch_keys_df = merged_df.filter(F.col("batch_rows") > 0)
    was_stored = F.col("was_stored")
    is_same_day = F.col("stored_date").eqNullSafe(F.col("date"))
    changes = batch_keys_df.groupBy("appKey", "date", "stored_date").agg(
        F.sum("batch_rows").alias("rows_imported"),
        F.count_if(~was_stored).alias("inserted"),
        F.count_if(was_stored).alias("matched"),
        F.count_if(was_stored & is_same_day & F.col("from_batch")).alias("replaced"),
        F.count_if(was_stored & ~is_same_day).alias("moved_in"),
        *sum_columns("change_micros"),
    )
    moved_out = changes.filter(F.col("moved_in") > 0).select(
        "appKey",
        F.col("stored_date").alias("date"),
        F.col("moved_in").alias("moved_out"),
    )
    all_changes = changes.unionByName(moved_out, allowMissingColumns=True)
    return all_changes.groupBy("appKey", "date").agg(
        *sum_columns(*_MERGE_COUNT_COLUMNS, "change_micros")
    )
