"""Completeness checks for stored tables, which may contain duplicates and older versions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adtally.functions.measures import null_to_zero, total
from adtally.operators.frames import union_reports
from adtally.plans.windows import Run, earliest_day
from adtally.reports import Report
from adtally.session import create_local_dataframe
from adtally.storage.scratch import materialize


def find_missing_days(
    tables: Mapping[Report, DataFrame], pairs: DataFrame, run: Run
) -> DataFrame:
    """Find the missing date ranges for each ``report_name`` and ``appKey`` pair.

    Data is expected from the app's earliest date in any report through the run's last day.
    ``recoverable_days`` counts the days that can still be backfilled from the platform.
    """
    pair_keys = ["report_name", "appKey"]
    day = F.col("date")
    report_dates = union_reports(tables, "appKey", "date").filter(day <= run.last_day)
    loaded_dates = materialize(report_dates.distinct())
    sentinel_dates = loaded_dates.groupBy("appKey").agg(
        F.date_sub(F.min(day), 1).alias("date")
    )
    # Add a sentinel one day before the app's first date so that every gap has a preceding row.
    days = loaded_dates.join(pairs, pair_keys, "left_semi").unionByName(
        pairs.select(*pair_keys).join(sentinel_dates, "appKey")
    )
    next_date = F.lead(day).over(Window.partitionBy(*pair_keys).orderBy(day))
    start = F.col("gap_start")
    end = F.col("gap_end")
    recoverable_days = F.datediff(end, F.greatest(start, earliest_day(run))) + 1
    return (
        days.select(
            *pair_keys,
            F.date_add(day, 1).alias("gap_start"),
            F.coalesce(F.date_sub(next_date, 1), F.lit(run.last_day)).alias("gap_end"),
        )
        .filter(start <= end)
        .withColumn("days", F.datediff(end, start) + 1)
        .withColumn("recoverable_days", F.greatest(recoverable_days, F.lit(0)))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and exact distinct counts and top value frequency.

    All columns are profiled in one scan. Unpivoting to one field per data type preserves types.
    """
    type_columns = {field.dataType: field.dataType.typeName() for field in df.schema}
    type_columns.setdefault(StringType(), "string")

    def build_cell_struct(position: int) -> Column:
        field = df.schema[position]
        values = (
            (
                F.col(field.name)
                if dtype == field.dataType
                else F.lit(None).cast(dtype)
            ).alias(name)
            for dtype, name in type_columns.items()
        )
        return F.struct(F.lit(position).alias("position"), *values)

    unpivoted = df.select(
        F.inline(F.array(*map(build_cell_struct, range(len(df.columns)))))
    )
    is_null = reduce(and_, map(F.isnull, type_columns.values()))
    count = F.col("count")
    string_value = F.col("string")
    frequencies = unpivoted.groupBy(*unpivoted.columns).count()
    column_stats = frequencies.groupBy("position").agg(
        total(count).alias("total_rows"),
        total(F.when(is_null, count)).alias("null_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.when(~is_null, count)).alias("top_value_rows"),
        F.sum(F.when(string_value == "", count)).alias("empty_rows"),
        F.max(F.length(string_value)).alias("max_length"),
    )
    column_metadata = create_local_dataframe(
        df.sparkSession,
        [
            (i, field.name, field.dataType == StringType())
            for i, field in enumerate(df.schema)
        ],
        "position int, column_name string, is_text boolean",
    )
    count_columns = ["total_rows", "null_rows", "distinct_values", "top_value_rows"]
    return column_metadata.join(column_stats, "position", "left").select(
        "column_name",
        *(null_to_zero(name).alias(name) for name in count_columns),
        F.when(F.col("is_text"), null_to_zero("empty_rows")).alias("empty_rows"),
        "max_length",
    )
