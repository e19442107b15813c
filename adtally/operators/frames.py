"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import date_range
from adtally.reports import Report

# Bloom filter size in 64-bit words. With a million keys it still rejects 79% of non-matching rows.
_SIEVE_WORDS = 1 << 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_reports(tables: Mapping[Report, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several reports, adding a ``report_name`` column."""
    return union_by_name(
        df.select(F.lit(report.name).alias("report_name"), *columns)
        for report, df in tables.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    False positives are possible, so use this ahead of an exact join of large rows. It broadcasts a
    single-hash Bloom filter of at most 65,536 rows, regardless of the number of keys. The key must
    have the same type on both sides.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive computed column is null, without re-evaluating it.

    Spark pushes a plain filter below the projection and then recomputes the column and its inputs
    for every reference. Using a generator avoids this pushdown.
    """
    return df.withColumn(
        column, F.explode(F.when(F.col(column).isNotNull(), F.array(column)))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few highly compressed files across all cores; skip large scans."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def fill_missing_days(
    daily_df: DataFrame,
    series_keys: Sequence[str],
    measure_cols: Sequence[str],
    end_date: Column | None = None,
) -> DataFrame:
    """Fill date gaps in each series from its first ``date`` to its last, or to ``end_date``.

    ``daily_df`` must have at most one row per series and date. In added rows, ``has_data`` is
    false, ``measure_cols`` are 0 and all other columns are forward-filled.
    """
    day = F.col("date")
    next_date = F.lead(day).over(Window.partitionBy(*series_keys).orderBy(day))
    fill_end = F.coalesce(
        F.date_sub(next_date, 1), day if end_date is None else end_date
    )
    exploded_df = daily_df.withColumn("_covered", fill_end).withColumn(
        "_day", F.explode(date_range(day, F.col("_covered")))
    )
    has_data = day == F.col("_day")
    filled_measures = {
        name: F.when(has_data, F.col(name)).otherwise(0) for name in measure_cols
    }
    columns = {**filled_measures, "has_data": has_data, "date": F.col("_day")}
    return exploded_df.withColumns(columns).drop("_covered", "_day")
