"""Consistency checks within and across reports. All functions expect current row versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.identifiers import normalise_name
from adtally.functions.measures import (
    STATS_RATES,
    micros,
    null_to_zero,
    ratio_or_zero,
    total,
)
from adtally.operators.frames import union_by_name
from adtally.reports import STATS, USERS

# Stored rates are rounded to two decimal places, so they may be off by 0.005.
_ROUNDING_TOLERANCE = 0.0050001
# Revenues differ if the gap exceeds both one cent and 5% of the largest amount.
_GAP_TOLERANCE_MICROS = 10_000
_GAP_TOLERANCE_DIVISOR = 20


def find_inconsistent_rates(stats: DataFrame) -> DataFrame:
    """Find reported rates that are missing or inconsistent with the counts in the same row."""
    checks = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("stored_value"),
            F.when(
                F.col(numerator).isNotNull() & F.col(denominator).isNotNull(),
                ratio_or_zero(scale * F.col(numerator), denominator),
            ).alias("expected_value"),
        )
        for metric, (scale, numerator, denominator) in STATS_RATES.items()
    ]
    stored = F.col("stored_value")
    expected = F.col("expected_value")
    return stats.select(*STATS.key, F.inline(F.array(*checks))).filter(
        expected.isNotNull()
        & (stored.isNull() | (F.abs(stored - expected) > _ROUNDING_TOLERANCE))
    )


def reconcile_reports(
    stats: DataFrame, impressions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare impressions and revenue across the three reports per app, day and network."""
    count_cols = ["stats_impressions", "impression_count", "user_impressions"]
    revenue_cols = ["stats_micros", "impression_micros", "user_micros"]
    sources = [
        (stats, "providerName", total("impressions")),
        (impressions, "ad_network", F.count("*")),
        (users, "ad_network", total("impressions")),
    ]
    # Pre-aggregate by raw network name so that names are normalised per group, not per row.
    preaggregated = union_by_name(
        df.groupBy("appKey", "date", F.col(network_col).alias("name")).agg(
            count_expr.alias(count_col), total(micros()).alias(revenue_col)
        )
        for (df, network_col, count_expr), count_col, revenue_col in zip(
            sources, count_cols, revenue_cols, strict=True
        )
    )
    totals = preaggregated.groupBy(
        "appKey", "date", normalise_name("name").alias("network")
    ).agg(*(F.sum(name).alias(name) for name in count_cols + revenue_cols))
    max_revenue = F.greatest(*revenue_cols)
    gap = max_revenue - F.least(*revenue_cols)
    status = (
        F.when(F.exists(F.array(*revenue_cols), F.isnull), "missing")
        .when(
            (gap > _GAP_TOLERANCE_MICROS)
            & (gap * _GAP_TOLERANCE_DIVISOR > max_revenue),
            "differs",
        )
        .otherwise("agrees")
    )
    return totals.withColumn("status", status)


def find_device_mismatches(impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Find device rows whose impression counts differ between the two detail reports."""
    group_keys = [name for name in USERS.key if name != "advertising_id_type"]
    # Union and aggregate once to avoid two aggregations and a null-safe outer join.
    combined = union_by_name(
        [
            impressions.select(
                *group_keys, F.lit(1).alias("shown"), micros().alias("earned")
            ),
            users.select(
                *group_keys,
                null_to_zero("impressions").alias("claimed"),
                micros().alias("paid"),
            ),
        ]
    )
    totals = combined.groupBy(*group_keys).agg(
        F.sum("shown").alias("impression_count"),
        F.sum("claimed").alias("user_impressions"),
        F.sum("earned").alias("impression_micros"),
        F.sum("paid").alias("user_micros"),
    )
    impression_count = F.col("impression_count")
    user_impressions = F.col("user_impressions")
    status = (
        F.when(user_impressions.isNull(), "only_impression")
        .when(impression_count.isNull(), "only_user")
        .otherwise("count_differs")
    )
    return totals.filter(~impression_count.eqNullSafe(user_impressions)).withColumn(
        "status", status
    )
