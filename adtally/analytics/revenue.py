"""Revenue breakdowns and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import week_start
from adtally.functions.measures import (
    MICROS_PER_DOLLAR,
    STATS_RATES,
    ecpm,
    micros,
    null_to_zero,
    ratio_or_zero,
    ratio_if_positive,
    revenue_micros,
    rounded_rate,
    total,
    sum_columns,
)
from adtally.operators.frames import fill_missing_days, join_null_safe, union_by_name
from adtally.operators.running import add_running_total
from adtally.reports import BREAKDOWNS, IMPRESSIONS, USERS
from adtally.storage.scratch import materialize

# Maps each funnel step, from request to click, to its column in the stats report.
_FUNNEL_COLUMNS = {
    "checks": "adSourceChecks",
    "responses": "adSourceResponses",
    "impressions": "impressions",
    "completions": "videoCompletions",
    "clicks": "clicks",
}


def breakdown_report(stats: DataFrame, breakdowns: Sequence[str]) -> DataFrame:
    """Aggregate stats by any of the platform's breakdowns, recomputing rates from the totals."""
    if unknown := [name for name in breakdowns if name not in BREAKDOWNS]:
        raise ValueError(
            f"unknown breakdowns {unknown}; expected some of {list(BREAKDOWNS)}"
        )
    group_keys = [
        column for name in dict.fromkeys(breakdowns) for column in BREAKDOWNS[name]
    ]
    totals = stats.groupBy(*group_keys).agg(
        (total(micros()) / MICROS_PER_DOLLAR).alias("revenue"),
        *sum_columns(
            "impressions",
            "videoCompletions",
            "clicks",
            "adSourceChecks",
            "adSourceResponses",
        ),
    )
    return totals.withColumns(
        {name: rounded_rate(*rate_args) for name, rate_args in STATS_RATES.items()}
    )


def compute_funnel_subtotals(stats: DataFrame) -> DataFrame:
    """Compute revenue and funnel metrics for a cube of app, network, format and country.

    ``level`` is the grouping id: a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in order).
    """
    dimensions = ["appKey", "providerName", "adUnits", "countryCode"]
    # Pre-aggregate to the finest grain because the cube expands each input row 16 times.
    base_totals = stats.groupBy(*dimensions).agg(
        revenue_micros(),
        *(total(column).alias(step) for step, column in _FUNNEL_COLUMNS.items()),
    )
    metric_columns = ["revenue_micros", *_FUNNEL_COLUMNS]
    return (
        base_totals.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("level"), *sum_columns(*metric_columns))
        .select(
            "level",
            *dimensions,
            *metric_columns,
            ratio_or_zero("responses", "checks").alias("fill_rate"),
            ratio_or_zero("impressions", "responses").alias("show_rate"),
            ecpm("revenue_micros", "impressions").alias("ecpm"),
        )
    )


def build_user_report(impressions: DataFrame) -> DataFrame:
    """Derive the user report from impressions. Only iOS devices have a vendor id."""
    id_type = F.when(F.col("advertising_vendor_id").isNull(), "gaid").otherwise("idfa")
    return (
        impressions.withColumn("advertising_id_type", id_type)
        .groupBy(*USERS.key)
        .agg(
            F.count("*").alias("impressions"),
            F.when(F.count("revenue") > 0, total(micros()) / MICROS_PER_DOLLAR).alias(
                "revenue"
            ),
            F.max("import_time").alias("import_time"),
        )
        .select(*USERS.columns)
    )


def daily_network_revenue(users: DataFrame) -> DataFrame:
    """Compute revenue per app, day and network, with each network's share of the daily total."""
    daily = users.groupBy("date", "appKey", "ad_network").agg(
        *sum_columns("impressions"), revenue_micros()
    )
    app_daily_revenue = F.sum("revenue_micros").over(
        Window.partitionBy("date", "appKey")
    )
    return daily.withColumns(
        {
            "ecpm": ecpm("revenue_micros", "impressions"),
            "revenue_share": ratio_or_zero("revenue_micros", app_daily_revenue),
        }
    )


def compute_revenue_trend(stats: DataFrame) -> DataFrame:
    """Compute gap-filled daily, trailing-week and month-to-date revenue per app and network."""
    series_keys = ["appKey", "providerName"]
    daily = (
        stats.filter(F.col("date").isNotNull())
        .groupBy(*series_keys, "date")
        .agg(revenue_micros())
    )
    date_window = Window.partitionBy(*series_keys).orderBy("date")
    month_window = Window.partitionBy(*series_keys, F.trunc("date", "month")).orderBy(
        "date"
    )
    revenue_sum = F.sum("revenue_micros")
    week_revenue = revenue_sum.over(date_window.rowsBetween(-6, 0))
    prior_week_revenue = null_to_zero(
        revenue_sum.over(date_window.rowsBetween(-13, -7))
    )
    return fill_missing_days(daily, series_keys, ["revenue_micros"]).select(
        *series_keys,
        "date",
        "has_data",
        "revenue_micros",
        week_revenue.alias("week_micros"),
        prior_week_revenue.alias("prior_week_micros"),
        ratio_if_positive(week_revenue - prior_week_revenue, prior_week_revenue).alias(
            "growth"
        ),
        revenue_sum.over(month_window).alias("month_micros"),
    )


def compute_volume_and_price_effects(stats: DataFrame) -> DataFrame:
    """Decompose week-over-week revenue change into volume and price effects.

    A week is included only if the app has data for both that week and the prior week.
    """
    segment_keys = ["appKey", "providerName", "countryCode"]
    week = F.col("week_start")
    weekly = materialize(
        stats.filter(F.col("date").isNotNull())
        .groupBy(*segment_keys, week_start("date").alias("week_start"))
        .agg(total(micros()).alias("earned"), total("impressions").alias("shown"))
    )
    prior_weekly = weekly.select(
        *segment_keys,
        F.date_add(week, 7).alias("week_start"),
        F.col("earned").alias("earned_before"),
        F.col("shown").alias("shown_before"),
    )
    join_keys = ["appKey", "week_start"]
    comparable_weeks = weekly.select(*join_keys).intersect(
        prior_weekly.select(*join_keys).distinct()
    )
    metric_columns = ["earned", "shown", "earned_before", "shown_before"]
    week_pairs = (
        union_by_name([weekly, prior_weekly])
        .groupBy(*segment_keys, week)
        .agg(*sum_columns(*metric_columns))
    )

    revenue, impressions, prior_revenue, prior_impressions = map(F.col, metric_columns)
    revenue_change = revenue - prior_revenue
    both_have_impressions = (impressions > 0) & (prior_impressions > 0)
    volume_effect = (
        (impressions - prior_impressions) * prior_revenue / prior_impressions
    )
    price_effect = (
        revenue * prior_impressions - prior_revenue * impressions
    ) / prior_impressions
    return week_pairs.join(comparable_weeks, join_keys, "left_semi").select(
        *segment_keys,
        week,
        revenue.alias("revenue_micros"),
        revenue_change.alias("change_micros"),
        F.when(both_have_impressions, volume_effect)
        .otherwise(revenue_change)
        .alias("volume_effect"),
        F.when(both_have_impressions, price_effect).otherwise(0).alias("price_effect"),
    )


def allocate_hidden_revenue(impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Allocate user-report revenue not covered by priced impressions to the unpriced ones.

    The residual for each app, day and network is split evenly in whole micros. Any remainder goes
    to the first impressions in key order, so that the allocations sum exactly to the residual.
    """
    group_keys = ["appKey", "date", "ad_network"]
    # A single pass keeps each unpriced impression and sums the priced ones per group.
    unpriced_key = F.when(F.col("revenue").isNull(), F.struct(*IMPRESSIONS.key)).alias(
        "ad"
    )
    impression_totals = materialize(
        impressions.groupBy(*group_keys, unpriced_key).agg(
            total(micros()).alias("priced")
        )
    )
    reported = users.select(*group_keys, micros().alias("reported"))
    residual = F.greatest(F.sum("reported") - F.sum("priced"), F.lit(0))
    residuals = materialize(
        union_by_name([impression_totals, reported])
        .groupBy(*group_keys)
        .agg(residual.alias("rest"))
    )
    unpriced = impression_totals.filter(F.col("ad").isNotNull()).select("ad.*", "date")
    numbered = add_running_total(unpriced, group_keys, IMPRESSIONS.key, F.lit(1))
    allocation = F.expr("rest div group_total + int(total_before < rest % group_total)")
    return join_null_safe(numbered, residuals, group_keys).select(
        *unpriced.columns, allocation.alias("allocated_micros")
    )
