"""Audience metrics: active devices, retention and revenue per device over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.dates import day_of, reversed_time
from adtally.functions.identifiers import (
    VIEWER_KEYS,
    has_device_id,
    is_trackable,
    is_zero_id,
    viewer_window,
)
from adtally.functions.measures import ratio_or_zero, revenue_micros, total, sum_columns
from adtally.operators.frames import fill_missing_days, union_by_name
from adtally.storage.scratch import materialize

_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def aggregate_device_days(users: DataFrame) -> DataFrame:
    """Aggregate to one row per app, device and day, with the device's ``first_date`` in the app."""
    device_days = users.groupBy(*VIEWER_KEYS, "date").agg(
        *sum_columns("impressions"), revenue_micros()
    )
    return device_days.withColumn("first_date", F.min("date").over(viewer_window()))


def compute_daily_revenue_per_device(users: DataFrame) -> DataFrame:
    """Compute each app's daily active devices, new devices and revenue per device."""
    revenue = F.col("revenue_micros")
    return (
        aggregate_device_days(users.filter(has_device_id()))
        .groupBy("appKey", "date")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(F.col("date") == F.col("first_date")).alias("new_devices"),
            *sum_columns("impressions", "revenue_micros"),
            (F.sum(revenue) / F.count("*")).alias("micros_per_device"),
            total(F.when(is_zero_id(), revenue)).alias("zero_id_micros"),
        )
    )


def count_rolling_active_devices(users: DataFrame) -> DataFrame:
    """Compute exact counts of devices active in the last 1, 7 and 28 days.

    Each active day adds +1 for a device, then -1 when the window expires or the device is next
    active. A cumulative sum of these deltas gives distinct counts without exploding each row to
    28 days. The input need not be deduplicated.
    """
    day = F.col("date")
    activity_counts = (
        users.filter(has_device_id())
        .select(*VIEWER_KEYS, day)
        .distinct()
        .withColumn(
            "pause", F.datediff(F.lead(day).over(viewer_window().orderBy(day)), day)
        )
        .groupBy(
            "appKey",
            day,
            F.least("pause", F.lit(max(_ACTIVE_WINDOW_DAYS))).alias("pause"),
        )
        .count()
    )
    count_columns = {
        window_days: f"devices_{window_days}d" for window_days in _ACTIVE_WINDOW_DAYS
    }
    deltas = (
        activity_counts.withColumn("span", F.explode(F.lit(list(_ACTIVE_WINDOW_DAYS))))
        .withColumn("arrives", F.explode(F.lit([True, False])))
        .selectExpr(
            "appKey",
            "span",
            "if(arrives, date, date_add(date, least(span, pause))) AS date",
            "if(arrives, count, -count) AS change",
            "date AS visited",
        )
        .groupBy("appKey", day)
        .agg(
            F.max("visited").alias("visited"),
            *(
                total(F.when(F.col("span") == window_days, F.col("change"))).alias(name)
                for window_days, name in count_columns.items()
            ),
        )
        .withColumn("last_visit", F.max("visited").over(Window.partitionBy("appKey")))
        .filter(day <= F.col("last_visit"))
    )
    active_counts = (
        F.sum(name).over(_date_ordered_window("appKey")).alias(name)
        for name in count_columns.values()
    )
    return (
        fill_missing_days(deltas, ["appKey"], list(count_columns.values()))
        .select("appKey", day, *active_counts)
        .withColumn("stickiness", ratio_or_zero("devices_1d", "devices_28d"))
    )


def compute_cohort_value_curve(users: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per device for each app's daily cohorts, by age."""
    cohort_keys = ["appKey", "cohort_date"]
    daily = (
        aggregate_device_days(users.filter(is_trackable()))
        .groupBy("appKey", F.col("first_date").alias("cohort_date"), "date")
        .agg(F.count("*").alias("active_devices"), *sum_columns("revenue_micros"))
        .withColumn("last_date", F.max("date").over(Window.partitionBy("appKey")))
    )
    cohort_size = F.first("active_devices").over(_date_ordered_window(*cohort_keys))
    cumulative_revenue = F.sum("revenue_micros").over(
        _date_ordered_window(*cohort_keys)
    )
    gap_filled = fill_missing_days(
        daily, cohort_keys, ["active_devices", "revenue_micros"], F.col("last_date")
    )
    return gap_filled.select(
        *cohort_keys,
        F.datediff("date", "cohort_date").alias("age_days"),
        cohort_size.alias("cohort_size"),
        "active_devices",
        (F.col("active_devices") / cohort_size).alias("retention"),
        cumulative_revenue.alias("cumulative_micros"),
        (cumulative_revenue / cohort_size).alias("micros_per_device"),
    )


def compute_cross_app_overlap(users: DataFrame) -> DataFrame:
    """Count the devices shared by each pair of apps, and how many appeared in each app first.

    Devices are first grouped by route: the apps they used, ranked by first-seen date. App pairs
    are then generated per distinct route, so their number depends on the apps rather than on the
    device count. The input need not be deduplicated.
    """
    routes = materialize(
        users.filter(is_trackable())
        .groupBy(*VIEWER_KEYS)
        .agg(F.min("date").alias("date"))
        .withColumn("turn", F.dense_rank().over(_date_ordered_window("advertising_id")))
        .groupBy("advertising_id")
        .agg(F.sort_array(F.collect_list(F.struct("appKey", "turn"))).alias("route"))
        .groupBy("route")
        .agg(F.count("*").alias("devices"))
    )
    route_apps = routes.select("*", F.posexplode("route").alias("at", "a"))
    devices_per_app = route_apps.groupBy("a.appKey").agg(F.sum("devices"))
    device_count = F.col("devices")
    rank_diff = F.col("b.turn") - F.col("a.turn")
    overlap = (
        route_apps.withColumn(
            "b", F.explode(F.slice("route", F.col("at") + 2, F.size("route")))
        )
        .groupBy(F.col("a.appKey").alias("app_a"), F.col("b.appKey").alias("app_b"))
        .agg(
            F.sum(device_count).alias("shared_devices"),
            total(F.when(rank_diff > 0, device_count)).alias("a_first"),
            total(F.when(rank_diff < 0, device_count)).alias("b_first"),
        )
    )
    count_columns = ["devices_a", "devices_b", "shared_devices"]
    jaccard = F.expr(
        "shared_devices / (devices_a + devices_b - shared_devices) AS jaccard"
    )
    return (
        overlap.join(devices_per_app.toDF("app_a", "devices_a"), "app_a")
        .join(devices_per_app.toDF("app_b", "devices_b"), "app_b")
        .select("app_a", "app_b", *count_columns, jaccard, "a_first", "b_first")
    )


def compute_revenue_by_country(users: DataFrame, impressions: DataFrame) -> DataFrame:
    """Aggregate user-level revenue by each device's last known country as of that day.

    ``impressions`` need not be deduplicated. Both inputs are aggregated to one row per device and
    day, then unioned and ordered by date, so the as-of join needs only a single window.
    """
    latest_location = F.min(F.struct(reversed_time("event_timestamp"), "country"))
    device_countries = (
        impressions.filter(is_trackable())
        .dropna(subset=["event_timestamp", "country"])
        .groupBy("advertising_id", "appKey", day_of("event_timestamp").alias("date"))
        .agg(latest_location["country"].alias("country"))
    )
    device_revenue = users.groupBy(*VIEWER_KEYS, "date").agg(
        F.count("*").alias("row_count"), *sum_columns("impressions"), revenue_micros()
    )
    last_known_country = F.last("country", ignorenulls=True).over(
        viewer_window().orderBy("date")
    )
    return (
        union_by_name([device_countries, device_revenue])
        .withColumn("country", last_known_country)
        .filter(F.col("row_count").isNotNull())
        .groupBy("appKey", "date", "country")
        .agg(*sum_columns("row_count", "impressions", "revenue_micros"))
    )


def _date_ordered_window(*partition_keys: str) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy("date")
