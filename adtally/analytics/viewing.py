"""Ad viewing patterns per device: sessions, impression depth and bursts.

The all-zero id is shared by every device that opts out of tracking, making it a hot key. No window
partition may therefore hold all impressions of one id. Windows instead run over pre-aggregated
time buckets or are also partitioned by time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import day_of, time_bucket
from adtally.functions.identifiers import (
    VIEWER_KEYS,
    has_device_id,
    is_trackable,
    viewer_window,
)
from adtally.functions.measures import ecpm, null_to_zero, revenue_micros, sum_columns
from adtally.operators.running import add_running_total


def sessionize(impressions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each device's impressions into sessions, split at gaps longer than ``gap_seconds``.

    Impressions are pre-aggregated into time buckets of ``gap_seconds``, since all of a device's
    impressions within one bucket belong to the same session.
    """
    bucket = time_bucket("event_timestamp", gap_seconds)
    bucket_totals = (
        _filter_with_device_and_timestamp(impressions)
        .groupBy(*VIEWER_KEYS, bucket, "ad_network")
        .agg(
            F.min("event_timestamp").alias("start"),
            F.max("event_timestamp").alias("end"),
            F.count("*").alias("impressions"),
            revenue_micros(),
        )
    )
    time_window = viewer_window().orderBy("start")
    previous_end = F.max("end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucket_totals.withColumn(
            "opens", F.col("start") - previous_end > timedelta(seconds=gap_seconds)
        )
        .withColumn("session", F.count_if("opens").over(time_window))
        .groupBy(*VIEWER_KEYS, "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            *sum_columns("impressions"),
            F.count_distinct("ad_network").alias("networks"),
            *sum_columns("revenue_micros"),
        )
        .drop("session")
    )


def compute_ecpm_by_depth(impressions: DataFrame) -> DataFrame:
    """Compute eCPM per app and format by impression depth (a device's nth ad of the day).

    ``deeper_micros`` is the revenue that would have been lost with a frequency cap at that depth.
    """
    group_keys = ["appKey", "ad_unit"]
    # Platform timestamps have one-second precision, so a device has at most 86,400 per day.
    timestamp_totals = (
        _filter_with_device_and_timestamp(impressions.filter(is_trackable()))
        .groupBy(*group_keys, "advertising_id", "event_timestamp")
        .agg(
            F.count("*").alias("impressions"),
            F.count("revenue").alias("priced"),
            revenue_micros(),
        )
    )
    day_window = Window.partitionBy(
        "advertising_id", *group_keys, day_of("event_timestamp")
    )
    running_count = F.sum("impressions").over(day_window.orderBy("event_timestamp"))
    depth_totals = (
        timestamp_totals.withColumn("depth", running_count - F.col("impressions") + 1)
        .groupBy(*group_keys, "depth")
        .agg(*sum_columns("impressions", "priced", "revenue_micros"))
        .withColumn("ecpm", ecpm("revenue_micros", "priced"))
    )
    running_totals = add_running_total(
        depth_totals, group_keys, [F.desc("depth")], F.col("revenue_micros")
    )
    return running_totals.select(
        *depth_totals.columns, F.col("total_before").alias("deeper_micros")
    )


def detect_bursts(
    impressions: DataFrame, window_seconds: int = 60, min_impressions: int = 10
) -> DataFrame:
    """Aggregate burst impressions per app, device and day.

    An impression counts as part of a burst if the trailing ``window_seconds`` contain at least
    ``min_impressions`` impressions, including itself.
    """
    event_time = F.col("event_timestamp")
    rate = F.col("rate")
    lookback = timedelta(seconds=window_seconds)
    bucket_seconds = 60 * window_seconds
    valid_impressions = _filter_with_device_and_timestamp(impressions)
    timestamp_totals = valid_impressions.groupBy(*VIEWER_KEYS, event_time).agg(
        F.count("*").alias("ads"), revenue_micros()
    )
    # Replicate rows near the end of each time bucket into the next so its lookback is complete.
    current_bucket = time_bucket(event_time, bucket_seconds)
    last_bucket = time_bucket(event_time + lookback, bucket_seconds)
    bucketed = timestamp_totals.withColumn(
        "slice", F.explode(F.sequence(current_bucket, last_bucket))
    )

    def count_impressions_up_to(upper_bound: str) -> Column:
        return null_to_zero(
            F.expr(
                "sum(ads) OVER (PARTITION BY advertising_id, appKey, slice "
                f"ORDER BY event_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound})"
            )
        )

    # Two cumulative sums take one pass each; a sliding frame would be recomputed for every row.
    rolling_count = count_impressions_up_to("CURRENT ROW") - count_impressions_up_to(
        f"INTERVAL '{window_seconds}' SECOND PRECEDING"
    )
    return (
        bucketed.withColumn("rate", rolling_count)
        .filter((rate >= min_impressions) & (F.col("slice") == current_bucket))
        .groupBy(*VIEWER_KEYS, day_of("event_timestamp").alias("event_day"))
        .agg(
            F.sum("ads").alias("burst_impressions"),
            F.sum("revenue_micros").alias("burst_micros"),
            F.min(event_time).alias("first_burst_at"),
            F.max(rate).alias("peak_rate"),
        )
    )


def _filter_with_device_and_timestamp(impressions: DataFrame) -> DataFrame:
    return impressions.filter(has_device_id() & F.col("event_timestamp").isNotNull())
