"""Invalid traffic detection based on anomalies in each device's ad viewing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.analytics.identity import build_device_edges
from adtally.functions.dates import day_of, time_bucket
from adtally.functions.identifiers import is_trackable
from adtally.functions.measures import log_scale, null_to_zero, total
from adtally.operators.frames import union_by_name
from adtally.storage.scratch import materialize

SIGNALS = (
    "peak_ads_per_minute",
    "peak_ads_per_day",
    "peak_hours_per_day",
    "countries",
    "devices_on_account",
    "unbacked_ads",
)
# Number of histogram bins per unit of a log-scaled signal.
_STEPS = 8


def score_devices(impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute an outlier score for every trackable device.

    Few devices are ever reviewed, so the method is unsupervised (ECOD; Li et al., TKDE 2022).
    Each signal's empirical upper-tail probability is computed from a histogram. ``surprise`` is
    the sum of their negative logs, ``main_signal`` is the largest contributor, and
    ``invalid_score`` maps the sum to [0, 1]. The score ranks devices for review and is not a
    calibrated probability.
    """
    devices = materialize(compute_device_signals(impressions, users))
    binned_signals = devices.select("*", F.inline(F.array(*map(_bin_signal, SIGNALS))))
    signal_window = Window.partitionBy("signal")
    tail_prob = F.sum("count").over(signal_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(signal_window)
    histogram = binned_signals.groupBy("signal", "step").count()
    bin_scores = materialize(histogram.withColumn("part", F.abs(F.log(tail_prob))))

    surprise = F.col("surprise")
    top_contributor = F.max(F.when(F.col("part") > 0, F.struct("part", "signal")))
    # Fisher's method: the p-value of the sum, assuming independent signals and valid traffic.
    terms = (
        F.pow(surprise, power) / math.factorial(power) for power in range(len(SIGNALS))
    )
    return (
        binned_signals.join(bin_scores, ["signal", "step"])
        .groupBy(*devices.columns)
        .agg(
            F.sum("part").alias("surprise"),
            top_contributor["signal"].alias("main_signal"),
        )
        .withColumn(
            "invalid_score", F.greatest(1 - F.exp(-surprise) * sum(terms), F.lit(0))
        )
    )


def compute_device_signals(impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the :data:`SIGNALS` for each trackable device across all apps.

    ``devices_on_account`` is the maximum number of devices sharing any of its accounts or vendor
    ids. ``unbacked_ads`` is the number of ads in the user report in excess of the impression report.
    """
    device_key = "advertising_id"
    day = day_of("event_timestamp")
    hour = F.hour("event_timestamp")
    minute_counts = materialize(
        impressions.filter(is_trackable())
        .withColumns(
            {"day": day, "hour": hour, "minute": time_bucket("event_timestamp", 60)}
        )
        .groupBy(
            device_key,
            "advertising_vendor_id",
            "user_id",
            "country",
            "day",
            "hour",
            "minute",
        )
        .agg(F.count("*").alias("ads"))
    )
    daily_activity = (
        minute_counts.dropna(subset="minute")
        .groupBy(device_key, "day", "hour", "minute")
        .agg(F.sum("ads").alias("ads"))
        .groupBy(device_key, "day")
        .agg(
            F.max("ads").alias("peak_ads_per_minute"),
            F.sum("ads").alias("peak_ads_per_day"),
            F.expr("bigint(bit_count(bit_or(shiftleft(1, hour))))").alias(
                "peak_hours_per_day"
            ),
        )
    )
    device_totals = minute_counts.groupBy(device_key).agg(
        F.count_distinct("country").alias("countries"), F.sum("ads").alias("shown")
    )
    edges = build_device_edges(minute_counts)
    # Materialize so that Spark can split a skewed join when many devices share one account.
    account_sizes = materialize(
        edges.groupBy("tie").agg(F.count("*").alias("devices_on_account"))
    )
    account_sharing = edges.join(account_sizes, "tie").withColumnRenamed(
        "node", device_key
    )
    reported_totals = (
        users.filter(is_trackable())
        .groupBy(device_key)
        .agg(total("impressions").alias("claimed"))
    )

    def max_or_zero(name: str) -> Column:
        return null_to_zero(F.max(name))

    partial_signals = union_by_name(
        [daily_activity, device_totals, account_sharing, reported_totals]
    )
    return partial_signals.groupBy(device_key).agg(
        *(max_or_zero(name).alias(name) for name in SIGNALS if name != "unbacked_ads"),
        F.greatest(max_or_zero("claimed") - max_or_zero("shown"), F.lit(0)).alias(
            "unbacked_ads"
        ),
    )


def _bin_signal(signal: str) -> Column:
    bin_index = F.floor(log_scale(signal) * _STEPS)
    return F.struct(F.lit(signal).alias("signal"), bin_index.alias("step"))
