"""Distinct device counts over any period, estimated from small daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.identifiers import has_device_id


def build_daily_sketches(users: DataFrame, precision: int = 13) -> DataFrame:
    """Build one device sketch per app, network and day. The input need not be deduplicated.

    At the default precision a sketch takes at most 8 KiB and has a standard error of about 1%.
    """
    # Hash the ids first because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("advertising_id"), precision)
    viewers = users.filter(has_device_id())
    return viewers.groupBy("appKey", "ad_network", "date").agg(sketch.alias("sketch"))


def estimate_reach(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct devices per ``period`` (an expression on ``date``) by app and network, by
    app, and across all apps. The ``scope`` column identifies the aggregation level."""
    scope = (
        F.when(F.grouping("appKey") == 1, "all")
        .when(F.grouping("ad_network") == 1, "app")
        .otherwise("app_network")
    )
    grouping_sets = [
        ["period", "appKey", "ad_network"],
        ["period", "appKey"],
        ["period"],
    ]
    return (
        sketches.withColumn("period", period)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            scope.alias("scope"),
            F.size(F.collect_set("date")).cast("long").alias("days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
        .select("scope", *grouping_sets[0], "days", "devices")
    )
