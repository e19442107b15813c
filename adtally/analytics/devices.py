"""Device-level revenue metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import reversed_time
from adtally.functions.identifiers import has_device_id, is_trackable
from adtally.functions.measures import ratio_if_positive, revenue_micros, sum_columns
from adtally.operators.running import add_running_total
from adtally.operators.sharing import reduce_in_parts
from adtally.reports import IMPRESSIONS
from adtally.storage.scratch import materialize


def top_devices(users: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each app's top devices by revenue, with their cumulative share of app revenue."""
    device_totals = materialize(
        users.filter(has_device_id())
        .groupBy("appKey", "advertising_id")
        .agg(*sum_columns("impressions"), revenue_micros())
    )
    rank_window = Window.partitionBy("appKey").orderBy(
        F.desc("revenue_micros"), "advertising_id"
    )
    # Filtering directly after ranking lets each task shuffle only its local top N rows, as
    # long as `top_n` is within spark.sql.optimizer.windowGroupLimitThreshold.
    ranked = device_totals.withColumn("device_rank", F.row_number().over(rank_window))
    top_ranked = ranked.filter(F.col("device_rank") <= top_n)
    app_totals = device_totals.groupBy("appKey").agg(
        F.sum("revenue_micros").alias("app_micros")
    )
    cumulative_share = ratio_if_positive(
        F.sum("revenue_micros").over(rank_window), "app_micros"
    )
    return top_ranked.join(app_totals, "appKey").select(
        "appKey",
        "device_rank",
        "advertising_id",
        "impressions",
        "revenue_micros",
        cumulative_share.alias("cumulative_share"),
    )


def compute_revenue_concentration(users: DataFrame, num_bands: int = 100) -> DataFrame:
    """Split devices into equal-sized bands by descending revenue and sum each band's revenue.

    Devices with equal revenue are interchangeable, so only distinct values are ranked. Each value
    covers a range of positions, which is then divided among the bands it overlaps.
    """
    value_counts = (
        users.filter(is_trackable())
        .groupBy("advertising_id")
        .agg(revenue_micros())
        .groupBy(F.col("revenue_micros").alias("value"))
        .count()
    )
    value = F.col("value")
    band = F.col("band")
    total_devices = F.col("group_total")
    range_start = F.col("total_before")
    range_end = range_start + F.col("count")

    def get_band(position: Column) -> Column:
        return F.call_function("div", position * num_bands, total_devices) + 1

    def get_band_end(band_number: Column) -> Column:
        return F.call_function(
            "div", band_number * total_devices + num_bands - 1, F.lit(num_bands)
        )

    overlap = F.least(range_end, get_band_end(band)) - F.greatest(
        range_start, get_band_end(band - 1)
    )
    band_totals = (
        add_running_total(value_counts, [], [value.desc()], F.col("count"))
        .withColumn(
            "band",
            F.explode(F.sequence(get_band(range_start), get_band(range_end - 1))),
        )
        .filter(overlap > 0)
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.sum(overlap).alias("devices"),
            F.sum(overlap * value).alias("revenue_micros"),
            F.min(value).alias("min_micros"),
            F.max(value).alias("max_micros"),
        )
    )
    # Unpartitioned windows are safe here because there is at most one row per band.
    revenue_sum = F.sum("revenue_micros")
    cumulative_share = ratio_if_positive(
        revenue_sum.over(Window.orderBy(band)), revenue_sum.over(Window.partitionBy())
    )
    return band_totals.withColumn("cumulative_share", cumulative_share)


def build_lifetime_profiles(
    impressions: DataFrame, raw_impressions: DataFrame | None = None
) -> DataFrame:
    """Build one profile per device across all apps, with its top network and latest country.

    Tasks are sized from a row count. If ``impressions`` is expensive to compute, pass the stored
    rows it was selected from as ``raw_impressions`` to count those instead.
    """
    event_time = F.col("event_timestamp")
    network = F.col("ad_network")
    location = F.when(
        event_time.isNotNull() & F.col("country").isNotNull(),
        F.struct(reversed_time("event_timestamp"), "country"),
    )

    def aggregate_by_network(df: DataFrame) -> DataFrame:
        # The two sets are bounded by the number of apps and dates, even for high-volume devices.
        return df.groupBy("advertising_id", "part", network).agg(
            F.min(event_time).alias("first_seen"),
            F.max(event_time).alias("last_seen"),
            F.collect_set("appKey").alias("apps"),
            F.collect_set("date").alias("active_days"),
            F.count("*").alias("impressions"),
            revenue_micros(),
            F.min(location).alias("sighting"),
        )

    identified_rows = impressions.filter(has_device_id())
    sizing_rows = impressions if raw_impressions is None else raw_impressions
    network_revenue = F.sum("revenue_micros").over(
        Window.partitionBy("advertising_id", network)
    )
    network_totals = reduce_in_parts(
        identified_rows,
        "advertising_id",
        IMPRESSIONS,
        aggregate_by_network,
        sizing_rows,
    )
    network_totals = network_totals.withColumn("network_micros", network_revenue)

    def count_distinct_elements(column: str) -> Column:
        return (
            F.size(F.array_distinct(F.flatten(F.collect_list(column))))
            .cast("long")
            .alias(column)
        )

    network_sort_key = F.when(
        network.isNotNull(), F.struct(-F.col("network_micros"), network)
    )
    return network_totals.groupBy("advertising_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count_distinct_elements("apps"),
        count_distinct_elements("active_days"),
        *sum_columns("impressions", "revenue_micros"),
        F.min(network_sort_key)["ad_network"].alias("top_network"),
        F.min("sighting")["country"].alias("last_country"),
    )


def evaluate_ab_test(users: DataFrame) -> DataFrame:
    """Run Welch's t-test on revenue per device between arms A and B of each app.

    Devices that appear in both arms are counted as mixed and excluded from the comparison.
    """
    arm = F.col("AB_Testing")
    device_totals = (
        users.filter(arm.isin("A", "B") & is_trackable())
        .groupBy("appKey", "advertising_id")
        .agg(
            F.bool_and(arm == "A").alias("a"),
            F.bool_and(arm == "B").alias("b"),
            revenue_micros(),
        )
    )
    revenue_a, revenue_b = (
        F.when(F.col(arm_flag), F.col("revenue_micros")) for arm_flag in "ab"
    )

    def variance_of_mean(values: Column) -> Column:
        return F.try_divide(F.var_samp(values), F.count(values))

    summary = device_totals.groupBy("appKey").agg(
        F.count(revenue_a).alias("devices_a"),
        F.count(revenue_b).alias("devices_b"),
        F.count_if(~F.col("a") & ~F.col("b")).alias("mixed_devices"),
        F.avg(revenue_a).alias("mean_a"),
        F.avg(revenue_b).alias("mean_b"),
        F.sqrt(variance_of_mean(revenue_a) + variance_of_mean(revenue_b)).alias(
            "std_error"
        ),
    )
    lift = F.col("mean_b") - F.col("mean_a")
    return summary.withColumn("t_value", F.try_divide(lift, "std_error"))


def find_heavy_hitters(
    impressions: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find device ids that account for at least ``1 / share_denominator`` of their app's raw rows.

    Counts are exact. With map-side partial aggregation, even a heavily skewed id contributes only
    one row per task to the shuffle.
    """
    identified_rows = impressions.filter(has_device_id())
    device_counts = identified_rows.groupBy("appKey", "advertising_id").agg(
        F.count("*").alias("estimated_rows")
    )
    app_counts = materialize(
        identified_rows.groupBy("appKey").agg(F.count("*").alias("app_rows"))
    )
    return (
        device_counts.join(app_counts, "appKey")
        .filter(F.col("estimated_rows") * share_denominator >= F.col("app_rows"))
        .select("appKey", "advertising_id", "app_rows", "estimated_rows")
    )
