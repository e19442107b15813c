"""Recommend the order and price floors of network instances in an ad waterfall.

A request moves down the waterfall until an instance offers an ad at or above its floor. This module
estimates each instance's offer distribution, and :mod:`adtally.models.waterfall_order` optimises
the order for expected revenue.

Offers are assumed to be independent, log-normal and unaffected by the floors. Networks do react to
floors, so A/B test a recommendation first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.analytics.waterfalls import LINE_ITEM_KEYS, MARKET_KEYS, extract_bids
from adtally.functions.identifiers import normalise_name
from adtally.functions.measures import ratio_or_zero, sum_columns
from adtally.models import waterfall_order
from adtally.models.waterfall_order import (
    Offer,
    optimize_order,
    compute_expected_values,
)
from adtally.operators.frames import join_null_safe, union_by_name

# Pickle the optimiser by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(waterfall_order)

_MARKET_COLUMNS = ["appKey", "ad_format", "country"]
_INSTANCE_COLUMNS = ["network", "instance_name"]
_PLAN_SCHEMA = (
    "appKey string, ad_format string, country string, position int, network string, "
    "instance_name string, impressions bigint, fill_rate double, mean_ecpm double, "
    "floor_ecpm double, expected_ecpm double, unfloored_ecpm double"
)
# Number of ads or requests at which an instance's data in a market has the same weight as the prior.
_PRIOR_WEIGHT = 10


def recommend_floors(impressions: DataFrame, stats: DataFrame) -> DataFrame:
    """Recommend a waterfall for each app, format and country; see :func:`plan_waterfalls`."""
    return plan_waterfalls(estimate_offers(impressions, stats))


def estimate_offers(impressions: DataFrame, stats: DataFrame) -> DataFrame:
    """Estimate ``fill_rate`` and log-eCPM ``location`` and ``spread`` per market and instance.

    Covers every instance with revenue in either report. Prices come from the impressions, falling
    back to the stats totals where impressions are sealed or missing. Fill rates come from the
    stats. Format and network names are normalised so they match across the two reports.
    """
    paid_impressions = impressions.where(F.col("revenue") > 0)
    prices = _group_by_market_instance(
        paid_impressions, "ad_unit", "country", "ad_network", "instance_name"
    ).agg(*_price_moments(F.col("revenue") * 1000))
    has_revenue = F.col("revenue") > 0
    requests = _group_by_market_instance(
        stats, "adUnits", "countryCode", "providerName", "instanceName"
    ).agg(
        F.sum("adSourceChecks").alias("asked"),
        F.sum("adSourceResponses").alias("filled"),
        F.sum(F.when(has_revenue, F.col("revenue"))).alias("earned"),
        F.sum(F.greatest("impressions", has_revenue.cast("int"))).alias("shown"),
    )
    totals = sum_columns(
        "ads", "log_sum", "squares", "asked", "filled", "earned", "shown"
    )
    instance_stats = (
        union_by_name([prices, requests])
        .groupBy(*_MARKET_COLUMNS, *_INSTANCE_COLUMNS)
        .agg(*totals)
    )
    return _estimate_with_priors(
        instance_stats.where((F.col("ads") > 0) | (F.col("earned") > 0))
    )


def plan_waterfalls_from_bids(requests: DataFrame) -> DataFrame:
    """Plan a waterfall per market from logged ad requests, using the live waterfalls' schema.

    Unlike the reports, the log includes losing bids, so it is not biased by the current floors.
    """
    prices = (
        extract_bids(requests)
        .groupBy(*MARKET_KEYS, *LINE_ITEM_KEYS)
        .agg(*_price_moments(F.col("bid_micros") / 1000))
    )
    request_counts = requests.groupBy(*MARKET_KEYS).agg(F.count("*").alias("asked"))
    instance_stats = join_null_safe(prices, request_counts, MARKET_KEYS).withColumns(
        {"filled": F.col("ads"), "earned": F.lit(0), "shown": F.lit(0)}
    )
    renames = {"ad_unit": "ad_format", "ad_network": "network"}
    plan = plan_waterfalls(
        _estimate_with_priors(instance_stats.withColumnsRenamed(renames))
    )
    floor = F.round(F.col("floor_ecpm") * 1000).cast("long").alias("floor_micros")
    plan = plan.withColumnsRenamed({new: old for old, new in renames.items()})
    return plan.select(*MARKET_KEYS, *LINE_ITEM_KEYS, "position", floor)


def plan_waterfalls(offers: DataFrame) -> DataFrame:
    """Order each market's instances and set their ``floor_ecpm`` to maximise expected revenue.

    ``expected_ecpm`` is the expected revenue per thousand requests that reach the position.
    ``unfloored_ecpm`` is the equivalent for the same order without floors.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PLAN_SCHEMA))

    def plan_market(market: dict) -> Iterator[dict]:
        line_items = market["lines"]
        offers = [Offer(*map(line_item.get, Offer._fields)) for line_item in line_items]
        order = optimize_order(offers)
        expected_values = compute_expected_values([offers[index] for index in order])
        unfloored_ecpm = 0.0
        for rank_from_bottom, index in enumerate(order):
            unfloored_ecpm += offers[index].fill_rate * (
                offers[index].mean - unfloored_ecpm
            )
            step = {
                "position": len(order) - rank_from_bottom,
                "mean_ecpm": offers[index].mean,
                "floor_ecpm": expected_values[rank_from_bottom],
                "expected_ecpm": expected_values[rank_from_bottom + 1],
                "unfloored_ecpm": unfloored_ecpm,
            }
            yield market | line_items[index] | step

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                step for market in batch.to_pylist() for step in plan_market(market)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    # Each collected list is bounded by the market's instance count, regardless of ad volume.
    line_item = F.struct(*_INSTANCE_COLUMNS, "impressions", *Offer._fields)
    markets = offers.groupBy(*_MARKET_COLUMNS).agg(
        F.sort_array(F.collect_list(line_item)).alias("lines")
    )
    parallelism = offers.sparkSession.sparkContext.defaultParallelism
    return markets.repartition(parallelism).mapInArrow(plan_batches, _PLAN_SCHEMA)


def _estimate_with_priors(instance_stats: DataFrame) -> DataFrame:
    """Estimate offers, shrinking sparse market data towards each instance's cross-market prior."""
    ad_count, sum_squares, request_count, fill_count = map(
        F.col, ("ads", "squares", "asked", "filled")
    )
    spread, weight, observed_location, market_location = map(
        F.col, ("spread", "weight", "own", "level")
    )
    market_window = Window.partitionBy(*_MARKET_COLUMNS)
    instance_window = Window.partitionBy("ad_format", *_INSTANCE_COLUMNS)

    def pooled_mean(total: Column, weight: Column, window: WindowSpec) -> Column:
        return F.try_divide(F.sum(total).over(window), F.sum(weight).over(window))

    def shrink_to_prior(total: Column, weight: Column, prior: Column) -> Column:
        return ratio_or_zero(total + _PRIOR_WEIGHT * prior, weight + _PRIOR_WEIGHT)

    degrees_of_freedom = F.greatest(ad_count - 1, F.lit(0))
    variances = [
        pooled_mean(sum_squares, degrees_of_freedom, window)
        for window in (instance_window, market_window)
    ]
    variance = F.coalesce(*variances, F.lit(0))
    # The stats give a mean price; for a log-normal, location = log(mean) - variance / 2.
    location_from_totals = F.log(1000 * F.try_divide("earned", "shown")) - spread**2 / 2
    # Laplace smoothing gives an instance with no stats a prior fill rate of 0.5.
    prior_fill_rate = ratio_or_zero(
        F.sum(fill_count).over(instance_window) + 1,
        F.sum(request_count).over(instance_window) + 2,
    )
    fill_rate = F.least(
        F.greatest(
            shrink_to_prior(fill_count, request_count, prior_fill_rate), F.lit(0)
        ),
        F.lit(1),
    )
    prior_location = market_location + pooled_mean(
        weight * (observed_location - market_location), weight, instance_window
    )
    return (
        instance_stats.withColumn("spread", F.sqrt(variance))
        .withColumn("weight", F.when(ad_count > 0, ad_count).otherwise(F.col("shown")))
        .withColumn(
            "own", F.coalesce(F.try_divide("log_sum", ad_count), location_from_totals)
        )
        .withColumn(
            "level", pooled_mean(weight * observed_location, weight, market_window)
        )
        .select(
            *_MARKET_COLUMNS,
            *_INSTANCE_COLUMNS,
            weight.cast("long").alias("impressions"),
            fill_rate.alias("fill_rate"),
            shrink_to_prior(weight * observed_location, weight, prior_location).alias(
                "location"
            ),
            spread,
        )
    )


def _price_moments(ecpm: Column) -> list[Column]:
    return [
        F.count("*").alias("ads"),
        F.sum(F.log(ecpm)).alias("log_sum"),
        (F.var_pop(F.log(ecpm)) * F.count("*")).alias("squares"),
    ]


def _group_by_market_instance(
    df: DataFrame,
    ad_unit_col: str,
    country_col: str,
    network_col: str,
    instance_col: str,
) -> GroupedData:
    return df.groupBy(
        "appKey",
        normalise_name(ad_unit_col).alias("ad_format"),
        F.col(country_col).alias("country"),
        normalise_name(network_col).alias("network"),
        F.col(instance_col).alias("instance_name"),
    )
