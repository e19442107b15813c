"""Ad price metrics and price drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import (
    array_median,
    ratio_or_zero,
    revenue_micros,
    sum_columns,
)
from adtally.operators.frames import join_null_safe, union_by_name
from adtally.storage.scratch import ScratchDir, materialize

# Networks compete within a market, defined by app, ad format and country.
MARKET_KEYS = ["appKey", "adUnits", "countryCode"]

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_MIX_DIMENSIONS = ("providerName", "countryCode", "adUnits")


def rank_instances(stats: DataFrame) -> DataFrame:
    """Rank each market's network instances by price, with fill rate and impression share."""
    instance_keys = [*MARKET_KEYS, "providerName", "instanceId"]
    instance_totals = stats.groupBy(*instance_keys).agg(
        *sum_columns("impressions", "adSourceResponses", "adSourceChecks"),
        revenue_micros(),
    )
    market_window = Window.partitionBy(*MARKET_KEYS)
    impressions = F.col("impressions")
    return instance_totals.filter(impressions > 0).select(
        *instance_keys,
        impressions,
        "revenue_micros",
        _price_per_impression().alias("price_micros"),
        ratio_or_zero("adSourceResponses", "adSourceChecks").alias("fill_rate"),
        F.rank()
        .over(market_window.orderBy(_price_per_impression().desc()))
        .cast("long")
        .alias("price_rank"),
        (impressions / F.sum(impressions).over(market_window)).alias(
            "impression_share"
        ),
    )


def compute_consent_gap(stats: DataFrame) -> DataFrame:
    """Compare revenue per consent state with the revenue expected at market-average prices.

    A ``price_index`` below 1 indicates a discount not explained by the country and format mix.
    """
    consent_totals = _aggregate_paid_stats(stats, *MARKET_KEYS, "att", "idfa")
    market_window = Window.partitionBy(*MARKET_KEYS)
    market_price = F.sum("revenue_micros").over(market_window) / F.sum(
        "impressions"
    ).over(market_window)
    return (
        consent_totals.withColumn(
            "expected_micros", F.col("impressions") * market_price
        )
        .groupBy("appKey", "att", "idfa")
        .agg(*sum_columns("impressions", "revenue_micros", "expected_micros"))
        .withColumn("price_index", F.try_divide("revenue_micros", "expected_micros"))
    )


def detect_price_anomalies(
    stats: DataFrame,
    history_days: int = 14,
    min_history_days: int = 7,
    mad_threshold: float = 5,
) -> DataFrame:
    """Flag days on which a network's price is an outlier relative to its trailing median.

    Deviation is measured in median absolute deviations (MAD), so an earlier outlier does not mask
    a later one.
    """
    series_keys = ["appKey", "providerName", "adUnits"]
    daily_prices = (
        stats.filter(F.col("date").isNotNull())
        .groupBy(*series_keys, "date")
        .agg(*sum_columns("impressions"), revenue_micros())
        .filter(F.col("impressions") > 0)
        .select(*series_keys, "date", _price_per_impression().alias("price_micros"))
    )
    date_window = Window.partitionBy(*series_keys).orderBy(F.unix_date("date"))
    history_window = date_window.rangeBetween(-history_days, -1)

    def absolute_deviation(price: Column) -> Column:
        return F.abs(price - F.col("median_micros"))

    max_deviation = mad_threshold * F.greatest("mad_micros", F.lit(1))
    return (
        daily_prices.withColumn(
            "history", F.collect_list("price_micros").over(history_window)
        )
        .filter(F.size("history") >= min_history_days)
        .withColumn("median_micros", array_median("history"))
        .withColumn(
            "mad_micros", array_median(F.transform("history", absolute_deviation))
        )
        .withColumn(
            "anomaly", absolute_deviation(F.col("price_micros")) > max_deviation
        )
        .drop("history")
    )


def fit_mix_factors(stats: DataFrame, sweeps: int = 15) -> DataFrame:
    """Model price as a base price multiplied by network, country and format factors.

    Uses iterative proportional fitting: each sweep rescales the three dimensions in turn so that
    fitted revenue matches actual revenue for every dimension value. The input is scanned once;
    sweeps run on one total per combination of dimensions and keep one factor table per dimension.
    """
    with ScratchDir(stats.sparkSession) as scratch:
        segment_totals = scratch.keep(_aggregate_paid_stats(stats, *_MIX_DIMENSIONS))
        (base_price,) = segment_totals.agg(
            ratio_or_zero(F.sum("revenue_micros"), F.sum("impressions"))
        ).first()
        factor_tables: dict[str, DataFrame] = {}
        for dimension in _MIX_DIMENSIONS * sweeps:
            # This dimension's previous factor cancels out of the update, so join only the others.
            factor_tables.pop(dimension, None)
            fitted = segment_totals.withColumn("fit", F.col("impressions") * base_price)
            for other_dimension, table in factor_tables.items():
                fitted = join_null_safe(
                    fitted, table.select(other_dimension, "factor"), [other_dimension]
                )
                fitted = fitted.withColumn("fit", F.col("fit") * F.col("factor")).drop(
                    "factor"
                )
            factor = ratio_or_zero(F.sum("revenue_micros"), F.sum("fit")).alias(
                "factor"
            )
            updated_factors = fitted.groupBy(dimension).agg(
                *sum_columns("impressions", "revenue_micros"), factor
            )
            factor_tables[dimension] = scratch.keep(updated_factors)
        labelled_tables = (
            table.withColumnRenamed(name, "dimension_value").select(
                F.lit(name).alias("dimension"), "*"
            )
            for name, table in factor_tables.items()
        )
        return materialize(union_by_name(labelled_tables))


def compute_price_quantiles(impressions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate price quantiles per network, format and country, to ``1 / accuracy`` rank error."""
    group_keys = ["ad_network", "ad_unit", "country"]
    quantiles = F.percentile_approx("revenue", list(_QUANTILES.values()), accuracy)
    return (
        impressions.filter(F.col("revenue").isNotNull())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("impressions"), quantiles.alias("prices"))
        .withColumns(
            {name: F.col("prices")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("prices")
    )


def _price_per_impression() -> Column:
    return F.floor(F.col("revenue_micros") / F.col("impressions"))


def _aggregate_paid_stats(stats: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate rows with a meaningful price: positive impressions and non-negative revenue."""
    paid_stats = stats.filter((F.col("impressions") > 0) & (F.col("revenue") >= 0))
    return paid_stats.groupBy(*group_keys).agg(
        *sum_columns("impressions"), revenue_micros()
    )
