"""Job entry points that run each analysis on a snapshot directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import (
    audience,
    devices,
    identity,
    prices,
    reach,
    revenue,
    viewing,
)
from adtally.functions.dates import week_start
from adtally.analytics.waterfalls import replay_requests
from adtally.reports import IMPRESSIONS, STATS, USERS
from adtally.snapshot import Snapshot
from adtally.storage.day_table import DatePartitionedTable
from adtally.storage.scratch import ScratchDir


def breakdown_report(
    spark: SparkSession,
    data_dir: str,
    breakdowns: Sequence[str] = ("date", "app", "adUnits", "country"),
) -> DataFrame:
    """Aggregate the stats report by the given breakdowns, recomputing rates from the totals."""
    return revenue.breakdown_report(
        Snapshot(spark, data_dir).current(STATS), breakdowns
    )


def breakdown_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and funnel metrics with subtotals by app, network, format and country."""
    return revenue.compute_funnel_subtotals(Snapshot(spark, data_dir).current(STATS))


def user_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the user-level report from the impression rows."""
    return revenue.build_user_report(Snapshot(spark, data_dir).current(IMPRESSIONS))


def daily_network_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per app, day and ad network, deduplicating re-imported rows."""
    return revenue.daily_network_revenue(Snapshot(spark, data_dir).current(USERS))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date revenue, with week-over-week growth."""
    return revenue.compute_revenue_trend(Snapshot(spark, data_dir).current(STATS))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose week-over-week revenue change into volume and price effects."""
    return revenue.compute_volume_and_price_effects(
        Snapshot(spark, data_dir).current(STATS)
    )


def allocate_hidden_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the remaining reported revenue to impressions with an undisclosed price."""
    read_current = Snapshot(spark, data_dir).current
    return revenue.allocate_hidden_revenue(
        read_current(IMPRESSIONS), read_current(USERS)
    )


def instance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the competing network instances by price, to guide the mediation order."""
    return prices.rank_instances(Snapshot(spark, data_dir).current(STATS))


def tracking_consent_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how tracking consent affects prices, controlling for country and format."""
    return prices.compute_consent_gap(Snapshot(spark, data_dir).current(STATS))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a network's price is an outlier relative to its recent history."""
    return prices.detect_price_anomalies(Snapshot(spark, data_dir).current(STATS))


def ecpm_mix_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of network, country and format on price."""
    return prices.fit_mix_factors(Snapshot(spark, data_dir).current(STATS))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate impression price quantiles per network, format and country."""
    return prices.compute_price_quantiles(
        Snapshot(spark, data_dir).current(IMPRESSIONS)
    )


def daily_revenue_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's daily active devices, new devices and revenue per device."""
    return audience.compute_daily_revenue_per_device(
        Snapshot(spark, data_dir).current(USERS)
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of devices that saw ads in the last 1, 7 and 28 days."""
    return audience.count_rolling_active_devices(
        Snapshot(spark, data_dir).stored(USERS)
    )


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue for each app's daily cohorts."""
    return audience.compute_cohort_value_curve(Snapshot(spark, data_dir).current(USERS))


def cross_app_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices shared by each pair of apps, and how many appeared in each app first."""
    return audience.compute_cross_app_overlap(Snapshot(spark, data_dir).stored(USERS))


def user_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break user-level revenue down by each device's last known country."""
    snapshot = Snapshot(spark, data_dir)
    return audience.compute_revenue_by_country(
        snapshot.current(USERS), snapshot.stored(IMPRESSIONS)
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store device sketches per app, network and day, then merge them to estimate weekly reach."""
    sketches = reach.build_daily_sketches(Snapshot(spark, data_dir).stored(USERS))
    table = DatePartitionedTable(spark, ScratchDir(spark).path, sketches.schema)
    table.append(sketches)
    weekly_reach = reach.estimate_reach(table.read(), week_start("date"))
    return weekly_reach.withColumnRenamed("period", "week_start")


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each app's top 100 devices by revenue."""
    return devices.top_devices(Snapshot(spark, data_dir).current(USERS))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of revenue by device percentile."""
    return devices.compute_revenue_concentration(
        Snapshot(spark, data_dir).current(USERS)
    )


def device_lifetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per device across all apps."""
    snapshot = Snapshot(spark, data_dir)
    return devices.build_lifetime_profiles(
        snapshot.current(IMPRESSIONS), snapshot.stored(IMPRESSIONS)
    )


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per device between the A/B test arms of each app."""
    return devices.evaluate_ab_test(Snapshot(spark, data_dir).current(USERS))


def heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the device ids that dominate each app's raw impression feed."""
    return devices.find_heavy_hitters(Snapshot(spark, data_dir).versions(IMPRESSIONS))


def ad_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's impressions into viewing sessions."""
    return viewing.sessionize(Snapshot(spark, data_dir).current(IMPRESSIONS))


def ecpm_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eCPM by daily impression depth, to help set frequency caps."""
    return viewing.compute_ecpm_by_depth(Snapshot(spark, data_dir).current(IMPRESSIONS))


def impression_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that were shown implausibly many ads within a minute."""
    return viewing.detect_bursts(Snapshot(spark, data_dir).current(IMPRESSIONS))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the advertising ids, vendor ids and accounts that belong to the same player."""
    return identity.build_identity_clusters(
        Snapshot(spark, data_dir).stored(IMPRESSIONS)
    )


def burst_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices linked through the identity graph to devices with ad bursts."""
    return identity.find_burst_linked_devices(
        Snapshot(spark, data_dir).stored(IMPRESSIONS)
    )


def replay_waterfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged requests through the active waterfalls and compare revenue to the top bids."""
    snapshot = Snapshot(spark, data_dir)
    return replay_requests(snapshot.ad_requests, snapshot.waterfalls)
