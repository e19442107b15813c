"""Brute-force checks for analyses that SQL cannot express, and option tests for the rest."""

from collections import defaultdict
from datetime import timedelta

import pytest

from adtally.analytics import jobs, prices
from adtally.analytics.revenue import breakdown_report
from adtally.functions.identifiers import ZERO_ID
from adtally.functions.measures import micros
from adtally.reports import BREAKDOWNS, IMPRESSIONS, STATS, USERS
from adtally.snapshot import Snapshot
from tests.support import assert_same_rows, make_report_df, values


@pytest.fixture(params=["typical", "awkward"])
def snapshot(request, spark) -> Snapshot:
    return Snapshot(spark, request.getfixturevalue(request.param))


def test_mix_factors_match_row_by_row_fit(snapshot):
    rows = snapshot.current(STATS).filter("impressions > 0 AND revenue >= 0")
    dimensions = ["providerName", "countryCode", "adUnits"]
    rows = rows.select(*dimensions, "impressions", micros().alias("micros")).collect()
    base_rate = sum(row.micros for row in rows) / sum(row.impressions for row in rows)
    rows_by_level = defaultdict(list)
    for dimension in dimensions:
        for row in rows:
            rows_by_level[dimension, row[dimension]].append(row.asDict())
    factors = dict.fromkeys(rows_by_level, 1.0)

    def predict_micros(row: dict) -> float:
        provider_factor, country_factor, ad_unit_factor = (
            factors[name, row[name]] for name in dimensions
        )
        return (
            row["impressions"]
            * base_rate
            * provider_factor
            * country_factor
            * ad_unit_factor
        )

    def sum_column(level: tuple, column: str) -> float:
        return sum(row[column] for row in rows_by_level[level])

    for level in list(rows_by_level) * 15:
        predicted = sum(map(predict_micros, rows_by_level[level]))
        factors[level] *= sum_column(level, "micros") / predicted if predicted else 0

    expected = [
        (*k, sum_column(k, "impressions"), sum_column(k, "micros"), factors[k])
        for k in rows_by_level
    ]
    assert_same_rows(
        values(jobs.ecpm_mix_factors(snapshot.spark, snapshot.path)), expected
    )


def test_mix_factors_are_independent_of_partitioning(spark, awkward, request):
    stats_df = Snapshot(spark, awkward).current(STATS)
    baseline = values(prices.fit_mix_factors(stats_df, sweeps=3))
    request.getfixturevalue("many_small_tasks")
    assert_same_rows(values(prices.fit_mix_factors(stats_df, sweeps=3)), baseline)


def test_burst_linked_devices_match_breadth_first_search(snapshot):
    events_by_minute = defaultdict(set)
    ids_by_device = defaultdict(set)
    for row in snapshot.stored(IMPRESSIONS).collect():
        device = row.advertising_id
        event_time = row.event_timestamp
        if device in (None, "", ZERO_ID):
            continue
        if event_time:
            events_by_minute[device, event_time.replace(second=0, microsecond=0)].add(
                event_time
            )
        if row.user_id not in (None, "", ZERO_ID, "guest"):
            ids_by_device[device].add(("account", row.user_id))
        if row.advertising_vendor_id not in (None, "", ZERO_ID):
            ids_by_device[device].add(("vendor", row.advertising_vendor_id))
    frontier = {
        device: device
        for (device, _), times in events_by_minute.items()
        if len(times) >= 12
    }
    expected = {}
    hops = 0
    while frontier:
        expected |= {
            device: (device, hops, source) for device, source in frontier.items()
        }
        candidate_sources = {
            device: [
                source
                for node, source in frontier.items()
                if ids & ids_by_device.get(node, set())
            ]
            for device, ids in ids_by_device.items()
            if device not in expected
        }
        frontier = {
            device: min(sources)
            for device, sources in candidate_sources.items()
            if sources
        }
        hops = hops + 1

    assert hops > 2
    result_df = jobs.burst_neighbourhood(snapshot.spark, snapshot.path)
    assert_same_rows(values(result_df), expected.values())


@pytest.mark.parametrize("size", ["awkward", "large"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, size):
    snapshot_dir = request.getfixturevalue(size)
    days = defaultdict(set)
    devices = defaultdict(set)
    users_df = (
        Snapshot(spark, snapshot_dir).stored(USERS).dropna(subset="advertising_id")
    )
    for day, app, network, device in values(
        users_df, "date", "appKey", "ad_network", "advertising_id"
    ):
        week = day - timedelta(days=day.weekday())
        scopes = {
            "app_network": (app, network),
            "app": (app, None),
            "all": (None, None),
        }
        for scope, group_key in scopes.items():
            days[scope, week, *group_key].add(day)
            devices[scope, week, *group_key].add(device)

    result = values(jobs.approx_reach(spark, snapshot_dir))

    assert_same_rows(
        [row[:5] for row in result], [(*k, len(v)) for k, v in days.items()]
    )
    for *group_key, _, estimate in result:
        assert estimate == pytest.approx(
            len(devices[tuple(group_key)]), rel=0.05, abs=2
        )


@pytest.mark.parametrize("size", ["awkward", "large"])
def test_approx_price_quantiles_are_within_rank_tolerance(spark, request, size):
    snapshot_dir = request.getfixturevalue(size)
    prices_by_group = defaultdict(list)
    impressions_df = (
        Snapshot(spark, snapshot_dir).current(IMPRESSIONS).dropna(subset="revenue")
    )
    for *group, price in impressions_df.select(
        "ad_network", "ad_unit", "country", "revenue"
    ).collect():
        prices_by_group[tuple(group)].append(price)

    result = values(jobs.approx_price_quantiles(spark, snapshot_dir))

    assert_same_rows(
        [row[:4] for row in result], [(*k, len(v)) for k, v in prices_by_group.items()]
    )
    for row in result:
        group = prices_by_group[row[:3]]
        count = row[3]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = sum(price < estimate for price in group) + 1
            max_rank = sum(price <= estimate for price in group)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_all_breakdowns_form_the_business_key(spark):
    report_df = breakdown_report(make_report_df(spark, STATS, {}), list(BREAKDOWNS))
    assert set(report_df.columns[: len(STATS.key)]) == set(STATS.key)


def test_rates_are_recomputed_from_sums_ignoring_stored_rates(spark):
    stats_df = make_report_df(
        spark,
        STATS,
        {"att": "x", "revenue": 0.03, "impressions": 2, "clicks": 1, "eCPM": 99},
        {"att": "y", "revenue": 0.01, "impressions": 7, "adSourceResponses": 4},
    )
    rate_columns = ["eCPM", "clickThroughRate", "adSourceAvailabilityRate"]
    assert values(breakdown_report(stats_df, ["adSource"]), *rate_columns) == [
        (4.44, 11.11, 0.0)
    ]


def test_rejects_unknown_breakdown(spark):
    with pytest.raises(ValueError, match="unknown breakdowns"):
        breakdown_report(make_report_df(spark, STATS), ["colour"])
