"""Tests for model accuracy on holdout data and for leakage of future data."""

import math
from datetime import date, datetime, timedelta
from itertools import permutations, starmap

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adtally.functions.identifiers import ZERO_ID
from adtally.functions.measures import micros
from adtally.models import jobs
from adtally.models.device_outlook import predict_churn, predict_value
from adtally.models.forecast import forecast_revenue
from adtally.models.impression_price import impute_prices
from adtally.models.invalid_traffic import score_devices
from adtally.models.price_floors import estimate_offers, plan_waterfalls
from adtally.models.segments import segment_devices
from adtally.models.waterfall_order import (
    Offer,
    optimize_order,
    compute_expected_values,
)
from adtally.reports import IMPRESSIONS, STATS, USERS
from adtally.session import create_local_dataframe
from adtally.snapshot import Snapshot
from tests.support import assert_same_rows, make_report_df, values

CUTOFF = date(2024, 2, 21)
VIEWER_KEY = ["appKey", "advertising_id"]


@pytest.fixture(params=["typical", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def current(spark, folder, report) -> pd.DataFrame:
    df = Snapshot(spark, folder).current(report)
    return df.withColumn("micros", micros()).toArrow().to_pandas()


def load_trackable_users(spark, folder) -> pd.DataFrame:
    users_pdf = current(spark, folder, USERS).dropna(subset="advertising_id")
    return users_pdf[users_pdf.advertising_id != ZERO_ID].copy()


def with_revenue_scaled(df, condition):
    return df.withColumn(
        "revenue", F.when(condition, 9).otherwise(1) * F.col("revenue")
    )


def test_device_value_beats_training_mean_baseline(spark, folder):
    users_pdf = load_trackable_users(spark, folder)
    users_pdf["first_date"] = users_pdf.groupby(VIEWER_KEY).date.transform("min")
    age_days = (
        pd.to_datetime(users_pdf.date) - pd.to_datetime(users_pdf.first_date)
    ).dt.days
    users_pdf["later"] = users_pdf.micros.where(age_days.between(3, 13), 0)
    labels_pdf = (
        users_pdf.groupby([*VIEWER_KEY, "first_date"])
        .later.sum()
        .clip(lower=0)
        .reset_index()
    )
    train_pdf = labels_pdf[labels_pdf.first_date <= date(2024, 2, 7)]
    holdout_pdf = labels_pdf[
        labels_pdf.first_date.between(date(2024, 2, 8), date(2024, 2, 15))
    ]

    result = jobs.predict_device_value(spark, folder).toPandas()

    assert_same_rows(result.iloc[:, :4].values.tolist(), holdout_pdf.values.tolist())
    log_actual = np.log1p(result.later_micros)
    model_mse = ((np.log1p(result.predicted_micros) - log_actual) ** 2).mean()
    baseline_mse = ((np.log1p(train_pdf.later).mean() - log_actual) ** 2).mean()
    assert model_mse / baseline_mse <= (0.85 if len(result) >= 1000 else 0.95)


def test_device_value_uses_only_first_three_days(spark, typical):
    users_df = Snapshot(spark, typical).current(USERS)
    cutoffs = (date(2024, 2, 7), date(2024, 2, 15))
    first_seen = F.expr("min(date) OVER (PARTITION BY appKey, advertising_id)")
    perturbed_df = with_revenue_scaled(
        users_df, (first_seen > cutoffs[0]) & (F.datediff("date", first_seen) >= 3)
    )
    before_df, after_df = (
        predict_value(df, *cutoffs) for df in (users_df, perturbed_df)
    )
    assert_same_rows(
        *(values(df, *VIEWER_KEY, "predicted_micros") for df in (before_df, after_df))
    )


def test_device_value_is_zero_without_training_data(spark):
    users_df = make_report_df(
        spark, USERS, {"advertising_id": "d", "date": CUTOFF, "revenue": 1.0}
    )
    assert values(
        predict_value(users_df, date(2024, 2, 7), CUTOFF), "predicted_micros"
    ) == [(0.0,)]


def test_device_value_predicts_later_revenue_from_early_revenue(spark):
    rows = [
        {"advertising_id": untrackable_id, "revenue": 9.0}
        for untrackable_id in (None, ZERO_ID)
    ]
    for i in range(60):
        first_seen = date(2024, 2, 1 + i % 10)
        base_revenue = (0.001, 0.01, 0.1)[i % 3]
        for age_days, revenue in (
            (0, base_revenue),
            (1, None),
            (5, 3 * base_revenue),
            (14, 99.0),
        ):
            day = first_seen + timedelta(days=age_days)
            rows.append({"advertising_id": f"d{i}", "date": day, "revenue": revenue})
    result = predict_value(
        make_report_df(spark, USERS, *rows), date(2024, 2, 7), CUTOFF
    ).collect()
    assert len(result) == 18
    for row in result:
        assert row.predicted_micros == pytest.approx(row.later_micros, rel=0.2)


def test_churn_model_learns_daily_active_devices_are_retained(spark):
    days = [date(2024, 1, 25) + timedelta(days=n) for n in range(35)]
    rows = [
        {"advertising_id": device_id, "date": day}
        for day in days
        for device_id in ("regular", "REGULAR", f"once-{day}", None, ZERO_ID)
    ]
    result = predict_churn(make_report_df(spark, USERS, *rows), CUTOFF).collect()
    assert sorted(row.lapsed for row in result) == [False] * 2 + [True] * 7
    for row in result:
        assert row.lapse_probability == pytest.approx(float(row.lapsed), abs=0.1)


def test_churn_scores_meet_auc_threshold(spark, folder):
    users_pdf = load_trackable_users(spark, folder)
    users_pdf = users_pdf[
        users_pdf.groupby("appKey").date.transform("max") >= date(2024, 2, 28)
    ]
    last_seen = (
        users_pdf[users_pdf.date.between(date(2024, 2, 15), CUTOFF)]
        .groupby(VIEWER_KEY)
        .date.max()
    )
    retained = (
        users_pdf[users_pdf.date.between(date(2024, 2, 22), date(2024, 2, 28))]
        .groupby(VIEWER_KEY)
        .groups
    )
    expected = [
        (*viewer, last_date, viewer not in retained)
        for viewer, last_date in last_seen.items()
    ]

    result = jobs.predict_device_lapse(spark, folder).toPandas()

    assert_same_rows(result.iloc[:, :4].values.tolist(), expected)
    num_churned = result.lapsed.sum()
    num_retained = (~result.lapsed).sum()
    rank_sum = result.lapse_probability.rank()[result.lapsed].sum()
    assert (rank_sum - num_churned * (num_churned + 1) / 2) / (
        num_churned * num_retained
    ) >= 0.75


def test_churn_scores_ignore_activity_after_cutoff(spark, typical):
    users_df = Snapshot(spark, typical).current(USERS)
    masked_id = F.when(F.col("date") > CUTOFF, "stranger").otherwise(
        F.col("advertising_id")
    )
    perturbed_df = users_df.where(F.col("advertising_id") != ZERO_ID).withColumn(
        "advertising_id", masked_id
    )
    before_df, after_df = (predict_churn(df, CUTOFF) for df in (users_df, perturbed_df))
    assert_same_rows(
        *(values(df, *VIEWER_KEY, "lapse_probability") for df in (before_df, after_df))
    )


def test_imputed_prices_beat_format_mean_baseline(spark, folder):
    impressions_pdf = current(spark, folder, IMPRESSIONS).fillna({"ad_unit": "?"})
    train_pdf = impressions_pdf[
        (impressions_pdf.date <= CUTOFF) & (impressions_pdf.revenue > 0)
    ]
    format_means = np.log(train_pdf.revenue).groupby(train_pdf.ad_unit).mean()

    result = jobs.impute_impression_price(spark, folder).toPandas()

    assert len(result) == (impressions_pdf.date > CUTOFF).sum()
    paid_pdf = result[result.revenue > 0]
    model_mse = (np.log(paid_pdf.predicted_revenue / paid_pdf.revenue) ** 2).mean()
    baseline_mse = (
        (paid_pdf.ad_unit.fillna("?").map(format_means) - np.log(paid_pdf.revenue)) ** 2
    ).mean()
    assert model_mse / baseline_mse <= 0.75


def test_imputed_prices_generalize_to_unseen_feature_combination(spark):
    format_factors = {"banner": 1, "video": 20}
    country_prices = {"NA": 0.001, "": 0.003, None: 0.002}
    train_rows = [
        {
            "ad_unit": ad_unit,
            "country": country,
            "revenue": factor * price,
            "date": CUTOFF,
        }
        for ad_unit, factor in format_factors.items()
        for country, price in country_prices.items()
        if (ad_unit, country) != ("video", "")
    ]
    train_rows += [
        {"revenue": revenue, "date": CUTOFF} for revenue in (None, 0.0, -1.0)
    ]
    unpriced_rows = [{"ad_unit": "video", "country": ""}, {"ad_unit": "never seen"}]
    result = impute_prices(
        make_report_df(spark, IMPRESSIONS, *train_rows, *unpriced_rows),
        date(2024, 2, 22),
    )
    predicted = dict(values(result, "ad_unit", "predicted_revenue"))
    assert predicted["video"] == pytest.approx(0.06, rel=0.02)
    assert 0.001 < predicted["never seen"] < 0.06


def test_imputed_prices_ignore_future_revenue(spark, typical):
    impressions_df = Snapshot(spark, typical).current(IMPRESSIONS)
    holdout_start = date(2024, 2, 22)
    perturbed_df = with_revenue_scaled(impressions_df, F.col("date") >= holdout_start)
    before_df, after_df = (
        impute_prices(df, holdout_start).drop("revenue")
        for df in (impressions_df, perturbed_df)
    )
    assert_same_rows(values(before_df), values(after_df))


def test_segments_are_compact_and_ordered(spark, folder):
    by_device = load_trackable_users(spark, folder).groupby(
        "advertising_id", as_index=False
    )
    expected = by_device.agg({"date": "nunique", "impressions": "sum", "micros": "sum"})

    result = jobs.device_segments(spark, folder).toPandas()

    expected = expected.astype({"impressions": int})
    assert_same_rows(result.iloc[:, :4].values.tolist(), expected.values.tolist())
    features = np.log1p(result.iloc[:, 1:4].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment_id).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment_id]
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() / (features.values**2).sum() <= 0.25


def test_devices_with_identical_features_share_segment(spark):
    devices = [
        {"advertising_id": f"d{n}", "impressions": 50 * (n % 2)} for n in range(6)
    ]
    result = segment_devices(make_report_df(spark, USERS, *devices))
    assert set(values(result, "impressions", "segment_id")) == {(0, 0), (50, 1)}


def test_forecast_error_is_bounded_relative_to_app_mean_baseline(spark, folder):
    stats_pdf = current(spark, folder, STATS).dropna(subset="date")
    daily_pdf = stats_pdf.groupby(["appKey", "date"], as_index=False).micros.sum()
    app_means = daily_pdf[daily_pdf.date <= CUTOFF].groupby("appKey").micros.mean()

    result = jobs.forecast_daily_revenue(spark, folder).toPandas()

    assert len(result) == 7 * len(app_means)
    observed_pdf = result.merge(daily_pdf, on=["appKey", "date"])
    assert (observed_pdf.actual_micros == observed_pdf.micros).all()
    assert len(observed_pdf) == result.actual_micros.count()
    model_error = (observed_pdf.forecast_micros - observed_pdf.micros).abs().sum()
    baseline_error = (
        (observed_pdf.appKey.map(app_means) - observed_pdf.micros).abs().sum()
    )
    assert model_error / baseline_error <= (0.98 if len(stats_pdf) >= 50_000 else 1.15)


def test_forecast_recovers_weekly_seasonality_despite_gaps(spark):
    days = [
        date(2024, 1, 1) + timedelta(days=n) for n in range(59) if n not in (20, 21, 55)
    ]
    rows = [
        {
            "appKey": f"app{scale}",
            "date": day,
            "revenue": scale * (1.3 if day.weekday() > 4 else 1),
        }
        for scale in range(1, 11)
        for day in days
    ]
    rows += [{"appKey": "app1", "date": None, "revenue": 99.0}, {"appKey": "too new"}]
    result = forecast_revenue(make_report_df(spark, STATS, *rows), CUTOFF).collect()
    observed_rows = [row for row in result if row.actual_micros is not None]
    assert (len(result), len(observed_rows)) == (70, 60)
    for row in observed_rows:
        assert row.forecast_micros == pytest.approx(row.actual_micros, rel=0.04)


def test_forecast_ignores_future_revenue(spark, typical):
    stats_df = Snapshot(spark, typical).current(STATS)
    perturbed_df = with_revenue_scaled(stats_df, F.col("date") > CUTOFF)
    before_df, after_df = (
        forecast_revenue(df, CUTOFF) for df in (stats_df, perturbed_df)
    )
    assert_same_rows(
        *(values(df.drop("actual_micros")) for df in (before_df, after_df))
    )


def collect_waterfall_plan(spark, instances: dict[str, tuple]) -> list:
    offers_df = create_local_dataframe(
        spark,
        [
            ("app", "banner", None, "net", name, 1, *offer)
            for name, offer in instances.items()
        ],
        "appKey string, ad_format string, country string, network string, instance_name string, "
        "impressions bigint, fill_rate double, location double, spread double",
    )
    return plan_waterfalls(offers_df).orderBy("position").collect()


def random_offers(seed: int, count: int) -> list[Offer]:
    return [
        Offer(*row)
        for row in np.random.default_rng(seed).uniform(0, [1, 2, 1.5], (count, 3))
    ]


def test_high_variance_offer_precedes_fixed_offer_with_higher_mean(spark):
    instances = {
        "steady": (1.0, math.log(10), 0.0),
        "risky": (1.0, math.log(9) - 0.5, 1.0),
    }
    plan = collect_waterfall_plan(spark, instances)
    assert [step.instance_name for step in plan] == ["risky", "steady"]
    risky_bids = np.random.default_rng(0).lognormal(math.log(9) - 0.5, 1, 1_000_000)
    assert (plan[0].mean_ecpm, plan[0].floor_ecpm) == pytest.approx((9, 10))
    assert plan[0].expected_ecpm == pytest.approx(
        np.maximum(risky_bids, 10).mean(), rel=0.005
    )


@pytest.mark.parametrize("count", range(1, 8))
def test_optimize_order_matches_brute_force_on_small_inputs(count):
    for seed in range(5):
        offers = random_offers(seed, count)
        best_value = max(
            compute_expected_values(order)[-1] for order in permutations(offers)
        )
        assert compute_expected_values(
            [offers[index] for index in optimize_order(offers)]
        )[-1] == pytest.approx(best_value)


def test_no_adjacent_swap_improves_long_waterfall():
    offers = random_offers(0, 60)
    optimized = [offers[index] for index in optimize_order(offers)]
    assert sorted(optimized) == sorted(offers)
    for i in range(59):
        swapped = [*optimized[:i], optimized[i + 1], optimized[i], *optimized[i + 2 :]]
        assert compute_expected_values(swapped)[-1] <= compute_expected_values(
            optimized
        )[-1] * (1 + 1e-9)


def test_instance_without_impression_prices_falls_back_to_stats(spark):
    unpriced_df = make_report_df(
        spark, IMPRESSIONS, {"ad_network": "net", "revenue": None}
    )
    stats_df = make_report_df(
        spark, STATS, {"providerName": "Net", "revenue": 6.0, "impressions": 500.0}
    )
    plan_df = plan_waterfalls(estimate_offers(unpriced_df, stats_df))
    assert_same_rows(
        values(plan_df, "network", "impressions", "mean_ecpm"), [("net", 500, 12.0)]
    )


def test_waterfalls_tuned_on_bids_increase_backtest_revenue(spark, large):
    totals = jobs.backtest_waterfalls(spark, large).toPandas().sum(numeric_only=True)
    assert totals.earned_micros < totals.tuned_micros < totals.best_bid_micros


def test_imputation_recovers_instance_prices_at_high_cardinality(spark):
    prices = np.random.default_rng(0).lognormal(-5, 1, 5000)
    impressions = [
        {"instance_name": f"line {i}", "revenue": price, "date": day}
        for i, price in enumerate(prices)
        for day in (CUTOFF, date(2024, 2, 22))
    ]
    result = impute_prices(
        make_report_df(spark, IMPRESSIONS, *impressions), date(2024, 2, 22)
    ).toPandas()
    assert len(result) == 5000 and np.allclose(
        result.predicted_revenue, result.revenue, rtol=0.03
    )


def test_simulated_waterfall_matches_expected_ecpm_and_beats_other_floors(spark):
    instances = {"a": (0.5, 2.0, 0.6), "b": (0.9, 1.5, 0.9), "c": (0.7, 1.0, 0.3)}
    plan = collect_waterfall_plan(spark, instances)

    def simulate_ecpm(floor_factor: float) -> float:
        rng = np.random.default_rng(0)
        winning_bids = np.zeros(400_000)
        for step in plan:
            fill_rate, mu, sigma = instances[step.instance_name]
            bids = rng.lognormal(mu, sigma, winning_bids.size)
            has_bid = (rng.random(winning_bids.size) < fill_rate) & (winning_bids == 0)
            winning_bids = np.where(
                has_bid & (bids >= floor_factor * step.floor_ecpm), bids, winning_bids
            )
        return winning_bids.mean()

    best_value = max(
        compute_expected_values(order)[-1]
        for order in permutations(starmap(Offer, instances.values()))
    )
    assert (
        plan[0].expected_ecpm == pytest.approx(best_value) and plan[-1].floor_ecpm == 0
    )
    assert simulate_ecpm(1) == pytest.approx(plan[0].expected_ecpm, rel=0.03)
    assert simulate_ecpm(0) == pytest.approx(plan[0].unfloored_ecpm, rel=0.03)
    assert simulate_ecpm(1) > max(
        simulate_ecpm(0), simulate_ecpm(0.7), simulate_ecpm(1.4)
    )


def test_estimated_offers_predict_holdout_prices_better_than_raw_means(spark, typical):
    snapshot = Snapshot(spark, typical)
    is_train = F.col("date") <= CUTOFF
    offers_df = estimate_offers(
        *(snapshot.current(report).where(is_train) for report in (IMPRESSIONS, STATS))
    )
    paid_pdf = current(spark, typical, IMPRESSIONS).query("revenue > 0")
    paid_pdf = paid_pdf.assign(
        ad_format=paid_pdf.ad_unit.str.replace("_", ""),
        network=paid_pdf.ad_network,
        price=np.log(paid_pdf.revenue * 1000),
    )
    key_cols = ["appKey", "ad_format", "country", "network", "instance_name"]
    raw_means_pdf = (
        paid_pdf[paid_pdf.date <= CUTOFF]
        .groupby(key_cols, as_index=False)
        .agg(raw=("price", "mean"))
    )
    holdout_pdf = (
        paid_pdf[paid_pdf.date > CUTOFF]
        .merge(raw_means_pdf, on=key_cols)
        .merge(offers_df.toPandas(), on=key_cols)
    )
    assert len(holdout_pdf) > 1000 and holdout_pdf.fill_rate.between(0.1, 1).all()
    assert ((holdout_pdf.location - holdout_pdf.price) ** 2).mean() < (
        (holdout_pdf.raw - holdout_pdf.price) ** 2
    ).mean()


def test_injected_bots_get_highest_invalid_traffic_scores(spark, typical):
    # Synthetic device farm: one shared account, impressions in all 24 hours, a new country each hour.
    start = datetime(2024, 2, 10)
    bot_rows = [
        {
            "advertising_id": f"bot-{bot}",
            "user_id": "farm",
            "country": f"C{hour}",
            "event_timestamp": start + timedelta(hours=hour, seconds=second),
        }
        for bot in range(5)
        for hour in range(24)
        for second in range(15)
    ]
    snapshot = Snapshot(spark, typical)
    impressions_df = snapshot.current(IMPRESSIONS).unionByName(
        make_report_df(spark, IMPRESSIONS, *bot_rows)
    )
    scores = (
        score_devices(impressions_df, snapshot.current(USERS))
        .toPandas()
        .set_index("advertising_id")
    )
    assert scores.index.is_unique and ZERO_ID not in scores.index
    assert scores.loc["bot-0"].tolist()[:6] == [15, 360, 24, 24, 5, 0]
    assert {f"bot-{bot}" for bot in range(5)} <= set(scores.surprise.nlargest(7).index)
    assert scores.invalid_score.median() < 0.2 < 0.99 < scores.invalid_score["bot-0"]


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (jobs.predict_device_value, "predicted_micros", math.inf),
        (jobs.predict_device_lapse, "lapse_probability", 1),
        (jobs.impute_impression_price, "predicted_revenue", math.inf),
        (jobs.device_segments, "segment_id", 4),
        (jobs.forecast_daily_revenue, "forecast_micros", math.inf),
        (jobs.recommend_price_floors, "floor_ecpm", math.inf),
        (jobs.score_invalid_traffic, "invalid_score", 1),
    ],
)
def test_outputs_stay_in_range_on_edge_case_data(spark, awkward, job, column, highest):
    outputs = [value for (value,) in values(job(spark, awkward), column)]
    assert outputs and all(
        math.isfinite(value) and 0 <= value <= highest for value in outputs
    )
