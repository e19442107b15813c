"""Job entry points that run the models on a snapshot directory.

The default dates hold out the snapshot's last days from training, so that each prediction can be
compared with its actual outcome.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.analytics.waterfalls import MARKET_KEYS, replay_requests
from adtally.functions.dates import day_of
from adtally.models.device_outlook import TRAINING_WEEKS, predict_churn, predict_value
from adtally.models.forecast import forecast_revenue
from adtally.models.impression_price import impute_prices
from adtally.models.invalid_traffic import score_devices
from adtally.models.price_floors import recommend_floors, plan_waterfalls_from_bids
from adtally.models.segments import segment_devices
from adtally.operators.frames import join_null_safe
from adtally.reports import IMPRESSIONS, STATS, USERS
from adtally.snapshot import Snapshot
from adtally.storage.scratch import materialize
from adtally.storage.withholding import get_latest_rulings

_CUTOFF = date(2024, 2, 21)


def predict_device_value(
    spark: SparkSession,
    data_dir: str,
    learn_until: date = date(2024, 2, 7),
    predict_until: date = date(2024, 2, 15),
) -> DataFrame:
    """Predict a device's revenue for the rest of its first two weeks from its first three days."""
    return predict_value(
        Snapshot(spark, data_dir).current(USERS), learn_until, predict_until
    )


def predict_device_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = _CUTOFF,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict each recent ad viewer's probability of churn (no ads in the coming week).

    The classifier is trained on viewers from the ``training_weeks`` weeks before the cutoff.
    """
    return predict_churn(
        Snapshot(spark, data_dir).current(USERS), cutoff, training_weeks
    )


def impute_impression_price(
    spark: SparkSession, data_dir: str, predict_from: date = date(2024, 2, 22)
) -> DataFrame:
    """Estimate impression prices from context features, including encrypted or missing prices."""
    return impute_prices(Snapshot(spark, data_dir).current(IMPRESSIONS), predict_from)


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five segments by active days, impressions and revenue."""
    return segment_devices(Snapshot(spark, data_dir).current(USERS))


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Forecast each app's daily revenue a week ahead."""
    return forecast_revenue(Snapshot(spark, data_dir).current(STATS), cutoff)


def recommend_price_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an instance order and price floors for each app, format and country."""
    read_current = Snapshot(spark, data_dir).current
    return recommend_floors(read_current(IMPRESSIONS), read_current(STATS))


def backtest_waterfalls(
    spark: SparkSession, data_dir: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Tune waterfalls on the bids up to ``cutoff`` and replay later requests through them.

    Per market, ``tuned_micros`` is the revenue under the tuned waterfall and ``earned_micros`` the
    revenue under the current one. A market without earlier bids keeps its current waterfall.
    """
    snapshot = Snapshot(spark, data_dir)
    is_training = day_of("requested_at") <= cutoff
    tuned_waterfalls = materialize(
        plan_waterfalls_from_bids(snapshot.ad_requests.filter(is_training))
    )
    unchanged_waterfalls = join_null_safe(
        snapshot.waterfalls,
        tuned_waterfalls.select(*MARKET_KEYS),
        MARKET_KEYS,
        "left_anti",
    )
    held_out_requests = snapshot.ad_requests.filter(~is_training)
    tuned_revenue = replay_requests(
        held_out_requests, tuned_waterfalls.unionByName(unchanged_waterfalls)
    )
    tuned_revenue = tuned_revenue.select(
        *MARKET_KEYS, F.col("earned_micros").alias("tuned_micros")
    )
    return join_null_safe(
        replay_requests(held_out_requests, snapshot.waterfalls),
        tuned_revenue,
        MARKET_KEYS,
    )


def score_invalid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every device by how anomalous its ad viewing is."""
    read_current = Snapshot(spark, data_dir).current
    return score_devices(read_current(IMPRESSIONS), read_current(USERS))


def review_invalid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices and manual rulings per 0.1-wide ``invalid_score`` bin, to pick a threshold."""
    scored = score_invalid_traffic(spark, data_dir)
    with_rulings = scored.join(
        get_latest_rulings(Snapshot(spark, data_dir).reviews), "advertising_id", "left"
    )
    bin_start = F.least(F.floor(F.col("invalid_score") * 10), F.lit(9)) / 10
    is_invalid = F.col("ruling") == "invalid"
    return with_rulings.groupBy(bin_start.alias("score_from")).agg(
        F.count("*").alias("devices"),
        F.count("ruling").alias("ruled"),
        F.count_if(is_invalid).alias("ruled_invalid"),
        F.avg(is_invalid.cast("int")).alias("invalid_share"),
    )
