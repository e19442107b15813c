"""Device-level revenue and churn prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.analytics.audience import aggregate_device_days
from adtally.functions.identifiers import VIEWER_KEYS, is_trackable
from adtally.functions.measures import log_scale, total
from adtally.models.fitting import (
    Features,
    fit_predict_classification,
    fit_predict_regression,
)
from adtally.storage.scratch import materialize

TRAINING_WEEKS = 3

_EARLY_DAYS = 3
_HORIZON_DAYS = 14
_DAYS_PER_WEEK = 7


def predict_value(
    users: DataFrame, learn_until: date, predict_until: date
) -> DataFrame:
    """Predict a device's next eleven days of revenue from its first three days in an app.

    Trains on devices first seen up to ``learn_until`` and scores those first seen after it, up to
    ``predict_until``, with actual revenue in ``later_micros``. The model is fitted on a log scale,
    so a prediction is a typical value rather than an arithmetic mean.
    """
    age_days = F.datediff("date", "first_date")
    first_date = F.col("first_date")
    revenue = F.col("revenue_micros")
    impressions = F.col("impressions")
    feature_exprs = {
        "early_micros": log_scale(total(F.when(age_days < _EARLY_DAYS, revenue))),
        "early_ads": log_scale(total(F.when(age_days < _EARLY_DAYS, impressions))),
        **{
            f"back_on_day_{day}": F.count_if(age_days == day)
            for day in range(1, _EARLY_DAYS)
        },
    }
    future_revenue = total(
        F.when(age_days.between(_EARLY_DAYS, _HORIZON_DAYS - 1), revenue)
    )
    device_features = materialize(
        aggregate_device_days(users.filter(is_trackable()))
        .filter(first_date <= predict_until)
        .groupBy(*VIEWER_KEYS, first_date)
        .agg(
            F.greatest(future_revenue, F.lit(0)).alias("later_micros"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
    )
    # Devices first seen at the start of an app's data are mostly existing users, who retain better.
    app_start_dates = materialize(
        device_features.groupBy("appKey").agg(F.min(first_date).alias("opening"))
    )
    device_features = device_features.join(app_start_dates, "appKey").withColumn(
        "old_hand", F.pow(0.5, F.datediff(first_date, "opening"))
    )
    train_df = device_features.filter(first_date <= learn_until).withColumns(
        {"label": log_scale("later_micros"), "weight": F.lit(1.0)}
    )
    features = Features(numbers=[*feature_exprs, "old_hand"])
    predicted_micros = F.expm1(F.greatest("prediction", F.lit(0))).alias(
        "predicted_micros"
    )
    return fit_predict_regression(
        train_df, device_features.filter(first_date > learn_until), features, ridge=0.1
    ).select(*VIEWER_KEYS, first_date, "later_micros", predicted_micros)


def predict_churn(
    users: DataFrame, cutoff: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict churn (no ads next week) for each device active in the week ending at ``cutoff``.

    Trains on the previous ``training_weeks`` weekly cutoffs, whose labels were known by ``cutoff``.
    This bounds the training set, and every device active in those weeks is used. Only apps that
    reported the following week are included, so that the actual ``lapsed`` label can be returned.
    """
    day = F.col("date")
    days_ago = F.datediff("cutoff", "date")
    device_days = materialize(aggregate_device_days(users.filter(is_trackable())))
    followup_days = device_days.filter(day >= cutoff + timedelta(days=_DAYS_PER_WEEK))
    reporting_apps = materialize(followup_days.select("appKey").distinct())
    cutoffs = [
        cutoff - timedelta(weeks=weeks_ago) for weeks_ago in range(training_weeks + 1)
    ]

    in_current_week = days_ago.between(0, _DAYS_PER_WEEK - 1)
    last_date = F.max(F.when(days_ago >= 0, day))
    feature_exprs = {
        "days_away": F.datediff("cutoff", last_date),
        "days_this_week": log_scale(F.count_if(in_current_week)),
        "days_week_before": log_scale(F.count_if(days_ago >= _DAYS_PER_WEEK)),
        "ads_this_week": log_scale(
            total(F.when(in_current_week, F.col("impressions")))
        ),
        "days_known": log_scale(
            F.least(F.datediff(last_date, "first_date"), F.lit(2 * _DAYS_PER_WEEK))
        ),
    }
    device_features = materialize(
        device_days.join(reporting_apps, "appKey", "left_semi")
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(days_ago.between(-_DAYS_PER_WEEK, 2 * _DAYS_PER_WEEK - 1))
        .groupBy(*VIEWER_KEYS, "first_date", "cutoff")
        .agg(
            last_date.alias("last_date"),
            (F.count_if(days_ago < 0) == 0).alias("lapsed"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .filter(F.col("days_away") < _DAYS_PER_WEEK)
    )
    is_training = F.col("cutoff") < cutoff
    train_df = device_features.filter(is_training).withColumn(
        "label", F.col("lapsed").cast("double")
    )
    predictions = fit_predict_classification(
        train_df,
        device_features.filter(~is_training),
        Features(numbers=list(feature_exprs)),
        ridge=0.01,
    )
    return predictions.select(
        *VIEWER_KEYS,
        "last_date",
        "lapsed",
        F.col("probability").alias("lapse_probability"),
    )
