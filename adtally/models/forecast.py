"""Daily revenue forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import ratio_if_positive, revenue_micros
from adtally.storage.scratch import materialize

# Pseudo-count of average days that shrinks each weekday factor towards 1.
_PRIOR_DAYS = 10


def forecast_revenue(
    stats: DataFrame, cutoff: date, days_ahead: int = 7, half_life_days: float = 14
) -> DataFrame:
    """Forecast each app's daily revenue after ``cutoff`` and return it alongside the actuals.

    The forecast is the app's exponentially weighted level times a weekday factor. The factors are
    pooled across apps, since a single app has few observations per weekday. Days without rows are
    treated as missing and ignored.
    """
    day = F.col("date")
    revenue = F.col("revenue_micros")
    daily_revenue = materialize(
        stats.filter(day.isNotNull()).groupBy("appKey", day).agg(revenue_micros())
    )
    history = daily_revenue.filter(day <= cutoff).withColumn("weekday", F.weekday(day))

    rolling_window = (
        Window.partitionBy("appKey").orderBy(F.unix_date(day)).rangeBetween(-3, 3)
    )
    rolling_avg = F.col("usual")
    n_days = F.count("*")
    lift = F.coalesce(ratio_if_positive(F.sum(revenue), F.sum(rolling_avg)), F.lit(1))
    factor = (F.greatest(lift, F.lit(0)) * n_days + _PRIOR_DAYS) / (
        n_days + _PRIOR_DAYS
    )
    weekday_factors = (
        history.withColumn("usual", F.avg(revenue).over(rolling_window))
        .groupBy("weekday")
        .agg(factor.alias("factor"))
    )

    age_days = F.datediff(F.max(day).over(Window.partitionBy("appKey")), day)
    weight = F.col("weight")
    levels = (
        history.withColumn("weight", F.pow(0.5, age_days / half_life_days))
        .join(weekday_factors, "weekday")
        .groupBy("appKey")
        .agg((F.sum(weight * revenue) / F.sum(weight * F.col("factor"))).alias("level"))
    )
    forecast_dates = [
        cutoff + timedelta(days=days) for days in range(1, days_ahead + 1)
    ]
    forecast = F.greatest(F.col("level") * F.coalesce("factor", F.lit(1)), F.lit(0))
    return (
        levels.withColumn("date", F.explode(F.lit(forecast_dates)))
        .withColumn("weekday", F.weekday(day))
        .join(weekday_factors, "weekday", "left")
        .join(daily_revenue, ["appKey", "date"], "left")
        .select(
            "appKey",
            day,
            revenue.alias("actual_micros"),
            forecast.alias("forecast_micros"),
        )
    )
