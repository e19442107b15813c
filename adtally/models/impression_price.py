"""Impression price imputation from context features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.identifiers import is_trackable
from adtally.models.fitting import Features, fit_predict_regression
from adtally.reports import IMPRESSIONS
from adtally.storage.scratch import materialize

_CONTEXT_COLUMNS = (
    "appKey",
    "ad_unit",
    "ad_network",
    "instance_name",
    "country",
    "placement",
    "AB_Testing",
    "tracked",
)


def impute_prices(impressions: DataFrame, predict_from: date) -> DataFrame:
    """Predict each impression's price from ``predict_from`` on, training on earlier paid ones.

    The model is log-linear, so each context feature scales the price by its own factor. It trains
    on one weighted row per distinct context, which gives the same fit as individual impressions.
    """
    impression_features = impressions.withColumn("tracked", is_trackable())
    train_df = materialize(
        impression_features.filter(
            (F.col("date") < predict_from) & (F.col("revenue") > 0)
        )
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(F.avg(F.log("revenue")).alias("label"), F.count("*").alias("weight"))
    )
    scoring_df = impression_features.filter(F.col("date") >= predict_from)
    return fit_predict_regression(
        train_df, scoring_df, Features(categories=_CONTEXT_COLUMNS), ridge=0.005
    ).select(
        *IMPRESSIONS.key,
        "date",
        "revenue",
        F.exp("prediction").alias("predicted_revenue"),
    )
