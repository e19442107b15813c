"""Segment devices by app usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.identifiers import is_trackable
from adtally.functions.measures import log_scale, revenue_micros, sum_columns
from adtally.storage.scratch import materialize

_USAGE_FEATURES = ("active_days", "impressions", "revenue_micros")


def segment_devices(
    users: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster devices with k-means on standardised log active days, impressions and revenue.

    Segments are numbered from lowest to highest usage.
    """
    active_days = F.count_distinct("date").alias("active_days")
    devices = materialize(
        users.filter(is_trackable())
        .groupBy("advertising_id")
        .agg(active_days, *sum_columns("impressions"), revenue_micros())
    )
    log_features = [log_scale(name) for name in _USAGE_FEATURES]
    moments = devices.agg(
        *(F.array(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return devices.withColumn("segment_id", F.lit(0))

    scaled_features = [
        (x - mean) / (stddev or 1)
        for x, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    features_df = devices.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    usage_scores = [center.sum() for center in model.clusterCenters()]
    clusters_by_usage = sorted(range(len(usage_scores)), key=usage_scores.__getitem__)
    segment_id = F.array_position(F.lit(clusters_by_usage), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *devices.columns, segment_id.cast("int").alias("segment_id")
    )
