"""Identity resolution across id resets and devices. Impressions need not be deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import time_bucket
from adtally.functions.identifiers import (
    GUEST_ACCOUNT,
    ZERO_ID,
    identifier,
    is_trackable,
)
from adtally.operators.graph import connected_components, find_nearest_sources
from adtally.storage.scratch import ScratchDir


def build_identity_clusters(impressions: DataFrame) -> DataFrame:
    """Cluster the advertising ids, vendor ids and accounts that are linked by co-occurrence.

    Each cluster uses its smallest identifier as its ``cluster_id``.
    """
    id_columns = [
        identifier("ad", "advertising_id", ZERO_ID),
        identifier("vendor", "advertising_vendor_id", ZERO_ID),
        identifier("user", "user_id", GUEST_ACCOUNT),
    ]
    # Linking each identifier to the row's first non-null one is enough to connect them all.
    edges = (
        _get_distinct_id_combinations(impressions)
        .select(
            F.coalesce(*id_columns).alias("a"),
            F.explode(F.array(*id_columns)).alias("b"),
        )
        .dropna()
    )
    scratch = ScratchDir(impressions.sparkSession)
    members = connected_components(edges, scratch)
    # Materialize so that Spark can apply skew-join handling below if one cluster is very large.
    clusters = scratch.keep(
        members.groupBy("component").agg(
            F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
        )
    )
    return members.join(clusters, "component").select(
        F.col("node").alias("identifier"), "cluster_id", "cluster_size"
    )


def find_burst_linked_devices(
    impressions: DataFrame, ads_per_minute: int = 12
) -> DataFrame:
    """Find all devices linked through shared accounts or vendor ids to one with an ad burst."""
    trackable_rows = impressions.filter(
        is_trackable() & (F.col("advertising_id") != "")
    )
    node = F.col("advertising_id").alias("node")
    sources = (
        trackable_rows.select(node, "event_timestamp")
        .dropna()
        .distinct()
        .groupBy("node", time_bucket("event_timestamp", 60))
        .count()
        .filter(F.col("count") >= ads_per_minute)
    )
    reachable = find_nearest_sources(
        build_device_edges(trackable_rows),
        sources,
        ScratchDir(impressions.sparkSession),
    )
    return reachable.select(
        F.col("node").alias("advertising_id"),
        "hops",
        F.col("source").alias("nearest_source"),
    )


def build_device_edges(impressions: DataFrame) -> DataFrame:
    """Return distinct edges from devices (``node``) to their accounts and vendor ids (``tie``)."""
    vendor = identifier("vendor", "advertising_vendor_id", ZERO_ID)
    account = identifier("user", "user_id", ZERO_ID, GUEST_ACCOUNT)
    linked_id = F.explode(F.array(vendor, account)).alias("tie")
    edges = _get_distinct_id_combinations(impressions).select(
        F.col("advertising_id").alias("node"), linked_id
    )
    return edges.dropna().distinct()


def _get_distinct_id_combinations(impressions: DataFrame) -> DataFrame:
    return impressions.select(
        "advertising_id", "advertising_vendor_id", "user_id"
    ).distinct()
