"""Audit restatements, source deletions, duplicates and late-arriving data masked by upserts.

These functions expect all stored row versions, before deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import day_of, moment, reversed_time
from adtally.functions.measures import micros, null_to_zero, revenue_micros, total
from adtally.operators.frames import join_null_safe
from adtally.operators.sharing import reduce_by_key
from adtally.operators.versions import get_grouping_key, keep_latest, version
from adtally.reports import IMPRESSIONS, STATS, STATS_MEASURES, USERS
from adtally.storage.scratch import materialize


def build_version_history(stats: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stats row, with a validity period per version."""
    # Deduplicate to one row per key and pull, bounding each window partition by the pull count.
    pulls = stats.groupBy(*get_grouping_key(STATS), "import_time").agg(
        F.max(F.struct(*STATS_MEASURES)).alias("figures")
    )
    version_window = Window.partitionBy("key_hash", *STATS.key).orderBy("import_time")
    changes = pulls.withColumn("before", F.lag("figures").over(version_window)).filter(
        ~F.col("figures").eqNullSafe(F.col("before"))
    )
    return changes.select("*", "figures.*").select(
        *(name for name in STATS.columns if name != "import_time"),
        F.row_number().over(version_window).alias("version"),
        F.col("import_time").alias("valid_from"),
        F.lead("import_time").over(version_window).alias("valid_to"),
    )


def restatement_impact(users: DataFrame) -> DataFrame:
    """Compare the first reported metrics with the latest, per app, day and network."""
    versions_by_key = users.groupBy(*get_grouping_key(USERS)).agg(
        F.max(F.struct(reversed_time("import_time"), "impressions", "revenue")).alias(
            "first"
        ),
        F.max(version(USERS)).alias("latest"),
        F.min("import_time").alias("first_import"),
    )
    is_unchanged = F.expr(
        "first.impressions <=> latest.impressions AND first.revenue <=> latest.revenue"
    )
    first_revenue = micros("first.revenue")
    latest_revenue = micros("latest.revenue")
    return versions_by_key.groupBy("appKey", "date", "ad_network").agg(
        F.count("*").alias("total_keys"),
        F.count_if(F.col("first_import") < F.col("latest.import_time")).alias(
            "repulled_keys"
        ),
        F.count_if(~is_unchanged).alias("changed_keys"),
        F.sum(first_revenue).alias("first_micros"),
        F.sum(latest_revenue).alias("latest_micros"),
        F.sum(F.abs(latest_revenue - first_revenue)).alias("absolute_change_micros"),
    )


def revenue_as_known_at(
    impressions: DataFrame, closings: Sequence[datetime]
) -> DataFrame:
    """Compute daily revenue as of each closing time, along with subsequent adjustments.

    One aggregation selects the latest version for every closing, so rows are shuffled once.
    """
    known_at = F.col("known_at")
    max_timestamp = moment(datetime.max)
    as_of_versions = [
        F.struct(
            closing.alias("known_at"),
            F.max(F.when(F.col("import_time") <= closing, version(IMPRESSIONS))).alias(
                "winner"
            ),
        )
        for closing in (*map(moment, sorted(set(closings))), max_timestamp)
    ]
    daily_totals = (
        impressions.groupBy(*IMPRESSIONS.key)
        .agg(F.array(*as_of_versions).alias("states"))
        .select("appKey", F.inline("states"))
        .filter(F.col("winner").isNotNull())
        .select("known_at", "appKey", "winner.*")
        .groupBy("known_at", "appKey", "date")
        .agg(F.count("*").alias("impressions"), revenue_micros())
    )

    def get_delta(metric: str) -> Column:
        latest = F.max(F.when(known_at == max_timestamp, F.col(metric)))
        return null_to_zero(latest.over(Window.partitionBy("appKey", "date"))) - F.col(
            metric
        )

    deltas = {
        "later_impressions": get_delta("impressions"),
        "later_micros": get_delta("revenue_micros"),
    }
    return daily_totals.withColumns(deltas).filter(known_at < max_timestamp)


def vanished_keys(users: DataFrame) -> DataFrame:
    """Find current user rows that are missing from the latest pull for their app and day."""
    pull_keys = ["appKey", "date", "import_time"]
    latest_first = Window.partitionBy("appKey", "date").orderBy(F.desc("import_time"))
    superseded_pulls = (
        users.select(*pull_keys)
        .distinct()
        .withColumn("latest_pull", F.first("import_time").over(latest_first))
        .withColumn("pulls_missed", F.row_number().over(latest_first).cast("long") - 1)
        .filter(F.col("pulls_missed") > 0)
    )
    stale_rows = keep_latest(users, USERS).join(superseded_pulls, pull_keys)
    return stale_rows.select(*USERS.columns, "latest_pull", "pulls_missed")


def find_rename_double_counts(stats: DataFrame) -> DataFrame:
    """Summarise current stats rows that a later pull redelivered under a new app or instance name.

    Names are part of the business key, so both rows are retained and revenue is double-counted.
    """
    name_columns = ["appName", "instanceName"]
    fact_keys = [column for column in STATS.key if column not in name_columns]
    names = F.struct(*name_columns)
    # Renames are rare, so find the affected keys first and deduplicate only their rows.
    renamed_keys = materialize(
        stats.filter(F.col("instanceId").isNotNull())
        .groupBy(F.xxhash64(*fact_keys), *fact_keys)
        .agg(
            F.max("import_time").alias("last_pull"),
            (F.min(names) < F.max(names)).alias("renamed"),
        )
        .filter("renamed")
        .select(*fact_keys, "last_pull")
    )
    return (
        keep_latest(
            join_null_safe(stats, renamed_keys, fact_keys), STATS, within=["last_pull"]
        )
        .filter(F.col("import_time") < F.col("last_pull"))
        .groupBy("appKey", "date", *name_columns)
        .agg(
            F.count("*").alias("stale_rows"),
            total("impressions").alias("stale_impressions"),
            total(micros()).alias("stale_micros"),
        )
    )


def collapsed_impressions(impressions: DataFrame) -> DataFrame:
    """Measure rows and revenue lost when impressions in the same pull share a business key."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*IMPRESSIONS.columns).agg(
            F.count("*").alias("copies")
        )
        return distinct_rows.groupBy(*IMPRESSIONS.key, "import_time").agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("variants"),
            (F.sum(micros()) - micros(F.max("revenue"))).alias("lost"),
        )

    duplicate_counts = reduce_by_key(impressions, IMPRESSIONS, count_duplicates)
    return duplicate_counts.groupBy("appKey", "ad_network").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.col("rows") - F.col("variants")).alias("repeated_rows"),
        F.sum(F.col("variants") - 1).alias("conflicting_rows"),
        F.sum("lost").alias("lost_micros"),
    )


def compute_ingestion_lag(impressions: DataFrame) -> DataFrame:
    """Compute each app's distribution of days between an impression and its first import."""
    event_date = day_of("event_timestamp")

    def get_first_imports(df: DataFrame) -> DataFrame:
        return df.groupBy(*IMPRESSIONS.key).agg(
            F.min("import_time").alias("first_import"),
            F.bool_or(F.col("date") != event_date).alias("misdated"),
        )

    events = reduce_by_key(
        impressions.filter(event_date.isNotNull()), IMPRESSIONS, get_first_imports
    )
    lags = events.groupBy(
        "appKey", F.datediff(day_of("first_import"), event_date).alias("lag_days")
    ).agg(F.count("*").alias("impressions"), F.count_if("misdated").alias("misdated"))
    app_window = Window.partitionBy("appKey")
    impression_count = F.sum("impressions")
    share = impression_count.over(
        app_window.orderBy("lag_days")
    ) / impression_count.over(app_window)
    return lags.withColumn("cumulative_share", share)
