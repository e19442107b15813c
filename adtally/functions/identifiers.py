"""Expressions for device IDs, account IDs and name normalisation across reports."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Placeholder advertising ID reported when the user has opted out of tracking.
ZERO_ID = "00000000-0000-0000-0000-000000000000"
# Account ID shared by all players who have not signed in.
GUEST_ACCOUNT = "guest"
# A viewer is one device in one app.
VIEWER_KEYS = ["appKey", "advertising_id"]


def viewer_window() -> WindowSpec:
    """Return a window partitioned by viewer. The device ID comes first for faster sorting."""
    return Window.partitionBy("advertising_id", "appKey")


def has_device_id() -> Column:
    """Check whether the advertising ID is non-null. The all-zero ID counts as present."""
    return F.col("advertising_id").isNotNull()


def is_zero_id() -> Column:
    return F.col("advertising_id") == ZERO_ID


def is_trackable() -> Column:
    """Check whether the advertising ID identifies a single device (neither null nor all-zero)."""
    return has_device_id() & ~is_zero_id()


def identifier(prefix: str, column: str, *placeholders: str) -> Column:
    """Return ``prefix:value``, or null if the value is null, empty or one of the placeholders."""
    value = F.col(column)
    return F.when(~value.isin("", *placeholders), F.concat(F.lit(f"{prefix}:"), value))


def normalise_name(column: str) -> Column:
    """Normalise a name to lowercase ASCII letters and digits: ``Rewarded Video`` and
    ``rewarded_video`` both become ``rewardedvideo``."""
    return F.lower(F.regexp_replace(column, "[^A-Za-z0-9]", ""))
