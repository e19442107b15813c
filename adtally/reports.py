"""Definitions of the three mediation platform reports: schemas, business keys and lookback limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns that identify the source request of a detail row; not present in the source files.
LINEAGE_COLUMNS = ("appKey", "date", "import_time")

# Record-level string dimensions of the stats report, in schema order.
STATS_DIMENSIONS = (
    "appKey",
    "platform",
    "adUnits",
    "att",
    "idfa",
    "abTest",
    "instanceName",
    "instanceId",
    "bundleId",
    "appName",
    "providerName",
)

# Numeric measures of the stats report, in schema order.
STATS_MEASURES = (
    "revenue",
    "eCPM",
    "impressions",
    "videoCompletions",
    "clicks",
    "impressionPerEngagedSessions",
    "adSourceChecks",
    "adSourceResponses",
    "adSourceAvailabilityRate",
    "clickThroughRate",
)

# Supported stats report breakdowns, mapped to the columns that each one adds.
BREAKDOWNS = {
    "date": ("date",),
    "app": ("appKey", "appName", "bundleId"),
    "platform": ("platform",),
    "country": ("countryCode",),
    "adSource": ("providerName",),
    "adUnits": ("adUnits",),
    "instance": ("instanceName", "instanceId"),
    "att": ("att",),
    "idfa": ("idfa",),
    "abTest": ("abTest",),
}

# String dimensions that identify an impression, in schema order.
IMPRESSION_DIMENSIONS = (
    "advertising_id",
    "advertising_vendor_id",
    "user_id",
    "ad_unit",
    "ad_network",
    "instance_name",
    "country",
    "placement",
    "segment",
    "AB_Testing",
)

# String dimensions that identify a device's row in the user report, in schema order.
USER_DIMENSIONS = (
    "ad_unit",
    "advertising_id",
    "advertising_id_type",
    "user_id",
    "segment",
    "placement",
    "ad_network",
    "AB_Testing",
)


@dataclass(frozen=True, eq=False)
class Report:
    """Metadata needed to read, store and deduplicate a report.

    Rows with the same ``key`` (null-safe comparison) are versions of one record. ``lookback_days``
    is how many days before the run day the platform still serves the report, or None for no limit.
    ``device`` lists the device and user ID columns, which account for most of a detail row's size.
    ``audience`` lists low-cardinality columns that rarely change for a device, and ``ad`` lists the
    columns that describe the ad. These three are only used as sort keys to improve compression.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    lookback_days: int | None = None
    device: tuple[str, ...] = ()
    audience: tuple[str, ...] = ()
    ad: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def precedence(self) -> list[str]:
        """The columns used to rank the versions of a record: descending, nulls last."""
        tiebreakers = [
            name for name in self.columns if name not in (*self.key, "import_time")
        ]
        return ["import_time", *tiebreakers]

    @property
    def file_columns(self) -> list[str]:
        """The expected header columns of the report's CSV files."""
        return [name for name in self.columns if name not in LINEAGE_COLUMNS]


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


STATS = Report(
    name="reporting_api",
    schema=StructType(
        _fields(DateType(), "date")
        + _fields(StringType(), *STATS_DIMENSIONS)
        + _fields(DoubleType(), *STATS_MEASURES)
        + _fields(StringType(), "countryCode")
        + _fields(TimestampNTZType(), "import_time")
    ),
    key=("date", *STATS_DIMENSIONS, "countryCode"),
)

IMPRESSIONS = Report(
    name="impression_level",
    schema=StructType(
        _fields(TimestampNTZType(), "event_timestamp")
        + _fields(StringType(), *IMPRESSION_DIMENSIONS)
        + _fields(DoubleType(), "revenue")
        + _fields(StringType(), "facebook_encrypted_cpm", "appKey")
        + _fields(DateType(), "date")
        + _fields(TimestampNTZType(), "import_time")
    ),
    key=("event_timestamp", *IMPRESSION_DIMENSIONS, "appKey"),
    device=("advertising_id", "advertising_vendor_id", "user_id"),
    audience=("appKey", "country", "segment", "AB_Testing"),
    ad=("ad_unit", "placement", "ad_network", "instance_name"),
    lookback_days=13,
)

USERS = Report(
    name="user_level",
    schema=StructType(
        _fields(StringType(), *USER_DIMENSIONS)
        + _fields(LongType(), "impressions")
        + _fields(DoubleType(), "revenue")
        + _fields(StringType(), "appKey")
        + _fields(DateType(), "date")
        + _fields(TimestampNTZType(), "import_time")
    ),
    key=(*USER_DIMENSIONS, "appKey", "date"),
    device=("advertising_id", "user_id"),
    audience=("appKey", "advertising_id_type", "segment", "AB_Testing"),
    ad=("ad_unit", "placement", "ad_network"),
    lookback_days=13,
)

# In load order.
REPORTS = (STATS, IMPRESSIONS, USERS)
DETAIL_REPORTS = (IMPRESSIONS, USERS)


def report_named(name: str) -> Report:
    """Look up a report by the name used in the registry and the import log."""
    for report in REPORTS:
        if report.name == name:
            return report
    valid_names = ", ".join(report.name for report in REPORTS)
    raise ValueError(f"unknown report {name!r}; expected one of {valid_names}")
