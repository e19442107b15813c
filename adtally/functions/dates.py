"""Date and time expressions. Report timestamps are naive, so the session time zone is not used."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and timestamp formats used by the platform and the CSV exports.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would interpret the value as local time."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: str) -> Column:
    return F.col(timestamp).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    return F.when(start <= end, F.sequence(start, end))


def truncate_to_seconds(timestamp: str) -> Column:
    """Truncate the timestamp to whole seconds."""
    fraction = F.extract(F.lit("SECOND"), timestamp) % 1
    return F.col(timestamp) - F.make_dt_interval(secs=fraction)


def reversed_time(timestamp: str) -> Column:
    """Return a latest-first sort key, for structs that mix ascending and descending fields."""
    return (moment(datetime.max) - F.col(timestamp)).alias("reversed_time")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using fixed-width buckets of ``seconds``."""
    elapsed = F.try_subtract(timestamp, moment(datetime.min)).cast("long")
    return F.call_function("div", elapsed, F.lit(seconds))
