"""Time arithmetic in UTC microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def interval(duration: timedelta) -> Column:
    """Return a fixed-length interval for timestamp arithmetic, unaffected by daylight saving time."""
    return lit(format_interval(duration)).cast("interval")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset; null for any other input.

    A plain cast would also accept bare dates and years, and would apply the session time zone.
    """
    text_with_offset = when(
        text.rlike(rf"{_DATE_AND_TIME}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"{_DATE_AND_TIME}{_ZONE}\z"), text)
    return text_with_offset.try_cast("timestamp")


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start, in microseconds, of the epoch-aligned bucket of ``width`` containing ``timestamp``."""
    return floor_to_multiple(unix_micros(timestamp), to_micros(width))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, HOUR))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (time_bucket(timestamp, DAY) / to_micros(DAY)).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)
