"""Date and duration helpers, always computed in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Return a timezone-aware UTC datetime, independent of the machine's time zone."""
    return datetime(year, month, day, hour, tzinfo=UTC)


def to_utc_date(timestamp: Column | str, offset_hours: int = 0) -> Column:
    """Return the date of a timestamp in UTC, or at the fixed offset UTC+`offset_hours`."""
    seconds = F.unix_seconds(timestamp)
    if offset_hours:
        seconds += offset_hours * SECONDS_PER_HOUR
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def timestamp_at_hour(
    day: Column | str, hour: Column | int, offset_hours: int = 0
) -> Column:
    """Return the timestamp for `hour` on `day` at the fixed offset UTC+`offset_hours`."""
    midnight = F.unix_date(day).cast("long") * SECONDS_PER_DAY
    return F.timestamp_seconds(midnight + (hour - offset_hours) * SECONDS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
