"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Floor `timestamp` to the start of its epoch-aligned window of length `seconds`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of complete periods of length `seconds` from the epoch to `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of `date`."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` as an integer number of microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND
