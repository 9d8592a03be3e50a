"""Date and time arithmetic on TIMESTAMP_NTZ columns.

Devices report wall-clock times without a time zone. Built-ins such as `date_trunc`, `date_format`
and `timestampdiff` convert them through the session time zone, which shifts times that fall in a
daylight saving gap. These expressions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp wire format: yyyy-MM-dd HH:mm:ss. Year 0000 is invalid.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse `text` as a timestamp, returning null unless it matches the wire format exactly."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format `timestamp` in the wire format, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def event_date(time_column: str = "event_time") -> Column:
    """Return the date part of a timestamp column, aliased as `event_date`."""
    return F.col(time_column).cast("date").alias("event_date")


def elapsed_units(start: Column, end: Column, unit: timedelta = SECOND) -> Column:
    """Return the number of whole units from `start` to `end`, truncating any remainder."""
    return F.call_function("div", end - start, F.lit(unit))


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return elapsed_units(start, end, MICROSECOND) / (DAY // MICROSECOND)


def to_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since `EPOCH`."""
    return elapsed_units(timestamp_ntz_literal(EPOCH), timestamp, MICROSECOND)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since `EPOCH` to a TIMESTAMP_NTZ."""
    return timestamp_ntz_literal(EPOCH) + micros * F.lit(MICROSECOND)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return from_micros(F.unix_micros(timestamp))


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round `timestamp` down to an `interval` boundary, aligned to `EPOCH`."""
    return timestamp - F.pmod(
        to_micros(timestamp), F.lit(interval // MICROSECOND)
    ) * F.lit(MICROSECOND)


def ceil_time(timestamp: Column, interval: timedelta) -> Column:
    """Return the first `interval` boundary at or after `timestamp`."""
    return floor_time(timestamp + F.lit(interval - MICROSECOND), interval)
