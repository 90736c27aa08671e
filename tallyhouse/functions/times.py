"""UTC date and duration helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from a year, month, day and optional time components."""
    return datetime(*parts, tzinfo=timezone.utc)


def as_utc(dt: datetime | date) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC, and dates as midnight UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def format_path_timestamp(dt: datetime) -> str:
    """Format ``dt`` as a path-safe string that sorts chronologically."""
    return as_utc(dt).strftime("%Y%m%dT%H%M%S%f")


def timestamp_literal(dt: datetime | date) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.lit(as_utc(dt))


def epoch_period_index(timestamp: Column | str, period_seconds: int | Column) -> Column:
    """Return the index, counted from the epoch, of the period that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_timestamp_at(date_col: Column | str, time_of_day: timedelta) -> Column:
    """Return the timestamp ``time_of_day`` after midnight UTC on the given date."""
    midnight_seconds = F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY
    return F.timestamp_seconds(midnight_seconds + int(time_of_day.total_seconds()))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def month_start(date_col: Column | str = "extraction_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(date_col), "month")
