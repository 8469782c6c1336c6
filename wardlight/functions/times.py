"""Timestamp helpers. Hospital records are timezone-naive, so nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def valid_time_sql(name: str) -> str:
    """Return the SQL expression for `valid_time`, for use in view definitions."""
    return (
        f"CASE WHEN octet_length(`{name}`) = {len(TIME_FORMAT)} AND `{name}` RLIKE '{_TIME_PATTERN}' "
        f"THEN try_cast(`{name}` AS TIMESTAMP_NTZ) END"
    )


def valid_time(name: str) -> Column:
    """Parse a string column as a timestamp in strict yyyy-MM-dd HH:mm:ss format. Invalid values become null."""
    return F.expr(valid_time_sql(name))


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed elapsed seconds as an exact decimal.

    Uses subtraction because `timestamp_diff` converts through the session time zone, which shifts
    timestamps that fall within a daylight saving time transition.
    """
    return (_column(end) - _column(start)).cast("decimal(20,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, unrounded elapsed hours, or null if either timestamp is null."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, unrounded elapsed days, or null if either timestamp is null."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def day_of(timestamp: Column | str) -> Column:
    return _column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return F.trunc(day_of(timestamp), "month")


def month_number(month: str) -> Column:
    """Return a sequential month index, for window frames measured in months."""
    return F.year(month) * 12 + F.month(month)


def seconds_until_midnight(timestamp: Column | str) -> Column:
    return seconds_between(
        timestamp, F.date_add(day_of(timestamp), 1).cast("timestamp_ntz")
    )


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
