"""Date and time column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date of a wall-clock timestamp, independent of the session time zone."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def hours_since_epoch(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the Unix epoch to a wall-clock timestamp."""
    return F.unix_date(truncate_to_day(timestamp)).cast("bigint") * 24 + F.hour(
        timestamp
    )


def minutes_since_epoch(timestamp: Column | str) -> Column:
    """Return the number of whole minutes from the Unix epoch to a wall-clock timestamp."""
    return hours_since_epoch(timestamp) * 60 + F.minute(timestamp)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months from `start` to `end`; negative if `end` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
