"""Calendar features and durations. Uses wall-clock time, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit, sequence, transform, trunc, weekday

from demandlab.functions.numbers import as_column


def truncate_to_date(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_date(timestamp), "month")


def weekend_flag(timestamp: Column | str) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return (weekday(timestamp) >= 5).cast("bigint")


def trailing_dates(end_date: Column, n_days: int) -> Column:
    """Return an array of ``n_days`` consecutive dates up to and including ``end_date``."""
    if n_days < 1:
        raise ValueError(f"n_days must be positive, not {n_days}")
    return transform(sequence(lit(1 - n_days), lit(0)), lambda d: date_add(end_date, d))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed seconds, as a decimal that can be summed without precision loss."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def current_utc_datetime() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def current_utc_literal() -> Column:
    """Return the current UTC time as a literal, so it stays the same across task retries."""
    return lit(current_utc_datetime().isoformat()).cast("timestamp_ntz")
