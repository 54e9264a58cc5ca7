"""UTC date and timestamp helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    expr,
    lit,
    month,
    timestamp_millis,
    unix_millis,
    when,
    year,
)

from condolake.functions.wire import MIN_EPOCH_DAY, MAX_EPOCH_DAY

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def midnight_ms(day: date) -> int:
    """Return the start of the UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def midnight_timestamp(day: date) -> Column:
    """Return the start of the UTC day as a timestamp."""
    return timestamp_millis(lit(midnight_ms(day)))


def period_number(epoch_time: Column, period_length: int) -> Column:
    """Return the index of the period containing ``epoch_time``, using exact floor division."""
    truncated_quotient = call_function("div", epoch_time, lit(period_length))
    return truncated_quotient - (epoch_time % period_length < 0).cast("bigint")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        period_number(unix_millis(timestamp), DAY_MS).cast("int")
    )


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = epoch_ms.between(
        MIN_EPOCH_DAY * DAY_MS, (MAX_EPOCH_DAY + 1) * DAY_MS - 1
    )
    return timestamp_millis(when(in_range, epoch_ms))


def day_key(day: Column) -> Column:
    """Cast a date to a ``yyyy-MM-dd`` string. Unlike formatting, the cast uses no time zone."""
    return day.cast("string")


def month_number(day: Column | str) -> Column:
    """Return the number of calendar months from January of year 1 to the date's month."""
    return year(day) * 12 + month(day) - 13


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return add_months(expr("DATE '0001-01-01'"), month_index)


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the system time zone."""
    return expr(f"DATE '{day.isoformat()}'")
