"""Run dates, Sunday weeks and UTC day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 4, 1)
MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    """Accept a date or ISO text for run-date parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def days_before(as_of, n: int) -> Column:
    """The run date minus ``n`` days, as a folded date literal."""
    return F.lit(as_date(as_of) - dt.timedelta(days=n))


def week_start(day: Column) -> Column:
    """The Sunday that opens the Sunday-to-Saturday week holding ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def day_start_utc(day: Column) -> Column:
    """Midnight UTC that opens ``day``, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def date_range_label(as_of, start_lag: int = 7) -> Column:
    """'dd.MM.yyyy - dd.MM.yyyy' from the run date minus ``start_lag`` to the run date."""
    d = as_date(as_of)
    start = d - dt.timedelta(days=start_lag)
    return F.lit(f"{start:%d.%m.%Y} - {d:%d.%m.%Y}")
