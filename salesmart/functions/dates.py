"""Calendar expressions and period filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import FACT_PARTITION

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def check_period(start, end) -> tuple[dt.date, dt.date]:
    """Parse a period; a start after its end is an error."""
    start_d = as_date(DEFAULT_START if start is None else start)
    end_d = as_date(DEFAULT_END if end is None else end)
    if start_d > end_d:
        raise ValueError(f"start date {start_d} is after end date {end_d}")
    return start_d, end_d


def trailing_period(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` days up to and including ``as_of``'s date, e.g. the last
    730 days for the sales queries or the last 30 for a dashboard."""
    end_d = as_date(as_of)
    return end_d - dt.timedelta(days=int(days)), end_d


def date_key(day: Column) -> Column:
    """yyyymmdd as an integer, e.g. 20240305, from a date or timestamp."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def month_key(day: Column) -> Column:
    """yyyymm as an integer: the fact table's partition value."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def month_name(day: Column) -> Column:
    """English full month name ('September')."""
    return F.date_format(day, "MMMM")


def day_name(day: Column) -> Column:
    """English full weekday name ('Sunday')."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    """True for Saturday and Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(day).isin(1, 7)


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, a ``date``
    (midnight) or ISO text.

    A Python ``datetime`` handed to ``F.lit`` becomes a zone-adjusted
    ``TIMESTAMP``, so comparing it with wall-clock columns would shift by the
    session's and the Python process's time zones. Text cast to
    ``timestamp_ntz`` carries no zone, and constant folding still turns it into
    a literal that reaches the Parquet reader.
    """
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def _ts(day: dt.date) -> Column:
    return wall_clock(day)


def timestamp_in_period(ts: Column, start: dt.date, end: dt.date, whole_days: bool) -> Column:
    """Filter on a timestamp over a period given in days.

    With ``whole_days`` the end day counts in full; without it the end bound is
    the end day's midnight, as a plain comparison of a timestamp with a date
    does. Both forms are ranges on the raw column, so Parquet can skip row
    groups and Catalyst pushes them into the scan.
    """
    lower = ts >= _ts(start)
    if whole_days:
        return lower & (ts < _ts(end + dt.timedelta(days=1)))
    return lower & (ts <= _ts(end))


def fact_in_period(start: dt.date, end: dt.date) -> Column:
    """Filter on the stored fact over whole days: the month partitions first
    (pruned at planning time), then the date key."""
    return (
        F.col(FACT_PARTITION).between(start.year * 100 + start.month, end.year * 100 + end.month)
        & F.col("date_key").between(date_key_of(start), date_key_of(end))
    )
