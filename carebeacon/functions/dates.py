"""Reporting-date arithmetic.

All look-back windows are anchored on an explicit ``as_of`` date rather than
the clock, so a job is reproducible.  ``months_before`` shifts by calendar
months and clamps to the month's end (31 May less 3 months is 28/29 Feb).
Comparisons against zone-less timestamps use the cutoff's midnight.

``as_of`` may also be a date column, for rows that each have their own reporting date.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 6, 30)


def as_date(value: str | dt.date | dt.datetime | None,
            default: dt.date = DEFAULT_AS_OF) -> dt.date:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def months_before(as_of: dt.date | Column, months: int) -> dt.date | Column:
    """``as_of`` minus ``months`` calendar months, clamped to the month's end."""
    if isinstance(as_of, Column):
        return F.add_months(as_of, -months)
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return dt.date(year, month, day)


def date_lit(day: dt.date | Column) -> Column:
    return day if isinstance(day, Column) else F.lit(day.isoformat()).cast("date")


def midnight_lit(day: dt.date | Column) -> Column:
    """Midnight of ``day`` as a zone-less timestamp."""
    return date_lit(day).cast("timestamp_ntz")


def timestamp_lit(ts: dt.datetime) -> Column:
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_year_age(dob: Column, as_of: dt.date | Column) -> Column:
    """Years between ``dob`` and ``as_of`` counting year boundaries only."""
    return (F.year(date_lit(as_of)) - F.year(dob)).cast("int")


def midnights_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` counting midnights (23:00 -> 01:00 is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start))
