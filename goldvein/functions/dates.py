"""Date expressions: integer dates, calendar-boundary differences, period starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def parse_int_date(c: Column | str) -> Column:
    """``yyyyMMdd`` integer to date; NULL for 0, a length other than 8, or an impossible day.

    Eight digits means 10000000 to 99999999 (negative numbers are never
    dates).  The parts are split arithmetically and the day is checked
    against the month's length before ``make_date`` runs, which avoids
    formatting and parsing a string for every row.
    """
    value = _col(c).cast("int")
    year = F.call_function("div", value, F.lit(10000)).cast("int")
    month = (F.call_function("div", value, F.lit(100)) % 100).cast("int")
    day = (value % 100).cast("int")
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        value.between(10000000, 99999999) & month.between(1, 12),
        F.when(day.between(F.lit(1), month_length), F.make_date(year, month, day)),
    )


def month_boundaries(start: Column | str, end) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (Jan 31 to Feb 1 is 1)."""
    a, b = _col(start), _date(end)
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def year_boundaries(start: Column | str, end) -> Column:
    """Calendar year boundaries crossed from ``start`` to ``end``."""
    return F.year(_date(end)) - F.year(_col(start))


def null_future_dates(c: Column | str, as_of) -> Column:
    """Dates after ``as_of`` become NULL; old dates stay."""
    col = _col(c)
    return F.when(col <= _date(as_of), col)


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def year_start(c: Column | str) -> Column:
    """1 January of the date's year, as a date."""
    return F.trunc(_col(c), "year")
