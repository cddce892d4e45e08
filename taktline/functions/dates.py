"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY))


def sheet_date(year: Column, month: Column, day: Column) -> Column:
    """The date (year, month, day), or null when the day does not exist in
    that month (31 April, day 0, 1.5)."""
    first = F.make_date(year, month, F.lit(1))
    whole = day.cast("double") == F.floor(day.cast("double"))
    candidate = F.date_add(first, (day.cast("double") - 1).cast("int"))
    return F.when(whole & (day >= 1) & (day <= 31) & (F.month(candidate) == month), candidate)


def week_monday(day: Column) -> Column:
    """Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_spine(start, end) -> Column:
    """Every calendar day from ``start`` to ``end`` inclusive; empty when
    start > end (``sequence`` alone would count backwards)."""
    s, e = as_date(start), as_date(end)
    if s > e:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day"))
