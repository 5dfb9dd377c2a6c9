"""Strict date and period handling.

Patterns are always explicit: a bare cast would accept '2025-8'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyy-MM-dd"
MONTH_PATTERN = "yyyy-MM"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Bills dated before this day are rejected as implausible.
EARLIEST_BILL_DATE = dt.date(2018, 1, 1)


def strict_day(col: Column) -> Column:
    """Text read as a date only when it is exactly yyyy-MM-dd and a real day."""
    return F.try_to_date(col, DAY_PATTERN)


def strict_month(col: Column) -> Column:
    """Text read as the first day of a month only when it is exactly yyyy-MM."""
    return F.try_to_date(col, MONTH_PATTERN)


def day_text(col: Column) -> Column:
    return F.date_format(col, DAY_PATTERN)


def month_text(col: Column) -> Column:
    return F.date_format(col, MONTH_PATTERN)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, n: int) -> dt.date:
    """Step whole months from the first of the month (31 March minus one month is February)."""
    index = day.year * 12 + (day.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_label(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


def days_in_month(day: dt.date) -> list[dt.date]:
    first = month_start(day)
    nxt = add_months(first, 1)
    return [first + dt.timedelta(days=i) for i in range((nxt - first).days)]
