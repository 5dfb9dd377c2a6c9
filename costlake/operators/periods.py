"""Period checks: audits of period text, period assignment and day or month coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.dates import (
    EARLIEST_BILL_DATE,
    TIMESTAMP_PATTERN,
    add_months,
    day_text,
    month_label,
    month_text,
    strict_day,
    strict_month,
    to_date,
)
from costlake.functions.text import trim_unicode


def audit_periods(bills: DataFrame, as_of) -> DataFrame:
    """Verdict on the trimmed BillPeriod of each detail bill, with lines outside their cycle."""
    as_of = to_date(as_of)
    text = trim_unicode(F.col("BillPeriod"))
    day = strict_day(text)
    month = strict_month(text)
    start = F.coalesce(day, month)
    verdict = (
        F.when(F.col("BillPeriod").isNull() | (text == ""), "empty")
        .when(start.isNull(), "malformed")
        .when(start < F.lit(EARLIEST_BILL_DATE), "before_2018")
        .when(start > F.lit(as_of), "future")
        .when(day.isNotNull(), "daily")
        .otherwise("monthly")
    )
    expense = strict_day(F.col("ExpenseDate"))
    outside = (start.isNotNull() & expense.isNotNull()
               & (F.trunc(expense, "month") != F.trunc(start, "month")))
    return (
        bills.select(verdict.alias("verdict"), outside.alias("_outside"))
        .groupBy("verdict")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_outside").alias("outside_cycle"))
    )


def assign_periods(values: DataFrame, granularity: str = "monthly") -> DataFrame:
    """Parse date-like text and attach period, half-open bounds, neighbours and report date.

    values has one string column `value`. Patterns are tried in order:
    yyyy-MM-dd HH:mm:ss, yyyy-MM-dd, yyyy-MM (a month is its first day).
    """
    v = F.col("value")
    parsed = F.coalesce(F.to_date(F.try_to_timestamp(v, F.lit(TIMESTAMP_PATTERN))),
                        strict_day(v), strict_month(v))
    if granularity.lower() == "daily":
        start = F.col("parsed_date")
        end = F.date_add(start, 1)
        prev, nxt = F.date_sub(start, 1), end
        fmt = day_text
        report = start
    else:
        start = F.trunc(F.col("parsed_date"), "month")
        end = F.add_months(start, 1)
        prev, nxt = F.add_months(start, -1), end
        fmt = month_text
        report = F.last_day(F.col("parsed_date"))
    return values.select("value", parsed.alias("parsed_date")).select(
        "value", "parsed_date", fmt(start).alias("period"), start.alias("period_start"),
        end.alias("period_end"), fmt(prev).alias("previous_period"),
        fmt(nxt).alias("next_period"), report.alias("report_date"),
    )


def daily_coverage(spark: SparkSession, daily_bills: DataFrame, cycles: DataFrame) -> DataFrame:
    """Every calendar day of each cycle (yyyy-MM) with the daily rows stored for it."""
    days = cycles.select(F.col("cycle"), strict_month(F.col("cycle")).alias("_first")).where(
        F.col("_first").isNotNull()).select(
        "cycle", F.explode(F.sequence("_first", F.date_sub(F.add_months("_first", 1), 1)))
        .alias("day"))
    counts = daily_bills.where(F.col("billing_date").isNotNull()).groupBy(
        F.col("billing_date").alias("day")).agg(F.count(F.lit(1)).alias("_rows"))
    return days.join(counts, "day", "left").select(
        "cycle", "day", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("_rows", F.lit(0)) > 0).alias("present"))


def lookback_months(as_of, window: str = "last_n", n: int = 3) -> list[str]:
    """Months of a lookback window, oldest first, stepping from the first of the month."""
    first = to_date(as_of).replace(day=1)
    if window == "last_18":
        count, end = 18, first
    elif window == "last_12_closed":
        count, end = 12, add_months(first, -1)
    elif window == "last_n":
        count, end = max(int(n), 0), first
    else:
        raise ValueError(f"unknown lookback window {window!r}")
    return [month_label(add_months(end, -i)) for i in range(count - 1, -1, -1)]


def default_period(as_of) -> tuple[dt.date, dt.date, int, int, str]:
    """The month to reload when none is named: last month, or this one once more of its days have passed.

    Returns the first and last day looked at, the days of last month and of
    this month among them, and the month chosen.
    """
    end = to_date(as_of) - dt.timedelta(days=1)
    this_month = to_date(as_of).replace(day=1)
    start = add_months(this_month, -1)
    last_days, this_days = (this_month - start).days, (end - this_month).days + 1
    return start, end, last_days, this_days, month_label(this_month if this_days > last_days else start)


def lookback_coverage(spark: SparkSession, stored: DataFrame, months: list[str]) -> DataFrame:
    """Monthly stored rows of each provider for each month of the window (0 when none).

    stored has provider, month and rows; the months list is small and fixed.
    """
    grid = spark.createDataFrame(
        [(p, m) for p in ("alicloud", "volcengine") for m in months], "provider string, month string")
    return grid.join(stored, ["provider", "month"], "left").select(
        "provider", "month", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
