"""Published bills of a landing folder, and the cost lines derived from them."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.functions.dates import strict_day, strict_month, to_date
from costlake.operators import costs, detail, instance
from costlake.sources.landing import Landing

PROVIDERS = ("alicloud", "volcengine")


def default_as_of(landing: Landing) -> dt.date:
    """The day after the last billed day that the landing log asks for.

    Page periods are yyyy-MM-dd (a day) or yyyy-MM (up to the month's last
    day). Only the small page tables are read.
    """
    def last_day(df: DataFrame) -> Column:
        p = F.col("period")
        return F.max(F.coalesce(strict_day(p), F.last_day(strict_month(p))))

    a = landing.instance_pages.agg(last_day(landing.instance_pages).alias("d"))
    b = landing.detail_pages.agg(last_day(landing.detail_pages).alias("d"))
    row = a.unionByName(b).agg(F.max("d").alias("d")).first()
    if row is None or row["d"] is None:
        return dt.date.today()
    return row["d"] + dt.timedelta(days=1)


def resolve_providers(providers) -> list[str]:
    """Requested providers; none means all."""
    if not providers:
        return list(PROVIDERS)
    unknown = [p for p in providers if p not in PROVIDERS]
    if unknown:
        raise ValueError(f"unknown providers: {unknown}")
    return [p for p in PROVIDERS if p in providers]


class PublishedBills:
    """Bills published from one landing folder as of a date.

    Without an explicit as_of, it is derived from the landing log the first
    time it is needed (jobs that never validate instance bills skip that).
    """

    def __init__(self, landing: Landing, as_of=None):
        self.landing = landing
        self._as_of = None if as_of is None else to_date(as_of)

    @classmethod
    def at(cls, landing: Landing, as_of=None) -> "PublishedBills":
        return cls(landing, as_of)

    @property
    def as_of(self) -> dt.date:
        if self._as_of is None:
            self._as_of = default_as_of(self.landing)
        return self._as_of

    def instance(self, line_filter: Column | None = None) -> DataFrame:
        return instance.instance_bills(self.landing, self.as_of, line_filter=line_filter)

    def detail(self, line_filter: Column | None = None) -> DataFrame:
        return detail.detail_bills(self.landing, line_filter=line_filter)

    def cost_lines(self, providers=None, days: list[dt.date] | None = None) -> DataFrame:
        """Cost lines of the chosen providers; days, if given, restricts the scan to those dates."""
        tables = []
        for provider in resolve_providers(providers):
            if provider == "alicloud":
                flt = instance.day_filter(days) if days else None
                tables.append((costs.INSTANCE_MAPPING, self.instance(flt)))
            else:
                flt = detail.day_filter(days) if days else None
                tables.append((costs.DETAIL_MAPPING, self.detail(flt)))
        return costs.union_cost_lines(tables)

    def daily_cost(self, providers=None, days: list[dt.date] | None = None) -> DataFrame:
        return costs.daily_cost(self.cost_lines(providers, days))

    def report(self, report_date=None, threshold=0, providers=None) -> DataFrame:
        """The daily report for one date (default: the day before as_of)."""
        day = self.as_of - dt.timedelta(days=1) if report_date is None else to_date(report_date)
        daily = self.daily_cost(providers, days=[day - dt.timedelta(days=1), day])
        return costs.cost_report(daily, day, day, threshold)

    def report_range(self, start=None, end=None, threshold=0, providers=None) -> DataFrame:
        """Report rows for every date in [start, end]; a missing bound is open."""
        start = None if start is None else to_date(start)
        end = None if end is None else to_date(end)
        return costs.cost_report(self.daily_cost(providers), start, end, threshold)
