"""Cost analysis: cost lines, daily spend, day-over-day reports and alerts.

Every provider's bill table is mapped to the same cost-line shape (provider,
product, expense date, amount, currency, pay-as-you-go flag). Daily reports
compare pay-as-you-go spend on a day with the calendar day before, per
product, provider and total, within one currency. Amounts are exact
decimals; only the displayed percent is floating point.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.functions.dates import strict_day
from costlake.functions.money import money_or_zero
from costlake.schemas import AMOUNT, CHANGE, TOTAL

PAYG_SUBSCRIPTION = "PayAsYouGo"
PAYG_BILLING_MODE = "按量计费"
DEFAULT_THRESHOLD = 20.0

COST_LINE_COLUMNS = ["provider", "product", "expense_date", "amount", "currency", "is_payg"]


@dataclass(frozen=True)
class ProviderMapping:
    """How a provider's bill table maps onto cost lines.

    product, date, amount and currency name columns of the table; payg is a
    SQL predicate marking pay-as-you-go lines. Text dates are read strictly as
    yyyy-MM-dd and text amounts as trimmed decimal text (0 when unparsable).
    """

    provider: str
    product: str
    date: str
    amount: str
    currency: str
    payg: str

    def cost_lines(self, bills: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Cost lines of the table; columns named in keep are carried along."""
        types = dict(bills.dtypes)
        date = F.col(self.date)
        date = strict_day(date) if types[self.date] == "string" else date.cast("date")
        amount = F.col(self.amount)
        if types[self.amount] == "string":
            amount = money_or_zero(amount)
        else:
            amount = F.coalesce(amount.cast(AMOUNT), F.lit(0).cast(AMOUNT))
        return bills.select(
            F.lit(self.provider).alias("provider"),
            F.coalesce(F.col(self.product), F.lit("")).alias("product"),
            date.alias("expense_date"),
            amount.alias("amount"),
            F.col(self.currency).alias("currency"),
            F.coalesce(F.expr(self.payg), F.lit(False)).alias("is_payg"),
            *keep,
        )


INSTANCE_MAPPING = ProviderMapping(
    provider="alicloud", product="product_name", date="billing_date", amount="pretax_amount",
    currency="currency", payg=f"subscription_type = '{PAYG_SUBSCRIPTION}'",
)
DETAIL_MAPPING = ProviderMapping(
    provider="volcengine", product="ProductZh", date="ExpenseDate", amount="PayableAmount",
    currency="Currency", payg=f"BillingMode = '{PAYG_BILLING_MODE}'",
)


def union_cost_lines(tables: list[tuple[ProviderMapping, DataFrame]]) -> DataFrame:
    """Cost lines of several providers' bill tables, concatenated before any aggregation."""
    frames = [mapping.cost_lines(df) for mapping, df in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def kept_for_daily(lines: DataFrame) -> DataFrame:
    """Lines that daily spend counts: pay-as-you-go, positive, dated, with a product."""
    return lines.where(
        F.col("is_payg") & (F.col("amount") > 0) & F.col("expense_date").isNotNull()
        & (F.col("product") != "")
    )


def daily_cost(lines: DataFrame) -> DataFrame:
    """Pay-as-you-go spend and line count per provider, product, day and currency."""
    return (
        kept_for_daily(lines)
        .groupBy("provider", "product", "expense_date", "currency")
        .agg(F.sum("amount").cast(TOTAL).alias("total_amount"),
             F.count(F.lit(1)).alias("record_count"))
    )


def resolve_threshold(threshold) -> float:
    """0 (or None) means the default of 20; anything outside 0..100 is an error."""
    value = 0.0 if threshold is None else float(threshold)
    if value < 0 or value > 100:
        raise ValueError(f"threshold must lie within 0..100, got {threshold}")
    return DEFAULT_THRESHOLD if value == 0 else value


def _percent(change: Column, previous: Column, current: Column) -> Column:
    return (
        F.when(previous == 0, F.when(current > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
        .otherwise(change.cast("double") / previous.cast("double") * 100.0)
    )


def _significant(change: Column, previous: Column, current: Column, threshold: float) -> Column:
    limit = F.lit(threshold).cast(T.DecimalType(10, 4))
    return ((previous > 0) & (F.abs(change) * 100 >= limit * previous)) | (
        (previous == 0) & (current > 0))


def _within(day: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """day within [start, end]; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return cond


def product_changes(daily: DataFrame, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Per report date in [start, end] and product: spend on the day and the day before.

    A missing bound leaves that side open: the series then runs from the first
    billed day to the day after the last one, with no pass over the data to
    find those days.

    Each daily total is emitted twice, as today's figure on its own date and
    as yesterday's figure on the next calendar date, then re-summed. Products
    gone on a day therefore show up with today 0. No window or self-join is
    needed, so the work is one partial-aggregated shuffle.
    """
    zero = F.lit(0).cast(TOTAL)
    shifted = daily.where(_within(F.col("expense_date"), start and start - dt.timedelta(days=1),
                                  end)).select(
        "currency", "provider", "product",
        F.explode(F.array(
            F.struct(F.col("expense_date").alias("report_date"),
                     F.col("total_amount").alias("today"), zero.alias("yesterday"),
                     F.col("record_count").alias("n")),
            F.struct(F.date_add("expense_date", 1).alias("report_date"), zero.alias("today"),
                     F.col("total_amount").alias("yesterday"), F.lit(0).cast("bigint").alias("n")),
        )).alias("e"),
    ).where(_within(F.col("e.report_date"), start, end))
    return (
        shifted.groupBy(F.col("e.report_date").alias("report_date"), "currency", "provider",
                        "product")
        .agg(F.sum("e.yesterday").cast(TOTAL).alias("yesterday_cost"),
             F.sum("e.today").cast(TOTAL).alias("today_cost"),
             F.sum("e.n").alias("record_count"))
    )


def cost_change_series(daily: DataFrame, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Day-over-day change per provider and product for every date in a range."""
    ch = product_changes(daily, start, end)
    change = (F.col("today_cost") - F.col("yesterday_cost")).cast(CHANGE)
    return ch.select(
        "report_date", "currency", "provider", "product", "yesterday_cost", "today_cost",
        change.alias("change_amount"),
        _percent(change, F.col("yesterday_cost"), F.col("today_cost")).alias("change_percent"),
        "record_count",
    )


REPORT_COLUMNS = ["report_date", "level", "currency", "provider", "product", "yesterday_cost",
                  "today_cost", "change_amount", "change_percent", "is_significant",
                  "record_count"]


def cost_report(daily: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                threshold=0) -> DataFrame:
    """Report rows for every date in [start, end]: products, providers and total per currency.

    Currency is part of every grouping set, so currencies never mix and a date
    with no lines gives no rows. Children sum exactly to parents.
    """
    limit = resolve_threshold(threshold)
    ch = product_changes(daily, start, end)
    rolled = (
        ch.groupingSets(
            [["report_date", "currency", "provider", "product"],
             ["report_date", "currency", "provider"],
             ["report_date", "currency"]],
            "report_date", "currency", "provider", "product",
        )
        .agg(F.sum("yesterday_cost").cast(TOTAL).alias("yesterday_cost"),
             F.sum("today_cost").cast(TOTAL).alias("today_cost"),
             F.sum("record_count").cast("bigint").alias("record_count"),
             F.grouping_id().alias("_gid"))
    )
    level = (F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "provider")
             .otherwise("total"))
    change = (F.col("today_cost") - F.col("yesterday_cost")).cast(CHANGE)
    return rolled.select(
        "report_date", level.alias("level"), "currency", "provider", "product",
        "yesterday_cost", "today_cost", change.alias("change_amount"),
        _percent(change, F.col("yesterday_cost"), F.col("today_cost")).alias("change_percent"),
        _significant(change, F.col("yesterday_cost"), F.col("today_cost"), limit)
        .alias("is_significant"),
        "record_count",
    )


def _alert_order() -> list[Column]:
    return [F.col("currency").asc_nulls_first(),
            F.when(F.col("level") == "total", 0).otherwise(1),
            F.col("provider").asc_nulls_first(), F.col("product").asc_nulls_first()]


def cost_alerts(report: DataFrame) -> DataFrame:
    """Significant changes of the total and of products, numbered per date in alert order."""
    w = Window.partitionBy("report_date").orderBy(*_alert_order())
    alerts = report.where(F.col("is_significant") & F.col("level").isin("total", "product"))
    direction = F.when(F.col("change_amount") > 0, "up").otherwise("down")
    subject = F.when(F.col("level") == "total", F.lit("total spend")).otherwise(
        F.concat(F.lit("product "), F.col("provider"), F.lit("/"), F.col("product")))
    message = F.format_string(
        "%s %s %s by %.1f%% (%s)", subject, F.col("currency"), direction,
        F.abs(F.col("change_percent")), F.col("change_amount").cast("string"))
    return alerts.select(
        "report_date", F.row_number().over(w).alias("seq"), "currency", "level", "provider",
        "product", direction.alias("direction"), "change_percent", "change_amount",
        message.alias("message"),
    )


def report_tree(report: DataFrame) -> DataFrame:
    """Report rows as ordered tree nodes per date and currency.

    The total first, then each provider (by id, byte order) followed by its
    products (by name, byte order).
    """
    w = Window.partitionBy("report_date", "currency").orderBy(
        F.col("provider").asc_nulls_first(), F.col("product").asc_nulls_first())
    return report.select(
        "report_date", "currency", F.row_number().over(w).alias("position"), "level",
        "provider", "product", "yesterday_cost", "today_cost", "change_percent",
        "is_significant", "record_count",
    )


def first_products(report: DataFrame, n: int = 3) -> DataFrame:
    """The first n products of each provider by name, and how many others remain."""
    products = report.where(F.col("level") == "product")
    key = ["report_date", "currency", "provider"]
    ranked = products.select(
        *key, F.row_number().over(Window.partitionBy(*key).orderBy("product")).alias("rank"),
        "product", "today_cost", "change_percent",
        F.count(F.lit(1)).over(Window.partitionBy(*key)).alias("_n"),
    )
    return ranked.where(F.col("rank") <= n).select(
        *key, "rank", "product", "today_cost", "change_percent",
        F.greatest(F.col("_n") - n, F.lit(0)).cast("bigint").alias("remaining"),
    )


def first_alerts(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The first n alerts of each date in alert order, and how many others remain."""
    counted = alerts.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("report_date")))
    return counted.where(F.col("seq") <= n).select(
        "report_date", "seq", "level", "provider", "product", "change_percent",
        F.greatest(F.col("_n") - n, F.lit(0)).cast("bigint").alias("remaining"),
    )


# Display names and icons of the known providers, and currency symbols.
PROVIDER_NAMES = {"volcengine": "火山引擎", "alicloud": "阿里云", "aws": "亚马逊云",
                  "azure": "微软云", "gcp": "谷歌云"}
PROVIDER_ICONS = {"volcengine": "🌋", "alicloud": "🐾", "aws": "🚀", "azure": "💙", "gcp": "🌐"}
DEFAULT_ICON = "☁️"
CURRENCY_SYMBOLS = {"CNY": "¥", "RMB": "¥", "": "¥", "USD": "$", "EUR": "€"}


def _lookup(col: Column, table: dict[str, str], default: Column) -> Column:
    out = None
    for key, value in table.items():
        out = (F.when(col == key, value) if out is None else out.when(col == key, value))
    return out.otherwise(default)


def label_providers(lines: DataFrame) -> DataFrame:
    """Display name, icon and currency symbol for each provider and currency with cost lines."""
    pairs = lines.select("provider", "currency").distinct()
    provider, currency = F.col("provider"), F.coalesce(F.col("currency"), F.lit(""))
    return pairs.select(
        "provider", "currency",
        _lookup(provider, PROVIDER_NAMES, provider).alias("display_name"),
        _lookup(F.lower(provider), PROVIDER_ICONS, F.lit(DEFAULT_ICON)).alias("icon"),
        _lookup(currency, CURRENCY_SYMBOLS, F.concat(currency, F.lit(" "))).alias("currency_symbol"),
    )


def _money(col: Column, places: int = 2) -> Column:
    # Half-up rounding on the decimal before formatting.
    return F.format_number(F.round(col, places), places)


def report_documents(report: DataFrame, alerts: DataFrame) -> DataFrame:
    """One JSON, plain-text, Markdown and card document per report date, its currencies one after the other."""
    total, is_product = F.col("level") == "total", F.col("level") == "product"
    name = F.when(total, F.concat_ws(" ", F.lit("Total"), "currency")).when(is_product, F.col("product")).otherwise(F.col("provider"))
    arrow = F.when(F.col("change_amount") > 0, "↑").when(F.col("change_amount") < 0, "↓").otherwise("→")
    node = F.struct(
        "currency", "provider", "product", "level",
        *[F.col(c).cast("double").alias(c) for c in ("yesterday_cost", "today_cost", "change_amount")],
        F.round("change_percent", 1).alias("change_percent"), "is_significant", "record_count")
    line = F.format_string(
        "%s%s: %s -> %s (%s %s%%)", F.when(is_product, "  ").otherwise(""), name, _money(F.col("yesterday_cost")),
        _money(F.col("today_cost")), arrow, F.format_number(F.abs(F.col("change_percent")), 1))
    card = F.format_string("%s %s %s%%", name, _money(F.col("today_cost"), 0), F.format_number(F.col("change_percent"), 1))
    # Sorted by its leading fields: each currency's total, then each provider before its products.
    item = F.struct("currency", (~total).alias("below_total"), "provider", is_product.alias("below_provider"), "product",
                    node.alias("node"), line.alias("line"), card.alias("card"))
    documents = report.groupBy("report_date").agg(F.array_sort(F.collect_list(item)).alias("items")).join(
        alerts.groupBy("report_date").agg(F.array_sort(F.collect_list(F.struct("seq", "message"))).alias("alerts")), "report_date", "left")
    documents = documents.select(
        F.col("report_date"), F.col("report_date").cast("string").alias("date"), F.col("items.node").alias("nodes"),
        F.col("items.line").alias("lines"), F.col("items.card").alias("cards"),
        F.coalesce("alerts.message", F.array().cast("array<string>")).alias("alerts"))

    def text(title: str, rows: str, row_mark: str = "", alert_mark: str = "") -> Column:
        return F.array_join(F.concat(
            F.array(F.concat(F.lit(title), "date")), F.transform(rows, lambda r: F.concat(F.lit(row_mark), r)),
            F.transform("alerts", lambda r: F.concat(F.lit(alert_mark), r))), "\n")

    return documents.select(
        "report_date", F.to_json(F.struct("date", "nodes", "alerts")).alias("json_document"),
        text("Cost report ", "lines").alias("text_document"),
        text("## Cost report ", "lines", "- ", "> ").alias("markdown_document"),
        text("Cost report ", "cards").alias("card_document"))
