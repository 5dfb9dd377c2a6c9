"""Spend control: budgets, unusual days, charges to teams, reasons for change, and bill agreement."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlake.functions.dates import days_in_month, month_label, month_text, strict_month
from costlake.functions.money import double_amount, money_or_zero
from costlake.schemas import CHANGE, TOTAL

BASELINE_DAYS = 28
#: Scales the median absolute deviation to the standard deviation of normally distributed values.
MAD_SCALE = 1.4826


def _or_zero(col: Column) -> Column:
    return F.coalesce(col.cast(TOTAL), F.lit(0).cast(TOTAL))


def budget_burn(lines: DataFrame, budgets: DataFrame, day: dt.date) -> DataFrame:
    """Spend from the first of the month to `day` against the month's budget, per account and currency.

    lines are cost lines with an account_id. All budget rows of an account and
    month add up. The projection spreads the spend so far over the whole month.
    """
    key = ["provider", "account_id", "currency"]
    month = month_label(day)
    spent = lines.where(F.col("expense_date").between(F.lit(day.replace(day=1)), F.lit(day))).select(
        *key, F.col("amount").alias("spend"), F.lit(None).cast(TOTAL).alias("budget"))
    planned = budgets.where(F.col("month") == month).select(
        *key, F.lit(None).cast(TOTAL).alias("spend"), F.col("amount").cast(TOTAL).alias("budget"))
    sums = spent.unionByName(planned).groupBy(*key).agg(
        F.sum("budget").cast(TOTAL).alias("budget"), _or_zero(F.sum("spend")).alias("spend"))
    return sums.select(
        F.lit(month).alias("month"), *key, "budget", "spend",
        (F.col("spend").cast("double") * F.lit(len(days_in_month(day)) / day.day)).alias("projected_total"),
        F.when(F.col("budget") != 0, F.col("spend").cast("double") / F.col("budget").cast("double")).alias("spent_share"))


def _middle_sum(values: Column) -> Column:
    """Twice the median of an array of BASELINE_DAYS values."""
    ordered = F.array_sort(values)
    return ordered[BASELINE_DAYS // 2 - 1] + ordered[BASELINE_DAYS // 2]


def anomaly_scores(daily: DataFrame) -> DataFrame:
    """Robust deviations of each product's spend on a day from its median over the 28 days before.

    Every day on which the provider has spend is scored for each product whose
    first spend lies at least 28 days back; days without spend count as 0.
    Medians are compared as exact decimals, so a constant baseline gives null.
    """
    series = ["provider", "product", "currency"]
    days = daily.select("provider", "expense_date").distinct()
    first = daily.groupBy(*series).agg(F.min("expense_date").alias("first_date"))
    grid = first.join(days, "provider").where("expense_date >= first_date")
    amounts = daily.select(*series, "expense_date", F.col("total_amount").alias("spend"))
    # Null currencies can't occur here: bills read them as ''.
    filled = grid.join(amounts, [*series, "expense_date"], "left")
    before = Window.partitionBy(*series).orderBy(F.unix_date("expense_date")).rangeBetween(-BASELINE_DAYS, -1)
    past = F.collect_list("spend").over(before)
    scored = filled.withColumn("past", past).where(
        F.date_add("first_date", BASELINE_DAYS) <= F.col("expense_date")).withColumn(
        "past", F.concat("past", F.array_repeat(F.lit(0).cast(TOTAL), F.lit(BASELINE_DAYS) - F.size("past"))))
    scored = scored.withColumn("twice_median", _middle_sum(F.col("past")))
    scored = scored.withColumn("four_mads", _middle_sum(F.transform(
        "past", lambda x: F.abs(x * 2 - F.col("twice_median")))))
    spend = _or_zero(F.col("spend"))
    median = F.col("twice_median").cast("double") / 2
    deviation = F.col("four_mads").cast("double") / 4 * MAD_SCALE
    return scored.select(
        *series, "expense_date", spend.alias("spend"), median.alias("median"), deviation.alias("deviation"),
        F.when(deviation != 0, (spend * 2 - F.col("twice_median")).cast("double") / 2 / deviation).alias("score"))


def chargeback_statement(lines: DataFrame) -> DataFrame:
    """Each team's own monthly spend plus its share of the spend that no team owns.

    lines are monthly lines with a team, '' where untagged. Teams with a
    positive sum share the untagged pool in proportion to it; without any, the
    pool stays a row of its own.
    """
    teams = lines.groupBy("month", "currency", "team").agg(F.sum("amount").cast(TOTAL).alias("direct_amount"))
    direct, tagged = F.col("direct_amount"), F.col("team") != ""
    whole = Window.partitionBy("month", "currency")
    teams = teams.select(
        "*", _or_zero(F.sum(F.when(~tagged, direct)).over(whole)).alias("pool"),
        _or_zero(F.sum(F.when(tagged & (direct > 0), direct)).over(whole)).alias("sharing"))
    shared = F.when(tagged & (direct > 0), F.col("pool").cast("double") * (
        direct.cast("double") / F.col("sharing").cast("double"))).otherwise(0.0)
    return teams.where(tagged | (F.col("sharing") == 0)).select(
        "month", "currency", "team", "direct_amount", shared.alias("shared_amount"),
        (direct.cast("double") + shared).alias("total"))


def cost_drivers(lines: DataFrame) -> DataFrame:
    """Splits each product's monthly change into new, ended and changed resources.

    Each resource's monthly sum counts as current in its month and as previous
    in the next; a month is reported if any line falls in it.
    """
    product = ["provider", "product", "currency"]
    sums = lines.withColumn("m", strict_month(F.col("month"))).where("m IS NOT NULL").groupBy(
        *product, "resource", "m").agg(F.sum("amount").cast(TOTAL).alias("amount"))
    none = F.lit(None).cast(TOTAL)
    sides = sums.select(*product, "resource", F.inline(F.array(
        F.struct(F.col("m"), F.col("amount").alias("current"), none.alias("previous")),
        F.struct(F.add_months("m", 1).alias("m"), none.alias("current"), F.col("amount").alias("previous")))))
    resources = sides.groupBy(*product, "resource", "m").agg(
        F.max("current").alias("current"), F.max("previous").alias("previous"))
    current, previous = F.col("current"), F.col("previous")
    is_new, has_ended = previous.isNull(), current.isNull()
    kept = ~is_new & ~has_ended

    def total(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)).cast(CHANGE), F.lit(0).cast(CHANGE))

    drivers = resources.groupBy("m", *product).agg(
        total(is_new, current).alias("new_amount"), total(has_ended, -previous).alias("ended_amount"),
        total(kept, current - previous).alias("changed_amount"), F.count_if(is_new).alias("new_resources"),
        F.count_if(has_ended).alias("ended_resources"), F.count_if(kept).alias("kept_resources"))
    billed = F.max(F.col("new_resources") + F.col("kept_resources")).over(Window.partitionBy("m"))
    return drivers.withColumn("billed", billed).where("billed > 0").select(
        month_text(F.col("m")).alias("month"), *[c for c in drivers.columns if c != "m"])


def daily_monthly_gap(bills: DataFrame) -> DataFrame:
    """Difference between monthly and daily instance bills per account, month, product and currency.

    Only accounts and months billed both ways are compared. days_billed counts
    the days of an account and month that have any daily bill.
    """
    pair = ["billing_cycle", "bill_account_id"]
    is_daily, amount = F.col("granularity") == "DAILY", double_amount(F.col("pretax_amount"))
    # At most one entry for each calendar day is collected.
    products = bills.groupBy(*pair, "product_code", "currency").agg(
        _or_zero(F.sum(F.when(~is_daily, amount))).alias("monthly_amount"),
        _or_zero(F.sum(F.when(is_daily, amount))).alias("daily_amount"),
        F.count_if(~is_daily).alias("monthly_rows"), F.collect_set("billing_date").alias("days"))
    whole = Window.partitionBy(*pair)
    days = F.size(F.array_distinct(F.flatten(F.collect_list("days").over(whole))))
    return products.select("*", F.max("monthly_rows").over(whole).alias("billed_monthly"), days.cast("bigint").alias("days_billed")).where(
        "billed_monthly > 0 AND days_billed > 0").select(
        *pair, "product_code", "currency", "monthly_amount", "daily_amount",
        (F.col("monthly_amount") - F.col("daily_amount")).cast(CHANGE).alias("gap"), "days_billed")


def double_charged_time(bills: DataFrame) -> DataFrame:
    """Time for which a resource's element was charged more than once, from stored detail bills.

    A charge is a line with a positive amount and a real begin and end; copies of a line with one
    BillDetailId are one charge. Charges that only touch don't overlap. Equal times are summed up first, so
    what is sorted for a resource is bounded by the times there are in its month, not by its lines.
    """
    key = ["PayerID", "OwnerID", "BillPeriod", "InstanceNo", "ElementCode"]
    time = lambda name: F.when(F.col(name).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.col(name)).try_cast("timestamp_ntz")
    second = lambda name: F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {name})")
    charged = bills.where((money_or_zero(F.col("PayableAmount")) > 0) & (F.col("InstanceNo") != "")).select(
        *key, "BillDetailId", time("ExpenseBeginTime").alias("begin"), time("ExpenseEndTime").alias("end")).where("begin < end")
    times = charged.select(*key, "BillDetailId", second("begin").alias("begin"), second("end").alias("end")).groupBy(*key, "begin", "end").agg(
        (F.count_distinct(F.when(F.col("BillDetailId") != "", F.col("BillDetailId"))) + F.count_if(F.col("BillDetailId") == "")).alias("charges"))
    earlier = Window.partitionBy(*key).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("end").over(earlier), F.col("begin"))
    new = times.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("begin", covered_to)))
    sums = new.groupBy(*key).agg(F.sum("charges").alias("charges"), F.sum(F.col("charges") * (F.col("end") - F.col("begin"))).alias("charged_seconds"),
                                 F.sum("new").alias("covered_seconds"))
    return sums.withColumn("double_seconds", F.col("charged_seconds") - F.col("covered_seconds")).where("double_seconds > 0")


def commitment_plan(daily: DataFrame, discount: Decimal) -> DataFrame:
    """The daily commitment that would have cost least, per provider and currency, from daily spend.

    A commitment c costs (1 - discount) * c on each day and covers spend up to c. Raising it pays as long as
    spend exceeds it on more than that share of all days, so the best one is a day's spend, or nothing.
    """
    key, share = ["provider", "currency"], F.lit(1 - discount).cast("decimal(10,8)")
    days = daily.groupBy("provider").agg(F.count_distinct("expense_date").alias("days"))
    spend = daily.groupBy(*key, "expense_date").agg(F.sum("total_amount").cast(TOTAL).alias("spend")).join(days, "provider")
    above = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("spend"))) - 1
    spend = spend.withColumn("enough", above <= share * F.col("days"))
    whole = Window.partitionBy(*key)
    least = F.when(F.count("*").over(whole) <= share * F.col("days"), F.lit(0)).otherwise(F.min(F.when(F.col("enough"), F.col("spend"))).over(whole))
    spend = spend.withColumn("commitment", least.cast(TOTAL))
    rest = F.sum(F.greatest(F.lit(0).cast(TOTAL), (F.col("spend") - F.col("commitment")).cast(TOTAL))).cast(TOTAL)
    plans = spend.groupBy(*key, "days", "commitment").agg(F.sum("spend").cast(TOTAL).alias("on_demand_cost"), rest.alias("rest"))
    committed = F.col("commitment").cast("decimal(24,8)") * F.col("days").cast("decimal(6,0)") * F.lit(1 - discount).cast("decimal(6,4)")
    return plans.select(*key, "days", "on_demand_cost", "commitment", (committed + F.col("rest")).cast("double").alias("planned_cost"))


def price_usage_effects(lines: DataFrame) -> DataFrame:
    """Each product's monthly spend change, split into what came from prices and what from usage.

    lines are monthly lines with the kind of item billed (code and unit) and its quantity. Where an item was
    used in both months, the change of its average price counts at the new quantity, and the change of its
    quantity at the old price. All other change, such as new items, is other_effect.
    """
    product, item = ["provider", "product", "currency"], ["code", "unit"]
    sums = lines.withColumn("m", strict_month(F.col("month"))).where("m IS NOT NULL").groupBy(*product, *item, "m").agg(
        F.sum("amount").cast(TOTAL).alias("a"), F.sum("quantity").cast(TOTAL).alias("q"))
    zero = F.lit(0).cast(TOTAL)
    both = sums.select(*product, *item, F.inline(F.array(
        F.struct("m", F.col("a").alias("a1"), F.col("q").alias("q1"), zero.alias("a0"), zero.alias("q0")),
        F.struct(F.add_months("m", 1).alias("m"), zero.alias("a1"), zero.alias("q1"), F.col("a").alias("a0"), F.col("q").alias("q0")))))
    both = both.groupBy(*product, *item, "m").agg(*[F.sum(c).cast("double").alias(c) for c in ("a1", "q1", "a0", "q0")])
    used = F.expr("q0 > 0 AND q1 > 0")
    effects = {"price_effect": F.when(used, F.expr("(try_divide(a1, q1) - try_divide(a0, q0)) * q1")).otherwise(0.0),
               "usage_effect": F.when(used, F.expr("(q1 - q0) * try_divide(a0, q0)")).otherwise(0.0),
               "other_effect": F.when(used, 0.0).otherwise(F.expr("a1 - a0"))}
    split = both.select(*product, "m", *[effect.alias(name) for name, effect in effects.items()])
    # The month after the last one has nothing to compare yet.
    return split.groupBy(*product, "m").agg(*[F.sum(name).alias(name) for name in effects]).join(sums.select("m").distinct(), "m").select(
        month_text(F.col("m")).alias("month"), *product, *effects)
