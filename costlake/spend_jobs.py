"""Spend control jobs over a landing folder: each takes (spark, root, **parameters).

As in the jobs module, the <JOB>_SQL above a job states its result in DuckDB SQL for tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.dates import days_in_month
from costlake.functions.money import money_or_zero
from costlake.functions.tags import parse_tags
from costlake.jobs import PUBLISHED_BILLS_CTES, _day_before, _money, _strict_day
from costlake.operators import costs, detail, instance, monthly, spend
from costlake.plans.bills import PublishedBills
from costlake.schemas import BUDGETS
from costlake.sources.landing import Landing

BUDGET_BURN_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
d AS (SELECT as_of - 1 AS day FROM as_of_day),
spent AS (
  SELECT 'alicloud' AS provider, bill_account_id AS account_id, currency, pretax_amount::DECIMAL(20,8) AS amount, billing_date AS day
  FROM ibills
  UNION ALL
  SELECT 'volcengine', coalesce(PayerID, ''), coalesce(Currency, ''), {_money('PayableAmount')}, {_strict_day('ExpenseDate')} FROM dbills),
both_sides AS (
  SELECT provider, account_id, currency, amount AS spend, NULL::DECIMAL(20,8) AS budget FROM spent
  WHERE day BETWEEN (SELECT date_trunc('month', day) FROM d) AND (SELECT day FROM d)
  UNION ALL
  SELECT provider, account_id, currency, NULL, amount FROM budgets WHERE month = (SELECT strftime(day, '%Y-%m') FROM d))
SELECT (SELECT strftime(day, '%Y-%m') FROM d) AS month, provider, account_id, currency, sum(budget)::DECIMAL(30,8) AS budget,
       coalesce(sum(spend), 0)::DECIMAL(30,8) AS spend,
       coalesce(sum(spend), 0)::DOUBLE * (SELECT day(last_day(day)) / day(day) FROM d) AS projected_total,
       CASE WHEN sum(budget) <> 0 THEN coalesce(sum(spend), 0)::DOUBLE / sum(budget)::DOUBLE END AS spent_share
FROM both_sides GROUP BY provider, account_id, currency
"""


def budget_burn(spark: SparkSession, root: str, day=None, as_of=None) -> DataFrame:
    """Month-to-date spend per account against its budget (default day: the one before as_of)."""
    bills = PublishedBills.at(Landing(spark, root), as_of)
    day = _day_before(bills, day)
    days = [d for d in days_in_month(day) if d <= day]
    lines = costs.INSTANCE_MAPPING.cost_lines(
        bills.instance(instance.day_filter(days)).withColumn("account_id", F.col("bill_account_id")), keep=("account_id",))
    lines = lines.unionByName(costs.DETAIL_MAPPING.cost_lines(
        bills.detail(detail.day_filter(days)).withColumn("account_id", F.col("PayerID")), keep=("account_id",)))
    return spend.budget_burn(lines, spark.read.schema(BUDGETS).parquet(f"{root}/budgets.parquet"), day)


ANOMALY_SCORES_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
series AS (SELECT provider, product, currency, min(expense_date) AS first_date FROM daily_cost GROUP BY ALL),
grid AS (
  SELECT s.*, d.expense_date FROM series s JOIN (SELECT DISTINCT provider, expense_date FROM daily_cost) d USING (provider)
  WHERE d.expense_date >= s.first_date + 28),
past AS (
  SELECT g.provider, g.product, g.currency, g.expense_date, coalesce(c.total_amount, 0)::DOUBLE AS amount
  FROM grid g CROSS JOIN range(1, 29) AS r(back)
  LEFT JOIN daily_cost c ON c.provider = g.provider AND c.product = g.product AND c.currency = g.currency
       AND c.expense_date = g.expense_date - r.back::INT),
medians AS (
  SELECT provider, product, currency, expense_date, median(amount) AS median, round(mad(amount), 9) * 1.4826 AS deviation
  FROM past GROUP BY ALL)
SELECT m.provider, m.product, m.currency, m.expense_date, coalesce(c.total_amount, 0)::DECIMAL(30,8) AS spend, median, deviation,
       CASE WHEN deviation <> 0 THEN (coalesce(c.total_amount, 0)::DOUBLE - median) / deviation END AS score
FROM medians m LEFT JOIN daily_cost c USING (provider, product, currency, expense_date)
"""


def anomaly_scores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How unusual each product's daily spend is against the 28 days before."""
    return spend.anomaly_scores(PublishedBills.at(Landing(spark, root), as_of).daily_cost())


def chargeback_statement(spark: SparkSession, root: str, tag_key: str = "team", as_of=None) -> DataFrame:
    """Monthly charges to teams, named by a tag, with untagged spend shared among them."""
    bills = PublishedBills.at(Landing(spark, root), as_of)

    def team(tags):
        return F.coalesce(F.try_element_at(tags, F.lit(tag_key)), F.lit(""))

    return spend.chargeback_statement(monthly.monthly_lines(
        bills.instance().withColumn("team", team(F.col("tags"))),
        bills.detail().withColumn("team", team(parse_tags("Tag"))), keep=("team",)))


COST_DRIVERS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
valid AS (
  SELECT provider, product, currency, resource, try_strptime(month || '-01', '%Y-%m-%d')::DATE AS m, amount
  FROM monthly_lines WHERE regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}')),
sums AS (SELECT provider, product, currency, resource, m, sum(amount) AS amount FROM valid WHERE m IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT coalesce(c.provider, p.provider) AS provider, coalesce(c.product, p.product) AS product,
         coalesce(c.currency, p.currency) AS currency, coalesce(c.m, p.m) AS m, c.amount AS cur, p.amount AS prev
  FROM sums c FULL JOIN (SELECT * REPLACE ((m + INTERVAL 1 MONTH)::DATE AS m) FROM sums) p
  ON c.provider = p.provider AND c.product = p.product AND c.currency = p.currency AND c.resource = p.resource AND c.m = p.m)
SELECT strftime(m, '%Y-%m') AS month, provider, product, currency,
       coalesce(sum(cur) FILTER (WHERE prev IS NULL), 0)::DECIMAL(31,8) AS new_amount,
       coalesce(-sum(prev) FILTER (WHERE cur IS NULL), 0)::DECIMAL(31,8) AS ended_amount,
       coalesce(sum(cur - prev), 0)::DECIMAL(31,8) AS changed_amount, count(*) FILTER (WHERE prev IS NULL) AS new_resources,
       count(*) FILTER (WHERE cur IS NULL) AS ended_resources, count(cur - prev) AS kept_resources
FROM pairs WHERE m IN (SELECT m FROM sums) GROUP BY m, provider, product, currency
"""


def cost_drivers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly spend change per product, by resources that are new, have ended or changed."""
    bills = PublishedBills.at(Landing(spark, root), as_of)
    return spend.cost_drivers(monthly.monthly_lines(bills.instance(), bills.detail()))


DAILY_MONTHLY_GAP_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
both_ways AS (
  SELECT billing_cycle, bill_account_id, count(DISTINCT billing_date) AS days_billed FROM ibills
  GROUP BY ALL HAVING count(billing_date) BETWEEN 1 AND count(*) - 1),
sums AS (
  SELECT billing_cycle, bill_account_id, product_code, currency,
         coalesce(sum(pretax_amount::DECIMAL(20,8)) FILTER (WHERE billing_date IS NULL), 0)::DECIMAL(30,8) AS monthly_amount,
         coalesce(sum(pretax_amount::DECIMAL(20,8)) FILTER (WHERE billing_date IS NOT NULL), 0)::DECIMAL(30,8) AS daily_amount
  FROM ibills GROUP BY ALL)
SELECT sums.*, (monthly_amount - daily_amount)::DECIMAL(31,8) AS gap, days_billed
FROM sums JOIN both_ways USING (billing_cycle, bill_account_id)
"""


def daily_monthly_gap(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Where an account's daily instance bills don't add up to its monthly one."""
    return spend.daily_monthly_gap(PublishedBills.at(Landing(spark, root), as_of).instance())


_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

DOUBLE_CHARGED_TIME_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
lines AS (
  SELECT coalesce(PayerID, '') AS PayerID, coalesce(OwnerID, '') AS OwnerID, coalesce(BillPeriod, '') AS BillPeriod, InstanceNo,
         coalesce(ElementCode, '') AS ElementCode, coalesce(nullif(BillDetailId, ''), 'line ' || page_id || ' ' || pos) AS charge,
         CASE WHEN regexp_full_match(ExpenseBeginTime, '{_TIME}') THEN epoch(try_cast(ExpenseBeginTime AS TIMESTAMP))::BIGINT END AS b,
         CASE WHEN regexp_full_match(ExpenseEndTime, '{_TIME}') THEN epoch(try_cast(ExpenseEndTime AS TIMESTAMP))::BIGINT END AS e
  FROM dbills WHERE InstanceNo <> '' AND {_money('PayableAmount')} > 0),
charges AS (SELECT DISTINCT * FROM lines WHERE b < e),
points AS (SELECT DISTINCT PayerID, OwnerID, BillPeriod, InstanceNo, ElementCode, unnest([b, e]) AS t FROM charges),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY PayerID, OwnerID, BillPeriod, InstanceNo, ElementCode ORDER BY t) AS until FROM points),
covered AS (
  SELECT PayerID, OwnerID, BillPeriod, InstanceNo, ElementCode, sum(until - t)::BIGINT AS covered_seconds FROM pieces p
  WHERE EXISTS (SELECT 1 FROM charges c WHERE (c.PayerID, c.OwnerID, c.BillPeriod, c.InstanceNo, c.ElementCode)
                = (p.PayerID, p.OwnerID, p.BillPeriod, p.InstanceNo, p.ElementCode) AND c.b <= p.t AND c.e >= p.until)
  GROUP BY ALL),
charged AS (
  SELECT PayerID, OwnerID, BillPeriod, InstanceNo, ElementCode, count(*)::BIGINT AS charges, sum(e - b)::BIGINT AS charged_seconds
  FROM charges GROUP BY ALL)
SELECT *, charged_seconds - covered_seconds AS double_seconds
FROM charged JOIN covered USING (PayerID, OwnerID, BillPeriod, InstanceNo, ElementCode) WHERE charged_seconds > covered_seconds
"""


def double_charged_time(spark: SparkSession, root: str) -> DataFrame:
    """Resources that were charged more than once for the same time, to claim the money back."""
    return spend.double_charged_time(PublishedBills.at(Landing(spark, root)).detail())


COMMITMENT_PLAN_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
grid AS (
  SELECT k.provider, k.currency, d.expense_date FROM (SELECT DISTINCT provider, currency FROM daily_cost) k
  JOIN (SELECT DISTINCT provider, expense_date FROM daily_cost) d USING (provider)),
spend AS (
  SELECT g.provider, g.currency, g.expense_date, coalesce(sum(c.total_amount), 0)::DECIMAL(30,8) AS spend
  FROM grid g LEFT JOIN daily_cost c USING (provider, currency, expense_date) GROUP BY ALL),
choices AS (SELECT DISTINCT provider, currency, spend AS c FROM spend UNION SELECT DISTINCT provider, currency, 0 FROM spend),
costs AS (
  SELECT provider, currency, c, count(*)::BIGINT AS days, sum(spend)::DECIMAL(30,8) AS on_demand_cost,
         sum((0.75 * c::DECIMAL(24,8) + greatest(spend - c, 0))::DECIMAL(34,10)) AS total
  FROM spend JOIN choices USING (provider, currency) GROUP BY ALL)
SELECT provider, currency, days, on_demand_cost, c::DECIMAL(30,8) AS commitment, total::DOUBLE AS planned_cost
FROM costs QUALIFY row_number() OVER (PARTITION BY provider, currency ORDER BY total, c) = 1
"""


def commitment_plan(spark: SparkSession, root: str, discount: float = 0.25, as_of=None) -> DataFrame:
    """The daily spend commitment that would have cost least over the whole history, given its discount."""
    return spend.commitment_plan(PublishedBills.at(Landing(spark, root), as_of).daily_cost(), Decimal(str(discount)))


PRICE_USAGE_EFFECTS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
items AS (
  SELECT 'alicloud' AS provider, coalesce(ProductName, '') AS product, coalesce(Currency, '') AS currency, page_billing_cycle AS month,
         coalesce(ProductDetailCode, ProductDetail, '') AS code, coalesce(UsageUnit, '') AS unit,
         coalesce(PretaxAmount, 0)::DECIMAL(20,8) AS a, {_money('Usage')} AS q
  FROM ivalid WHERE reject_reason IS NULL AND coalesce(BillingDate, '') = ''
  UNION ALL
  SELECT 'volcengine', coalesce(ProductZh, ''), coalesce(Currency, ''), coalesce(BillPeriod, ''), coalesce(ElementCode, ''), coalesce(Unit, ''),
         {_money('PayableAmount')}, {_money('"Count"')} FROM dbills),
sums AS (
  SELECT provider, product, currency, code, unit, try_strptime(month || '-01', '%Y-%m-%d')::DATE AS m, sum(a)::DOUBLE AS a, sum(q)::DOUBLE AS q
  FROM items WHERE regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}') GROUP BY ALL HAVING m IS NOT NULL),
earlier AS (SELECT * REPLACE ((m + INTERVAL 1 MONTH)::DATE AS m) FROM sums),
pairs AS (
  SELECT provider, product, currency, code, unit, m, coalesce(n.a, 0) AS a1, coalesce(n.q, 0) AS q1, coalesce(o.a, 0) AS a0, coalesce(o.q, 0) AS q0
  FROM sums n FULL JOIN earlier o USING (provider, product, currency, code, unit, m) WHERE m IN (SELECT m FROM sums))
SELECT strftime(m, '%Y-%m') AS month, provider, product, currency,
       round(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (a1 / q1 - a0 / q0) * q1 ELSE 0 END), 6) AS price_effect,
       round(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * a0 / q0 ELSE 0 END), 6) AS usage_effect,
       round(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE a1 - a0 END), 6) AS other_effect
FROM pairs GROUP BY ALL
"""


def price_usage_effects(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each product's monthly spend change, split into what came from prices, from usage and from the rest; to 6 places."""
    bills = PublishedBills.at(Landing(spark, root), as_of)
    keep = ("code", "unit", "quantity")
    inst = bills.instance().withColumns({"code": F.col("product_detail_code"), "unit": F.col("usage_unit"), "quantity": money_or_zero(F.col("usage"))})
    det = bills.detail().withColumns({"code": F.col("ElementCode"), "quantity": money_or_zero(F.col("Count"))})
    split = spend.price_usage_effects(monthly.monthly_lines(inst, det, keep))
    return split.withColumns({c: F.round(c, 6) for c in ("price_effect", "usage_effect", "other_effect")})
