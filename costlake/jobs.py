"""Jobs over a landing folder: each takes (spark, root, **parameters) and returns a DataFrame.

root is a folder holding the landing tables (`<root>/<table>.parquet`). Dates
default from the landing log (see plans.bills.default_as_of), so every job can
run with only (spark, root).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions.dates import strict_month, to_date
from costlake.functions.money import money_or_zero
from costlake.functions.tags import parse_tags
from costlake.functions.text import trim_unicode
from costlake.operators import bills as bills_ops
from costlake.operators import costs, monthly
from costlake.operators import detail as detail_ops
from costlake.operators import instance as instance_ops
from costlake.operators import periods as periods_ops
from costlake.operators import reconcile as reconcile_ops
from costlake.operators import runs as runs_ops
from costlake.operators import snapshots as snapshot_ops
from costlake.schemas import DETAIL_KEY
from costlake.session import scratch_root
from costlake.plans.bills import PublishedBills
from costlake.sources.landing import Landing


# DuckDB SQL stating what some jobs return, over the landing tables registered as
# views. Each job's statement sits above it as <JOB>_SQL; tests compare the job with
# it, and the SQL never feeds the jobs. The pieces below are shared by several of them.

# Unicode White_Space, as trimmed from money text (RE2 syntax).
_WS = r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONTH = r"[0-9]{4}-[0-9]{2}"


def _strict_day(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{_DAY}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)")


def _money(col: str) -> str:
    return (f"coalesce(try_cast(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g') "
            f"AS DECIMAL(20,8)), 0::DECIMAL(20,8))")


# Published bills: the newest complete snapshot per account, granularity and
# period; items once per (page_id, pos); instance items validated as of the
# day after the last billed day of the page tables.
PUBLISHED_BILLS_CTES = f"""
ip AS (SELECT DISTINCT * FROM instance_pages),
dp AS (SELECT DISTINCT * FROM detail_pages),
as_of_day AS (
  SELECT (max(coalesce({_strict_day('period')},
                       CASE WHEN regexp_full_match(period, '{_MONTH}')
                            THEN last_day(try_strptime(period || '-01', '%Y-%m-%d')::DATE) END))
          + INTERVAL 1 DAY)::DATE AS as_of
  FROM (SELECT period FROM instance_pages UNION ALL SELECT period FROM detail_pages)),
isnap AS (
  SELECT snapshot_id, max(account_id) AS account_id,
         max(granularity) AS granularity, max(period) AS period,
         count(DISTINCT CASE WHEN success THEN page_no END) AS pages_ok,
         min(CASE WHEN success THEN page_no END) AS first_ok,
         max(CASE WHEN success THEN page_no END) AS last_ok
  FROM ip GROUP BY snapshot_id),
icomplete AS (
  SELECT s.* FROM isnap s
  WHERE s.pages_ok > 0 AND s.first_ok = 1 AND s.last_ok = s.pages_ok
    AND EXISTS (SELECT 1 FROM ip p WHERE p.snapshot_id = s.snapshot_id AND p.success
                AND p.page_no = s.last_ok AND p.next_token = '')),
ipub AS (
  SELECT snapshot_id FROM (
    SELECT snapshot_id, row_number() OVER (PARTITION BY account_id, granularity, period
                                           ORDER BY snapshot_id DESC) AS r
    FROM icomplete) WHERE r = 1),
ipages AS (
  SELECT DISTINCT page_id, snapshot_id, coalesce(billing_cycle, '') AS page_billing_cycle
  FROM ip WHERE success AND snapshot_id IN (SELECT snapshot_id FROM ipub)),
iitems AS (
  SELECT DISTINCT l.*, p.page_billing_cycle, p.snapshot_id
  FROM instance_lines l JOIN ipages p USING (page_id)),
ivalid AS (
  SELECT i.*, CASE
    WHEN InstanceID IS NULL OR InstanceID = '' THEN 'empty_instance_id'
    WHEN ProductCode IS NULL OR ProductCode = '' THEN 'empty_product_code'
    WHEN BillingDate IS NOT NULL AND BillingDate <> '' AND {_strict_day('BillingDate')} IS NULL
      THEN 'invalid_date'
    WHEN BillingDate IS NOT NULL AND BillingDate <> ''
         AND {_strict_day('BillingDate')} < DATE '2018-01-01' THEN 'date_before_2018'
    WHEN BillingDate IS NOT NULL AND BillingDate <> ''
         AND {_strict_day('BillingDate')} > (SELECT as_of FROM as_of_day) THEN 'date_in_future'
    END AS reject_reason
  FROM iitems i),
ibills AS (
  SELECT coalesce(ProductName, '') AS product_name,
         CASE WHEN BillingDate <> '' THEN {_strict_day('BillingDate')} END AS billing_date,
         coalesce(PretaxAmount, 0) AS pretax_amount,
         coalesce(Currency, '') AS currency,
         coalesce(SubscriptionType, '') AS subscription_type,
         coalesce(BillAccountID, '') AS bill_account_id,
         coalesce(Region, '') AS region,
         coalesce(InstanceID, '') AS instance_id, coalesce(ProductCode, '') AS product_code,
         coalesce(PretaxGrossAmount, 0) AS pretax_gross_amount,
         page_billing_cycle AS billing_cycle
  FROM ivalid WHERE reject_reason IS NULL),
dsnap AS (
  SELECT snapshot_id, max(account_id) AS account_id,
         max(period) AS period,
         max(CASE WHEN error_code IS NULL AND page_no = 1 THEN total END) AS declared_total,
         count(DISTINCT CASE WHEN error_code IS NULL THEN page_no END) AS pages_ok,
         min(CASE WHEN error_code IS NULL THEN page_no END) AS first_ok,
         max(CASE WHEN error_code IS NULL THEN page_no END) AS last_ok
  FROM dp GROUP BY snapshot_id),
dcomplete AS (
  SELECT s.* FROM dsnap s
  WHERE s.pages_ok > 0 AND s.first_ok = 1 AND s.last_ok = s.pages_ok
    AND EXISTS (SELECT 1 FROM dp p WHERE p.snapshot_id = s.snapshot_id AND p.error_code IS NULL
                AND p.page_no = s.last_ok
                AND (p.item_count < p.page_limit
                     OR p.page_offset + p.item_count >= s.declared_total))),
dpub AS (
  SELECT snapshot_id FROM (
    SELECT snapshot_id, row_number() OVER (PARTITION BY account_id, period
                                           ORDER BY snapshot_id DESC) AS r
    FROM dcomplete) WHERE r = 1),
dpages AS (
  SELECT DISTINCT page_id FROM dp
  WHERE error_code IS NULL AND snapshot_id IN (SELECT snapshot_id FROM dpub)),
dbills AS (
  SELECT DISTINCT l.* FROM detail_lines l JOIN dpages USING (page_id)),
monthly_lines AS (
  SELECT 'alicloud' AS provider, bill_account_id AS account_id, billing_cycle AS month,
         currency, product_name AS product, region,
         CASE WHEN instance_id IN ('', '-') THEN product_code || '-' || bill_account_id
              ELSE instance_id END AS resource,
         pretax_amount::DECIMAL(20,8) AS amount,
         pretax_gross_amount::DECIMAL(20,8) AS gross, subscription_type AS mode
  FROM ibills WHERE billing_date IS NULL
  UNION ALL
  SELECT 'volcengine', coalesce(PayerID, ''), coalesce(BillPeriod, ''), coalesce(Currency, ''),
         coalesce(ProductZh, ''), coalesce(RegionCode, ''), coalesce(InstanceNo, ''),
         {_money('PayableAmount')}, {_money('OriginalBillAmount')}, coalesce(BillingMode, '')
  FROM dbills),
cost_lines AS (
  SELECT 'alicloud' AS provider, product_name AS product, billing_date AS expense_date,
         pretax_amount::DECIMAL(20,8) AS amount, currency,
         subscription_type = 'PayAsYouGo' AS is_payg
  FROM ibills
  UNION ALL
  SELECT 'volcengine', coalesce(ProductZh, ''), {_strict_day('ExpenseDate')},
         {_money('PayableAmount')}, coalesce(Currency, ''),
         coalesce(BillingMode, '') = '按量计费'
  FROM dbills),
daily_cost AS (
  SELECT provider, product, expense_date, currency,
         sum(amount)::DECIMAL(30,8) AS total_amount, count(*)::BIGINT AS record_count
  FROM cost_lines
  WHERE is_payg AND amount > 0 AND expense_date IS NOT NULL AND product <> ''
  GROUP BY provider, product, expense_date, currency)
"""


# Detail bills collapsed to the last-arrived line (page_no, then pos) per
# storage key; key fields compare as text with null read as ''.
DETAIL_KEY_FIELDS = ["BillPeriod", "ExpenseDate", "InstanceNo", "ExpenseBeginTime", "Product",
                     "ElementCode", "PayableAmount"]


_DETAIL_KEY = ", ".join(f"coalesce({c}, '') AS {c}" for c in DETAIL_KEY_FIELDS)


# Money text of every detail line as decimals (0 when unparsable), with the
# number of columns that did not parse.
DETAIL_MONEY_COLUMNS = [
    "OriginalBillAmount", "PreferentialBillAmount", "DiscountBillAmount", "RealValue",
    "PretaxRealValue", "SettleRealValue", "SettlePretaxRealValue", "PayableAmount",
    "PreTaxPayableAmount", "SettlePayableAmount", "SettlePreTaxPayableAmount", "PretaxAmount",
    "PosttaxAmount", "SettlePretaxAmount", "SettlePosttaxAmount", "Tax", "SettleTax",
    "PaidAmount", "UnpaidAmount", "CreditCarriedAmount", "CouponAmount",
    "SavingPlanDeductionDiscountAmount", "SavingPlanOriginalAmount",
]


def _money_bad(col: str) -> str:
    return (f"(CASE WHEN try_cast(regexp_replace(coalesce({col}, ''), '^{_WS}+|{_WS}+$', '', 'g') "
            f"AS DECIMAL(20,8)) IS NULL THEN 1 ELSE 0 END)")


def _bills(spark: SparkSession, root: str, as_of=None) -> PublishedBills:
    return PublishedBills.at(Landing(spark, root), as_of)


def _day_before(bills: PublishedBills, report_date) -> dt.date:
    return bills.as_of - dt.timedelta(days=1) if report_date is None else to_date(report_date)


# ---------------------------------------------------------------- cost lines

COST_LINES_SQL = f"WITH {PUBLISHED_BILLS_CTES} SELECT * FROM cost_lines"


def cost_lines(spark: SparkSession, root: str, providers=None, as_of=None) -> DataFrame:
    """Cost lines of the chosen providers' published bills (empty list: all)."""
    return _bills(spark, root, as_of).cost_lines(providers).select(*costs.COST_LINE_COLUMNS)


DAILY_COST_SQL = f"WITH {PUBLISHED_BILLS_CTES} SELECT * FROM daily_cost"


def daily_cost(spark: SparkSession, root: str, providers=None, as_of=None) -> DataFrame:
    """Pay-as-you-go spend per provider, product, day and currency over the whole history."""
    return _bills(spark, root, as_of).daily_cost(providers).select(
        "provider", "product", "expense_date", "currency", "total_amount", "record_count")


DAILY_COST_REPORT_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
day AS (SELECT (as_of - 1) AS d FROM as_of_day),
prod AS (
  SELECT currency, provider, product,
         sum(CASE WHEN expense_date = (SELECT d FROM day) - 1 THEN total_amount ELSE 0 END) AS y,
         sum(CASE WHEN expense_date = (SELECT d FROM day) THEN total_amount ELSE 0 END) AS t,
         sum(CASE WHEN expense_date = (SELECT d FROM day) THEN record_count ELSE 0 END) AS n
  FROM daily_cost
  WHERE expense_date IN ((SELECT d FROM day) - 1, (SELECT d FROM day))
  GROUP BY currency, provider, product),
rolled AS (
  SELECT currency, provider, product, sum(y) AS y, sum(t) AS t, sum(n) AS n,
         grouping(provider, product) AS g
  FROM prod GROUP BY GROUPING SETS ((currency, provider, product), (currency, provider),
                                    (currency)))
SELECT (SELECT d FROM day) AS report_date,
       CASE g WHEN 0 THEN 'product' WHEN 1 THEN 'provider' ELSE 'total' END AS level,
       currency, provider, product,
       y::DECIMAL(30,8) AS yesterday_cost, t::DECIMAL(30,8) AS today_cost,
       (t - y)::DECIMAL(31,8) AS change_amount,
       CASE WHEN y = 0 THEN CASE WHEN t > 0 THEN 100.0 ELSE 0.0 END
            ELSE (t - y)::DOUBLE / y::DOUBLE * 100 END AS change_percent,
       (y > 0 AND abs(t - y) * 100 >= 20 * y) OR (y = 0 AND t > 0) AS is_significant,
       n::BIGINT AS record_count
FROM rolled
"""


def daily_cost_report(spark: SparkSession, root: str, report_date=None, threshold=0,
                      providers=None, as_of=None) -> DataFrame:
    """Day-over-day report for one date: products, providers and total per currency."""
    bills = _bills(spark, root, as_of)
    return bills.report(_day_before(bills, report_date), threshold, providers).select(
        *costs.REPORT_COLUMNS)


# Significant total and product changes of the daily report, numbered per
# date: by currency, the total first, then provider and product.
COST_ALERTS_SQL = f"""
SELECT report_date,
       row_number() OVER (PARTITION BY report_date
                          ORDER BY currency NULLS FIRST, CASE WHEN level = 'total' THEN 0 ELSE 1 END,
                                   provider NULLS FIRST, product NULLS FIRST)::INTEGER AS seq,
       currency, level, provider, product,
       CASE WHEN change_amount > 0 THEN 'up' ELSE 'down' END AS direction,
       change_percent, change_amount
FROM ({DAILY_COST_REPORT_SQL}) report
WHERE is_significant AND level IN ('total', 'product')
"""


def cost_alerts(spark: SparkSession, root: str, report_date=None, threshold=0,
                providers=None, as_of=None) -> DataFrame:
    """Significant changes of the total and of products for one report date."""
    return costs.cost_alerts(
        daily_cost_report(spark, root, report_date, threshold, providers, as_of))


def _bounds(start, end):
    """Range bounds as dates; a missing bound stays open (the whole history on that side)."""
    return (None if start is None else to_date(start)), (None if end is None else to_date(end))


# Day-over-day product changes for every date from the first billed day to
# the day after the last: each daily total counts as today on its date and as
# yesterday on the next calendar date.
COST_CHANGE_SERIES_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
shifted AS (
  SELECT currency, provider, product, expense_date AS d, total_amount AS t,
         0::DECIMAL(30,8) AS y, record_count AS n FROM daily_cost
  UNION ALL
  SELECT currency, provider, product, expense_date + 1, 0::DECIMAL(30,8), total_amount, 0
  FROM daily_cost),
summed AS (
  SELECT d, currency, provider, product, sum(y) AS y, sum(t) AS t, sum(n) AS n
  FROM shifted GROUP BY d, currency, provider, product)
SELECT d AS report_date, currency, provider, product, y::DECIMAL(30,8) AS yesterday_cost,
       t::DECIMAL(30,8) AS today_cost, (t - y)::DECIMAL(31,8) AS change_amount,
       CASE WHEN y = 0 THEN CASE WHEN t > 0 THEN 100.0 ELSE 0.0 END
            ELSE (t - y)::DOUBLE / y::DOUBLE * 100 END AS change_percent,
       n::BIGINT AS record_count
FROM summed
"""


def cost_change_series(spark: SparkSession, root: str, start=None, end=None,
                       as_of=None) -> DataFrame:
    """Day-over-day product changes for every date of a range (default: the whole history)."""
    start, end = _bounds(start, end)
    return costs.cost_change_series(_bills(spark, root, as_of).daily_cost(), start, end)


# The report of every date of the history, as a tree: each node's place follows from sorting
# the total before the providers, and each provider before its products.
REPORT_TREE_SQL = f"""
WITH rolled AS (
  SELECT report_date, currency, provider, product, sum(yesterday_cost) AS y,
         sum(today_cost) AS t, sum(record_count) AS n, grouping(provider, product) AS g
  FROM ({COST_CHANGE_SERIES_SQL}) series
  GROUP BY GROUPING SETS ((report_date, currency, provider, product),
                          (report_date, currency, provider), (report_date, currency)))
SELECT report_date, currency,
       row_number() OVER (PARTITION BY report_date, currency
                          ORDER BY provider NULLS FIRST, product NULLS FIRST)::INTEGER AS position,
       CASE g WHEN 0 THEN 'product' WHEN 1 THEN 'provider' ELSE 'total' END AS level,
       provider, product, y::DECIMAL(30,8) AS yesterday_cost, t::DECIMAL(30,8) AS today_cost,
       CASE WHEN y = 0 THEN CASE WHEN t > 0 THEN 100.0 ELSE 0.0 END
            ELSE (t - y)::DOUBLE / y::DOUBLE * 100 END AS change_percent,
       (y > 0 AND abs(t - y) * 100 >= 20 * y) OR (y = 0 AND t > 0) AS is_significant,
       n::BIGINT AS record_count
FROM rolled
"""


def report_tree(spark: SparkSession, root: str, start=None, end=None, threshold=0,
                as_of=None) -> DataFrame:
    """Report tree nodes for every date of a range (default: the whole history)."""
    start, end = _bounds(start, end)
    return costs.report_tree(_bills(spark, root, as_of).report_range(start, end, threshold))


FIRST_PRODUCTS_SQL = f"""
SELECT report_date, currency, provider, rank::INTEGER AS rank, product, today_cost, change_percent,
       greatest(products - 3, 0)::BIGINT AS remaining
FROM (SELECT *, row_number() OVER (PARTITION BY currency, provider ORDER BY product) AS rank,
             count(*) OVER (PARTITION BY currency, provider) AS products
      FROM ({DAILY_COST_REPORT_SQL}) report WHERE level = 'product') ranked
WHERE rank <= 3
"""


def first_products(spark: SparkSession, root: str, report_date=None, threshold=0, n: int = 3,
                   as_of=None) -> DataFrame:
    return costs.first_products(daily_cost_report(spark, root, report_date, threshold, None,
                                                  as_of), n)


FIRST_ALERTS_SQL = f"""
SELECT report_date, seq, level, provider, product, change_percent,
       greatest(alerts - 5, 0)::BIGINT AS remaining
FROM (SELECT *, count(*) OVER () AS alerts FROM ({COST_ALERTS_SQL}) listed) counted
WHERE seq <= 5
"""


def first_alerts(spark: SparkSession, root: str, report_date=None, threshold=0, n: int = 5,
                 as_of=None) -> DataFrame:
    return costs.first_alerts(cost_alerts(spark, root, report_date, threshold, None, as_of), n)


def label_providers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return costs.label_providers(_bills(spark, root, as_of).cost_lines())


def report_documents(spark: SparkSession, root: str, start=None, end=None, threshold=0,
                     as_of=None) -> DataFrame:
    """Rendered report documents for every date of a range (default: the whole history)."""
    start, end = _bounds(start, end)
    report = _bills(spark, root, as_of).report_range(start, end, threshold)
    return costs.report_documents(report, costs.cost_alerts(report))


def custom_provider(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily cost of a further provider given only by a column mapping.

    The published detail bills stand in for that provider's table under the
    name 'acme'.
    """
    bills = _bills(spark, root, as_of)
    mapping = costs.ProviderMapping(
        provider="acme", product="ProductZh", date="ExpenseDate", amount="PayableAmount",
        currency="Currency", payg=f"BillingMode = '{costs.PAYG_BILLING_MODE}'")
    lines = costs.union_cost_lines([
        (costs.INSTANCE_MAPPING, bills.instance()),
        (costs.DETAIL_MAPPING, bills.detail()),
        (mapping, bills.detail()),
    ])
    return costs.daily_cost(lines).where(F.col("provider") == "acme").select(
        "provider", "product", "expense_date", "currency", "total_amount", "record_count")


def cost_by_tag(spark: SparkSession, root: str, tag_key: str = "project", as_of=None) -> DataFrame:
    """Daily pay-as-you-go spend split by the values of one tag key."""
    bills = _bills(spark, root, as_of)
    inst = bills.instance().withColumn("_tags", F.col("tags"))
    det = bills.detail().withColumn("_tags", parse_tags("Tag"))
    frames = []
    for mapping, df in ((costs.INSTANCE_MAPPING, inst), (costs.DETAIL_MAPPING, det)):
        tagged = df.withColumn(
            "tag_value", F.coalesce(F.try_element_at(F.col("_tags"), F.lit(tag_key)), F.lit("")))
        frames.append(mapping.cost_lines(tagged, keep=("tag_value",)))
    lines = costs.kept_for_daily(frames[0].unionByName(frames[1]))
    return lines.groupBy("provider", "expense_date", "currency", "tag_value").agg(
        F.sum("amount").cast("decimal(30,8)").alias("amount"), F.count(F.lit(1)).alias("lines"))


def approx_cost_quantiles(spark: SparkSession, root: str, as_of=None,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of daily pay-as-you-go line amounts per product."""
    lines = costs.kept_for_daily(_bills(spark, root, as_of).cost_lines())
    agg = lines.groupBy("provider", "product", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("provider", "product", "currency", "lines",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def bill_summary(spark: SparkSession, root: str, k: int = 5, as_of=None) -> DataFrame:
    """Per provider: lines, total amount, periods covered and the top products by amount."""
    bills = _bills(spark, root, as_of)
    inst = bills.instance().select(
        F.lit("alicloud").alias("provider"), F.col("product_name").alias("product"),
        F.coalesce(F.col("pretax_amount").cast("decimal(20,8)"),
                   F.lit(0).cast("decimal(20,8)")).alias("amount"),
        F.col("billing_cycle").alias("period"))
    det = bills.detail().select(
        F.lit("volcengine").alias("provider"), F.col("ProductZh").alias("product"),
        money_or_zero(F.col("PayableAmount")).alias("amount"),
        F.col("BillPeriod").alias("period"))
    lines = inst.unionByName(det)
    products = lines.groupBy("provider", "product").agg(
        F.count("*").alias("rows"), F.sum("amount").cast("decimal(30,8)").alias("amount"), F.collect_set("period").alias("periods"))
    # A provider has few products, so one task can rank them.
    rank = F.row_number().over(Window.partitionBy("provider").orderBy(F.col("amount").desc(), "product"))
    return products.withColumn("rank", rank).groupBy("provider").agg(
        F.sum("rows").alias("rows"), F.sum("amount").cast("decimal(30,8)").alias("total_amount"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("periods")))).alias("periods"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("rank") <= k, F.struct("rank", "product")))),
                    lambda s: s["product"]).alias("top_products"))


# ---------------------------------------------------------- monthly summaries

def _monthly(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    return monthly.monthly_lines(bills.instance(), bills.detail())


ACCOUNT_COST_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
monthly AS (
  SELECT 'alicloud' AS provider, bill_account_id AS account_id, billing_cycle AS month,
         currency, pretax_amount::DECIMAL(20,8) AS amount
  FROM ibills WHERE billing_date IS NULL
  UNION ALL
  SELECT 'volcengine', coalesce(PayerID, ''), coalesce(BillPeriod, ''), coalesce(Currency, ''),
         {_money('PayableAmount')}
  FROM dbills)
SELECT provider, account_id, month, currency, sum(amount)::DECIMAL(30,8) AS amount,
       count(*)::BIGINT AS lines
FROM monthly GROUP BY provider, account_id, month, currency
"""


def account_cost(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.account_cost(_monthly(spark, root, as_of))


# Monthly net spend per product against the previous calendar month, for
# the valid yyyy-MM months present in the monthly lines.
MONTH_OVER_MONTH_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
valid AS (
  SELECT provider, product, currency, try_strptime(month || '-01', '%Y-%m-%d')::DATE AS m, amount
  FROM monthly_lines WHERE regexp_full_match(month, '{_MONTH}')),
per_month AS (
  SELECT provider, product, currency, m, sum(amount) AS amount
  FROM valid WHERE m IS NOT NULL GROUP BY provider, product, currency, m),
months AS (SELECT DISTINCT m FROM per_month),
pairs AS (
  SELECT provider, product, currency, m, amount AS cur, 0 AS prev FROM per_month
  UNION ALL
  SELECT provider, product, currency, (m + INTERVAL 1 MONTH)::DATE, 0, amount FROM per_month
  WHERE (m + INTERVAL 1 MONTH)::DATE IN (SELECT m FROM months)),
summed AS (
  SELECT m, provider, product, currency, sum(prev) AS prev, sum(cur) AS cur
  FROM pairs GROUP BY m, provider, product, currency)
SELECT strftime(m, '%Y-%m') AS month, provider, product, currency,
       prev::DECIMAL(30,8) AS previous, cur::DECIMAL(30,8) AS current,
       (cur - prev)::DECIMAL(31,8) AS change,
       CASE WHEN prev = 0 THEN CASE WHEN cur > 0 THEN 100.0 ELSE 0.0 END
            ELSE (cur - prev)::DOUBLE / prev::DOUBLE * 100 END AS change_percent
FROM summed
"""


def month_over_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.month_over_month(_monthly(spark, root, as_of))


REFUND_SUMMARY_SQL = f"""
WITH {PUBLISHED_BILLS_CTES}
SELECT provider, month, product, currency, count(*)::BIGINT AS refund_lines,
       sum(amount)::DECIMAL(30,8) AS refund_amount
FROM monthly_lines WHERE amount < 0 GROUP BY provider, month, product, currency
"""


def refund_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.refund_summary(_monthly(spark, root, as_of))


DISCOUNT_SAVINGS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
summed AS (
  SELECT provider, month, product, currency, sum(gross) AS gross, sum(amount) AS payable
  FROM monthly_lines GROUP BY provider, month, product, currency)
SELECT provider, month, product, currency, gross::DECIMAL(30,8) AS gross,
       payable::DECIMAL(30,8) AS payable, (gross - payable)::DECIMAL(31,8) AS saving,
       CASE WHEN gross <> 0 THEN (gross - payable)::DOUBLE / gross::DOUBLE END AS saving_rate
FROM summed
"""


def discount_savings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.discount_savings(_monthly(spark, root, as_of))


# Pay-as-you-go, subscription and other spend per provider, month and currency.
SUBSCRIPTION_MIX_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
typed AS (
  SELECT provider, month, currency, amount,
         CASE WHEN mode IN ('PayAsYouGo', '按量计费') THEN 'payg'
              WHEN mode IN ('Subscription', '包年包月') THEN 'subscription'
              ELSE 'other' END AS kind
  FROM monthly_lines),
summed AS (
  SELECT provider, month, currency,
         coalesce(sum(CASE WHEN kind = 'payg' THEN amount END), 0) AS payg,
         coalesce(sum(CASE WHEN kind = 'subscription' THEN amount END), 0) AS sub,
         coalesce(sum(CASE WHEN kind = 'other' THEN amount END), 0) AS other
  FROM typed GROUP BY provider, month, currency)
SELECT provider, month, currency, payg::DECIMAL(30,8) AS payg_amount,
       sub::DECIMAL(30,8) AS subscription_amount, other::DECIMAL(30,8) AS other_amount,
       CASE WHEN payg + sub + other <> 0
            THEN payg::DOUBLE / (payg + sub + other)::DOUBLE END AS payg_share
FROM summed
"""


def subscription_mix(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.subscription_mix(_monthly(spark, root, as_of))


REGION_COST_SQL = f"""
WITH {PUBLISHED_BILLS_CTES}
SELECT provider, region, month, currency, sum(amount)::DECIMAL(30,8) AS amount,
       count(*)::BIGINT AS lines
FROM monthly_lines GROUP BY provider, region, month, currency
"""


def region_cost(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.region_cost(_monthly(spark, root, as_of))


# The ten most expensive resources per provider, month and currency, with
# their share of the month's net total.
TOP_RESOURCES_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
per_resource AS (
  SELECT provider, month, currency, resource, sum(amount)::DECIMAL(30,8) AS amount
  FROM monthly_lines GROUP BY provider, month, currency, resource),
totals AS (
  SELECT provider, month, currency, sum(amount) AS total
  FROM monthly_lines GROUP BY provider, month, currency),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider, month, currency
                               ORDER BY amount DESC, resource ASC) AS rank
  FROM per_resource)
SELECT r.provider, r.month, r.currency, r.rank::INTEGER AS rank, r.resource, r.amount,
       CASE WHEN t.total <> 0 THEN r.amount::DOUBLE / t.total::DOUBLE END AS share
FROM ranked r JOIN totals t USING (provider, month, currency)
WHERE r.rank <= 10
"""


def top_resources(spark: SparkSession, root: str, k: int = 10, as_of=None) -> DataFrame:
    return monthly.top_resources(_monthly(spark, root, as_of), k)


def approx_distinct_resources(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.approx_distinct_resources(_monthly(spark, root, as_of))


SPLIT_COST_ALLOCATION_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
split AS (
  SELECT SplitItemID AS split_item_id, page_billing_cycle AS billing_cycle,
         coalesce(Currency, '') AS currency, coalesce(SplitAccountID, '') AS split_account_id,
         sum(coalesce(PretaxAmount, 0)::DECIMAL(20,8))::DECIMAL(30,8) AS amount,
         count(*)::BIGINT AS lines
  FROM ivalid
  WHERE reject_reason IS NULL AND coalesce(BillingDate, '') = '' AND SplitItemID <> ''
  GROUP BY ALL)
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (
         PARTITION BY split_item_id, billing_cycle, currency), 0)::DOUBLE AS share
FROM split
"""


def split_cost_allocation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly.split_cost_allocation(_bills(spark, root, as_of).instance())


# ------------------------------------------------------------ bill selection

def filter_instance_bills(spark: SparkSession, root: str, as_of=None, **criteria) -> DataFrame:
    """Published instance bills matching the given criteria (none: every row)."""
    return bills_ops.filter_instance_bills(_bills(spark, root, as_of).instance(), **criteria)


def filter_detail_bills(spark: SparkSession, root: str, as_of=None, **criteria) -> DataFrame:
    """Published detail bills matching the given criteria (none: every row)."""
    return bills_ops.filter_detail_bills(_bills(spark, root, as_of).detail(), **criteria)


def drop_zero_amounts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return bills_ops.drop_zero_amounts(_bills(spark, root, as_of).instance())


def select_rows(spark: SparkSession, root: str, conditions=None, columns=None, limit=None,
                order=None, as_of=None) -> DataFrame:
    return bills_ops.select_rows(_bills(spark, root, as_of).instance(), conditions, columns,
                                 limit, order)


def filter_by_tag(spark: SparkSession, root: str, key: str = "project", value=None,
                  as_of=None) -> DataFrame:
    return bills_ops.filter_by_tag(_bills(spark, root, as_of).instance(), key, value)


def extract_tags(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Tag pairs of every line of the published snapshots of both providers."""
    landing = Landing(spark, root)
    inst = bills_ops.tag_pairs(instance_ops.published_instance_items(landing), "alicloud")
    det = bills_ops.tag_pairs(detail_ops.published_detail_items(landing), "volcengine")
    return inst.unionByName(det)


def resource_keys(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return bills_ops.resource_keys(_bills(spark, root, as_of).instance())


VALIDATE_BILLS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES}
SELECT page_id, pos, InstanceID, ProductCode, BillingDate, reject_reason FROM ivalid
"""


def validate_bills(spark: SparkSession, root: str, as_of=None, strict: bool = False) -> DataFrame:
    """Each published instance line with the first rule it breaks (null when accepted).

    With strict=True any rejected line makes the job fail.
    """
    bills = _bills(spark, root, as_of)
    out = instance_ops.validated_instance_items(bills.landing, bills.as_of).select(
        "page_id", "pos", "InstanceID", "ProductCode", "BillingDate", "reject_reason")
    if strict:
        bad = out.where(F.col("reject_reason").isNotNull()).limit(1).count()
        if bad:
            raise ValueError("strict validation failed: rejected instance bill lines present")
    return out


TYPE_DETAIL_BILLS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES}
SELECT coalesce(BillDetailId, '') AS BillDetailId, coalesce(BillPeriod, '') AS BillPeriod,
       {_strict_day("coalesce(ExpenseDate, '')")} AS expense_date,
       {", ".join(f"{_money(c)} AS {c}" for c in DETAIL_MONEY_COLUMNS)},
       ({" + ".join(_money_bad(c) for c in DETAIL_MONEY_COLUMNS)})::INTEGER AS bad_amounts
FROM dbills
"""


def type_detail_bills(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return detail_ops.type_detail_bills(_bills(spark, root, as_of).detail())


DEDUP_LATEST_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
arrived AS (
  SELECT DISTINCT l.*, p.page_no FROM detail_lines l
  JOIN (SELECT DISTINCT page_id, page_no FROM dp
        WHERE error_code IS NULL AND snapshot_id IN (SELECT snapshot_id FROM dpub)) p
  USING (page_id)),
keyed AS (
  SELECT coalesce(BillDetailId, '') AS BillDetailId, {_DETAIL_KEY}, page_no, pos FROM arrived),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(DETAIL_KEY_FIELDS)}
                               ORDER BY page_no DESC, pos DESC) AS r
  FROM keyed)
SELECT BillDetailId, {", ".join(DETAIL_KEY_FIELDS)} FROM ranked WHERE r = 1
"""


def dedup_latest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Published detail bills collapsed to the last-arrived row per storage key.

    Landed copies of an item are identical, so the key aggregate collapses
    them too; they are not removed separately first.
    """
    landing = Landing(spark, root)
    items = detail_ops.published_detail_items(landing, once=False)
    # Items are smaller than bills, which name 55 fields in each row, so only the latest become bills.
    keyed = items.withColumns({name: F.coalesce(name, F.lit("")) for name in DETAIL_KEY})
    latest = bills_ops.dedup_latest(keyed, list(DETAIL_KEY), ["page_no", "pos", "snapshot_id"])
    return detail_ops.normalize_detail(latest)


#: The stored instance tables by the granularity of their bills.
INSTANCE_TABLES = {"MONTHLY": "alicloud_bill_monthly", "DAILY": "alicloud_bill_daily"}


def table_stats(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return bills_ops.table_stats(_bills(spark, root, as_of).instance(), INSTANCE_TABLES)


INTEGRITY_COUNTS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES}
SELECT CASE WHEN coalesce(BillingDate, '') = '' THEN 'alicloud_bill_monthly'
            ELSE 'alicloud_bill_daily' END AS table_name,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE InstanceID = '') AS empty_instance,
       count(*) FILTER (WHERE ProductCode = '') AS empty_product,
       count(*) FILTER (WHERE PaymentAmount < 0) AS negative_payment
FROM ivalid WHERE reject_reason IS NULL GROUP BY table_name
"""


def integrity_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return bills_ops.integrity_counts(_bills(spark, root, as_of).instance(), INSTANCE_TABLES)


# ------------------------------------------------------------------- periods

AUDIT_PERIODS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
trimmed AS (
  SELECT regexp_replace(coalesce(BillPeriod, ''), '^{_WS}+|{_WS}+$', '', 'g') AS period,
         {_strict_day('ExpenseDate')} AS expense FROM dbills),
parsed AS (
  SELECT *, {_strict_day('period')} AS day,
         coalesce({_strict_day('period')}, {_strict_day("(period || '-01')")}) AS start
  FROM trimmed)
SELECT CASE WHEN period = '' THEN 'empty' WHEN start IS NULL THEN 'malformed'
            WHEN start < DATE '2018-01-01' THEN 'before_2018'
            WHEN start > (SELECT as_of FROM as_of_day) THEN 'future'
            WHEN day IS NOT NULL THEN 'daily' ELSE 'monthly' END AS verdict,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE date_trunc('month', expense) <> date_trunc('month', start))::BIGINT
         AS outside_cycle
FROM parsed GROUP BY verdict
"""


def audit_periods(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    return periods_ops.audit_periods(bills.detail(), bills.as_of)


ASSIGN_PERIODS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
texts AS (
  SELECT DISTINCT regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS value
  FROM (SELECT unnest([BillPeriod, ExpenseDate, ExpenseBeginTime]) AS text FROM dbills) t),
parsed AS (
  SELECT value, coalesce(
           CASE WHEN regexp_full_match(value, '{_DAY} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(value, '%Y-%m-%d %H:%M:%S')::DATE END,
           {_strict_day('value')}, {_strict_day("(value || '-01')")}) AS parsed_date
  FROM texts WHERE value <> ''),
months AS (SELECT *, date_trunc('month', parsed_date)::DATE AS m FROM parsed)
SELECT value, parsed_date, strftime(m, '%Y-%m') AS period, m AS period_start,
       (m + INTERVAL 1 MONTH)::DATE AS period_end,
       strftime(m - INTERVAL 1 MONTH, '%Y-%m') AS previous_period,
       strftime(m + INTERVAL 1 MONTH, '%Y-%m') AS next_period, last_day(parsed_date) AS report_date
FROM months
"""


def assign_periods(spark: SparkSession, root: str, granularity: str = "monthly",
                   as_of=None) -> DataFrame:
    """Period attributes of each distinct date-like text of the published detail bills."""
    det = _bills(spark, root, as_of).detail()
    values = det.select(F.explode(F.array(
        trim_unicode(F.col("BillPeriod")), trim_unicode(F.col("ExpenseDate")),
        trim_unicode(F.col("ExpenseBeginTime")))).alias("value")).where(
        F.col("value") != "").distinct()
    return periods_ops.assign_periods(values, granularity)


def daily_coverage(spark: SparkSession, root: str, cycles=None, as_of=None) -> DataFrame:
    """Calendar days of each cycle with the daily instance rows stored for it."""
    inst = _bills(spark, root, as_of).instance()
    if cycles is None:
        cycle_df = inst.select(F.col("billing_cycle").alias("cycle")).where(
            strict_month(F.col("cycle")).isNotNull()).distinct()
    else:
        cycle_df = spark.createDataFrame([(c,) for c in cycles], "cycle string")
    return periods_ops.daily_coverage(spark, inst.where(F.col("granularity") == "DAILY"), cycle_df)


LOOKBACK_COVERAGE_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
months AS (
  SELECT strftime(date_trunc('month', as_of) - to_months(i::INTEGER), '%Y-%m') AS month
  FROM as_of_day, range(6) t(i)),
stored AS (
  SELECT 'alicloud' AS provider, billing_cycle AS month FROM ibills WHERE billing_date IS NULL
  UNION ALL SELECT 'volcengine', BillPeriod FROM dbills)
SELECT p.provider, m.month, count(s.month)::BIGINT AS rows
FROM months m CROSS JOIN (VALUES ('alicloud'), ('volcengine')) p(provider)
LEFT JOIN stored s ON s.provider = p.provider AND s.month = m.month
GROUP BY p.provider, m.month
"""


def lookback_coverage(spark: SparkSession, root: str, window: str = "last_n", n: int = 6,
                      as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    months = periods_ops.lookback_months(bills.as_of, window, n)
    stored = reconcile_ops.stored_counts(bills.instance(), bills.detail()).where(
        F.col("granularity") == "MONTHLY").select("provider", F.col("period").alias("month"), "rows")
    return periods_ops.lookback_coverage(spark, stored, months)


# ------------------------------------------------------------ reconciliation

SOURCE_COUNTS_SQL = """
WITH ip AS (SELECT DISTINCT * FROM instance_pages),
dp AS (SELECT DISTINCT * FROM detail_pages),
isnap AS (
  SELECT snapshot_id,
         max(account_id) AS account_id,
         max(granularity) AS granularity, max(period) AS period,
         max(CASE WHEN success AND page_no = 1 THEN total_count END)::BIGINT AS declared_total,
         count(DISTINCT CASE WHEN success THEN page_no END) AS pages_ok,
         count(*) FILTER (WHERE NOT success) AS pages_failed,
         min(CASE WHEN success THEN page_no END) AS first_ok,
         max(CASE WHEN success THEN page_no END) AS last_ok
  FROM ip GROUP BY snapshot_id),
ilast AS (
  SELECT s.snapshot_id, bool_or(p.next_token = '') AS ends
  FROM isnap s JOIN ip p ON p.snapshot_id = s.snapshot_id AND p.success AND p.page_no = s.last_ok
  GROUP BY s.snapshot_id),
dsnap AS (
  SELECT snapshot_id,
         max(account_id) AS account_id,
         'MONTHLY' AS granularity, max(period) AS period,
         max(CASE WHEN error_code IS NULL AND page_no = 1 THEN total END)::BIGINT AS declared_total,
         count(DISTINCT CASE WHEN error_code IS NULL THEN page_no END) AS pages_ok,
         count(*) FILTER (WHERE error_code IS NOT NULL) AS pages_failed,
         min(CASE WHEN error_code IS NULL THEN page_no END) AS first_ok,
         max(CASE WHEN error_code IS NULL THEN page_no END) AS last_ok
  FROM dp GROUP BY snapshot_id),
dlast AS (
  SELECT s.snapshot_id,
         bool_or(p.item_count < p.page_limit
                 OR p.page_offset + p.item_count >= s.declared_total) AS ends
  FROM dsnap s JOIN dp p
    ON p.snapshot_id = s.snapshot_id AND p.error_code IS NULL AND p.page_no = s.last_ok
  GROUP BY s.snapshot_id),
iitems AS (
  SELECT m.snapshot_id, count(*) AS items_landed
  FROM (SELECT DISTINCT page_id, pos FROM instance_lines) l
  JOIN (SELECT DISTINCT page_id, snapshot_id FROM ip) m USING (page_id)
  GROUP BY m.snapshot_id),
ditems AS (
  SELECT m.snapshot_id, count(*) AS items_landed
  FROM (SELECT DISTINCT page_id, pos FROM detail_lines) l
  JOIN (SELECT DISTINCT page_id, snapshot_id FROM dp) m USING (page_id)
  GROUP BY m.snapshot_id)
SELECT 'alicloud' AS provider, s.snapshot_id, s.account_id, s.granularity, s.period,
       s.declared_total, s.pages_ok::BIGINT AS pages_ok, s.pages_failed::BIGINT AS pages_failed,
       coalesce(i.items_landed, 0)::BIGINT AS items_landed,
       coalesce(s.pages_ok > 0 AND s.first_ok = 1 AND s.last_ok = s.pages_ok AND l.ends, false)
         AS complete
FROM isnap s LEFT JOIN ilast l USING (snapshot_id) LEFT JOIN iitems i USING (snapshot_id)
UNION ALL
SELECT 'volcengine', s.snapshot_id, s.account_id, s.granularity, s.period, s.declared_total,
       s.pages_ok::BIGINT, s.pages_failed::BIGINT, coalesce(i.items_landed, 0)::BIGINT,
       coalesce(s.pages_ok > 0 AND s.first_ok = 1 AND s.last_ok = s.pages_ok AND l.ends, false)
FROM dsnap s LEFT JOIN dlast l USING (snapshot_id) LEFT JOIN ditems i USING (snapshot_id)
"""


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    L = Landing(spark, root)
    return reconcile_ops.source_counts(L.instance_pages, L.instance_lines, L.detail_pages,
                                       L.detail_lines).drop("first_landed", "last_landed")


STORED_COUNTS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
periods AS (
  SELECT 'alicloud' AS provider,
         CASE WHEN billing_date IS NULL THEN 'MONTHLY' ELSE 'DAILY' END AS granularity,
         CASE WHEN billing_date IS NULL THEN billing_cycle
              ELSE strftime(billing_date, '%Y-%m-%d') END AS period
  FROM ibills
  UNION ALL
  SELECT 'volcengine', 'MONTHLY', coalesce(BillPeriod, '') FROM dbills)
SELECT provider, granularity, period, count(*)::BIGINT AS rows, true AS has_rows
FROM periods GROUP BY provider, granularity, period
"""


def stored_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    return reconcile_ops.stored_counts(bills.instance(), bills.detail())


def _snapshots(landing: Landing) -> DataFrame:
    return snapshot_ops.instance_snapshots(landing.instance_pages).unionByName(
        snapshot_ops.detail_snapshots(landing.detail_pages))


# What the source declares for each account's newest snapshot with a first page, against stored rows.
RECONCILE_COUNTS_SQL = f"""
WITH declared AS (
  SELECT *, row_number() OVER (PARTITION BY provider, account_id, granularity, period
                               ORDER BY snapshot_id DESC) AS r
  FROM ({SOURCE_COUNTS_SQL}) source WHERE declared_total IS NOT NULL),
api AS (
  SELECT provider, granularity, period, sum(declared_total)::BIGINT AS api_count
  FROM declared WHERE r = 1 GROUP BY provider, granularity, period),
both_sides AS (
  SELECT provider, granularity, period, api_count, coalesce(rows, 0)::BIGINT AS db_count
  FROM api FULL JOIN ({STORED_COUNTS_SQL}) stored USING (provider, granularity, period))
SELECT *, api_count IS DISTINCT FROM db_count AS need_sync,
       coalesce(api_count <> db_count AND db_count > 0, false) AS need_cleanup
FROM both_sides
"""


def reconcile_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    return reconcile_ops.reconcile_counts(
        reconcile_ops.api_counts(_snapshots(bills.landing)),
        reconcile_ops.stored_counts(bills.instance(), bills.detail()))


def sync_decisions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reconcile_ops.sync_decisions(reconcile_counts(spark, root, as_of))


DISTINCT_COUNTS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
keyed AS (
  SELECT 'alicloud' AS provider,
         CASE WHEN coalesce(BillingDate, '') = '' THEN 'MONTHLY' ELSE 'DAILY' END AS granularity,
         CASE WHEN coalesce(BillingDate, '') = '' THEN page_billing_cycle ELSE BillingDate END AS period,
         [ProductCode, InstanceID, coalesce(BillAccountID, ''), coalesce(SubscriptionType, ''),
          coalesce(PaymentAmount, 0)::VARCHAR] AS key
  FROM ivalid WHERE reject_reason IS NULL
  UNION ALL
  SELECT 'volcengine', 'MONTHLY', coalesce(BillPeriod, ''),
         [{", ".join(f"coalesce({c}, '')" for c in DETAIL_KEY_FIELDS)}] FROM dbills)
SELECT provider, granularity, period, count(*)::BIGINT AS rows,
       count(DISTINCT key)::BIGINT AS distinct_rows
FROM keyed GROUP BY provider, granularity, period
"""


def distinct_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    return reconcile_ops.distinct_counts(bills.instance(), bills.detail())


PRECHECK_SUMMARY_SQL = f"""
WITH decided AS (
  SELECT *, api_count IS NULL OR (api_count > 0 AND api_count <> db_count) AS load
  FROM ({RECONCILE_COUNTS_SQL}) counts WHERE provider = 'volcengine' AND granularity = 'MONTHLY')
SELECT 'volcengine' AS provider, 'MONTHLY' AS granularity, count(*)::BIGINT AS periods_checked,
       coalesce(sum(api_count), 0)::BIGINT AS api_total, coalesce(sum(db_count), 0)::BIGINT AS db_total,
       count(*) FILTER (WHERE load)::BIGINT AS periods_to_sync,
       count(*) FILTER (WHERE load AND api_count > 0 AND db_count > 0)::BIGINT AS periods_to_clean,
       count(*) FILTER (WHERE load) = 0 AS skip
FROM decided
"""


def precheck_summary(spark: SparkSession, root: str, provider: str = "volcengine",
                     granularity: str = "MONTHLY", periods=None, as_of=None) -> DataFrame:
    return reconcile_ops.precheck_summary(sync_decisions(spark, root, as_of), spark, provider,
                                          granularity, periods)


# Lines of every landed snapshot: storage key without the amount, and the amount. Follows `ip` and `dp`.
_SNAPSHOT_LINES_CTES = f"""
source AS ({SOURCE_COUNTS_SQL}),
landed AS (
  SELECT snapshot_id, l.* FROM (
    SELECT DISTINCT page_id, pos, coalesce(PaymentAmount, 0)::DECIMAL(20,8) AS amount,
           [coalesce(BillingDate, ''), coalesce(ProductCode, ''), coalesce(InstanceID, ''),
            coalesce(BillAccountID, ''), coalesce(SubscriptionType, '')] AS key
    FROM instance_lines) l JOIN (SELECT DISTINCT page_id, snapshot_id FROM ip) p USING (page_id)
  UNION ALL
  SELECT snapshot_id, l.* FROM (
    SELECT DISTINCT page_id, pos, {_money('PayableAmount')} AS amount,
           [{", ".join(f"coalesce({c}, '')" for c in DETAIL_KEY_FIELDS if c != "PayableAmount")}] AS key
    FROM detail_lines) l JOIN (SELECT DISTINCT page_id, snapshot_id FROM dp) p USING (page_id))
"""


DIFF_SNAPSHOTS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES}, {_SNAPSHOT_LINES_CTES},
ranked AS (
  SELECT *, lead(snapshot_id) OVER w AS old_id, row_number() OVER w AS r FROM source WHERE complete
  WINDOW w AS (PARTITION BY provider, account_id, granularity, period ORDER BY snapshot_id DESC)),
pairs AS (SELECT * FROM ranked WHERE r = 1 AND old_id IS NOT NULL),
sides AS (
  SELECT p.snapshot_id AS new_id, l.key,
         count(*) FILTER (WHERE l.snapshot_id = p.snapshot_id) AS new_lines,
         count(*) FILTER (WHERE l.snapshot_id = p.old_id) AS old_lines,
         coalesce(sum(amount) FILTER (WHERE l.snapshot_id = p.snapshot_id), 0) AS new_sum,
         coalesce(sum(amount) FILTER (WHERE l.snapshot_id = p.old_id), 0) AS old_sum
  FROM pairs p JOIN landed l ON l.snapshot_id IN (p.snapshot_id, p.old_id) GROUP BY ALL),
counted AS (
  SELECT new_id, count(*) FILTER (WHERE old_lines = 0) AS new_keys,
         count(*) FILTER (WHERE new_lines = 0) AS removed_keys,
         count(*) FILTER (WHERE new_lines = old_lines AND new_sum = old_sum) AS unchanged_keys,
         count(*) FILTER (WHERE new_lines > 0 AND old_lines > 0
                          AND (new_lines <> old_lines OR new_sum <> old_sum)) AS updated_keys
  FROM sides GROUP BY new_id)
SELECT provider, account_id, granularity, period, old_id AS old_snapshot_id,
       snapshot_id AS new_snapshot_id, coalesce(new_keys, 0) AS new_keys,
       coalesce(updated_keys, 0) AS updated_keys, coalesce(unchanged_keys, 0) AS unchanged_keys,
       coalesce(removed_keys, 0) AS removed_keys,
       (SELECT count(*) FROM ivalid v WHERE v.snapshot_id = p.snapshot_id AND reject_reason IS NOT NULL)
         AS rejected
FROM pairs p LEFT JOIN counted ON new_id = snapshot_id
"""


def diff_snapshots(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    L = bills.landing
    return reconcile_ops.diff_snapshots(L.instance_pages, L.instance_lines, L.detail_pages,
                                        L.detail_lines, instance_ops.reject_reason(bills.as_of))


RESTATEMENT_HISTORY_SQL = f"""
WITH {PUBLISHED_BILLS_CTES}, {_SNAPSHOT_LINES_CTES},
totals AS (
  SELECT snapshot_id, count(*) AS lines, sum(amount) AS amount FROM landed GROUP BY snapshot_id),
began AS (
  SELECT snapshot_id, min(landed_at) AS first_landed
  FROM (SELECT snapshot_id, landed_at FROM ip UNION ALL SELECT snapshot_id, landed_at FROM dp) pages
  GROUP BY snapshot_id),
known AS (
  SELECT s.*, first_landed, coalesce(lines, 0)::BIGINT AS lines,
         coalesce(amount, 0)::DECIMAL(30,8) AS amount
  FROM source s JOIN began USING (snapshot_id) LEFT JOIN totals USING (snapshot_id) WHERE complete)
SELECT provider, account_id, granularity, period, snapshot_id,
       (row_number() OVER w)::INTEGER AS version, first_landed, lines, amount,
       (amount - lag(amount) OVER w)::DECIMAL(31,8) AS amount_delta
FROM known WINDOW w AS (PARTITION BY provider, account_id, granularity, period ORDER BY snapshot_id)
"""


def restatement_history(spark: SparkSession, root: str) -> DataFrame:
    L = Landing(spark, root)
    return reconcile_ops.restatement_history(L.instance_pages, L.instance_lines, L.detail_pages,
                                             L.detail_lines)


def token_chain_check(spark: SparkSession, root: str) -> DataFrame:
    scratch_root(spark)
    return reconcile_ops.token_chain_check(Landing(spark, root).instance_pages)


DATA_FRESHNESS_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
landed AS (
  SELECT snapshot_id, max(landed_at) AS last_landed
  FROM (SELECT snapshot_id, landed_at FROM ip UNION ALL SELECT snapshot_id, landed_at FROM dp) pages
  GROUP BY snapshot_id),
per_period AS (
  SELECT provider, account_id, granularity, period, bool_or(complete) AS any_complete,
         arg_max(complete, snapshot_id) AS newest_complete, max(last_landed) AS last_landed
  FROM ({SOURCE_COUNTS_SQL}) source JOIN landed USING (snapshot_id) GROUP BY ALL),
summed AS (
  SELECT provider, account_id, granularity, max(period) FILTER (WHERE any_complete) AS latest_complete,
         max(last_landed) AS last_landed,
         count(*) FILTER (WHERE NOT newest_complete)::BIGINT AS incomplete_periods
  FROM per_period GROUP BY ALL)
SELECT *, date_diff('day', coalesce({_strict_day('latest_complete')},
                                    last_day({_strict_day("(latest_complete || '-01')")})),
                    (SELECT as_of FROM as_of_day))::INTEGER AS lag_days
FROM summed
"""


def data_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bills = _bills(spark, root, as_of)
    return reconcile_ops.data_freshness(_snapshots(bills.landing), bills.as_of)


# Without rows_per_second, which tells how fast pages landed.
LOAD_SUMMARY_SQL = f"""
WITH {PUBLISHED_BILLS_CTES},
loaded AS (
  SELECT snapshot_id, reject_reason IS NULL AS stored FROM ivalid
  UNION ALL
  SELECT snapshot_id, true FROM (SELECT DISTINCT page_id, pos FROM detail_lines) l
  JOIN (SELECT DISTINCT page_id, snapshot_id FROM dp
        WHERE error_code IS NULL AND snapshot_id IN (SELECT snapshot_id FROM dpub)) p USING (page_id)),
counted AS (
  SELECT s.provider, s.snapshot_id, s.period, count(*) FILTER (WHERE stored)::BIGINT AS inserted,
         count(*) FILTER (WHERE NOT stored)::BIGINT AS failed
  FROM ({SOURCE_COUNTS_SQL}) s LEFT JOIN loaded USING (snapshot_id)
  WHERE snapshot_id IN (SELECT snapshot_id FROM ipub UNION ALL SELECT snapshot_id FROM dpub)
  GROUP BY ALL)
SELECT *, coalesce(inserted / nullif(inserted + failed, 0), 0.0) AS success_rate,
       CASE WHEN failed = 0 THEN 'SUCCESS' WHEN inserted > 0 THEN 'PARTIAL' ELSE 'FAILED' END AS status
FROM counted
"""


def load_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per published snapshot: lines stored and rejected, success rate and status.

    rows_per_second relates stored lines to the span over which the
    snapshot's pages landed.
    """
    bills = _bills(spark, root, as_of)
    L = bills.landing
    reason = instance_ops.reject_reason(bills.as_of)
    inst = snapshot_ops.count_items(L.instance_lines, snapshot_ops.published_instance_pages(L.instance_pages),
                                    inserted=reason.isNull(), failed=reason.isNotNull())
    det = snapshot_ops.count_items(L.detail_lines, snapshot_ops.published_detail_pages(L.detail_pages),
                                   inserted=F.lit(True), failed=F.lit(False))
    published = snapshot_ops.latest_complete(_snapshots(L)).select(
        "provider", "snapshot_id", "period", "first_landed", "last_landed")
    loads = published.join(inst.unionByName(det), "snapshot_id", "left")
    ins = F.coalesce("inserted", F.lit(0)).cast("bigint")
    fail = F.coalesce("failed", F.lit(0)).cast("bigint")
    seconds = F.greatest((F.unix_micros("last_landed") - F.unix_micros("first_landed")) / 1e6,
                         F.lit(0.001))
    return loads.select(
        "provider", "snapshot_id", "period", ins.alias("inserted"), fail.alias("failed"),
        F.when(ins + fail == 0, F.lit(0.0)).otherwise(ins / (ins + fail)).alias("success_rate"),
        F.when(fail == 0, "SUCCESS").when(ins > 0, "PARTIAL").otherwise("FAILED").alias("status"),
        (ins / seconds).alias("rows_per_second"))


# ------------------------------------------------------------------ run logs

RUN_SUMMARY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM sync_runs)
SELECT run_type, provider, count(*)::BIGINT AS runs, sum(records_fetched)::BIGINT AS records_fetched,
       sum(records_processed)::BIGINT AS records_processed, bool_and(success) AS all_succeeded,
       min(started_at) AS first_start, max(completed_at) AS last_end,
       date_diff('microsecond', min(started_at), max(completed_at)) // 1000 AS span_ms,
       coalesce(list(message ORDER BY started_at, run_id) FILTER (WHERE message <> ''), []) AS messages
FROM runs GROUP BY run_type, provider
"""


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs_ops.run_summary(Landing(spark, root).sync_runs)


REQUEST_STATS_SQL = """
SELECT provider,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE success) / count(*) AS success_rate,
       count(*) FILTER (WHERE NOT success) / count(*) AS error_rate,
       sum(record_count)::BIGINT AS rows,
       min(latency_ms) AS min_latency_ms,
       avg(latency_ms) AS mean_latency_ms,
       max(latency_ms) AS max_latency_ms,
       min(requested_at) AS first_at,
       max(requested_at) AS last_at,
       (count(*) FILTER (WHERE latency_ms > 1000))::BIGINT AS slow_calls
FROM api_requests
GROUP BY provider
"""


def request_stats(spark: SparkSession, root: str) -> DataFrame:
    return runs_ops.request_stats(Landing(spark, root).api_requests)


RECENT_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM sync_runs WHERE completed_at IS NOT NULL),
latest AS (
  SELECT *, row_number() OVER (ORDER BY completed_at DESC, run_id ASC) AS rank
  FROM runs ORDER BY completed_at DESC, run_id ASC LIMIT 100)
SELECT rank::INTEGER AS rank, run_id, provider, period, status, completed_at,
       (count(*) OVER ())::BIGINT AS returned
FROM latest WHERE run_type = 'sync'
"""


def recent_runs(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return runs_ops.recent_runs(Landing(spark, root).sync_runs, n)
