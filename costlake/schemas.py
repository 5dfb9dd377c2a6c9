"""Fixed schemas of the landing tables and of the stored bill tables.

Every read in the library passes one of these schemas explicitly; nothing is
inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Landing tables: one row per fetched API page and one row per bill item.
# ---------------------------------------------------------------------------

INSTANCE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("request_token", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("total_count", T.IntegerType()),
    T.StructField("next_token", T.StringType()),
    T.StructField("max_results", T.IntegerType()),
    T.StructField("item_count", T.IntegerType()),
])

# Instance-bill API fields, in API order: 36 text fields and 8 amounts.
INSTANCE_TEXT_FIELDS = [
    "InstanceID", "InstanceName", "BillAccountID", "BillAccountName", "BillingDate",
    "ProductCode", "ProductName", "ProductType", "ProductDetail", "SubscriptionType",
    "PricingUnit", "Currency", "BillingType", "Usage", "UsageUnit", "Region", "Zone",
    "InstanceSpec", "InternetIP", "IntranetIP", "ResourceGroup", "Tag", "ServicePeriod",
    "ServicePeriodUnit", "ListPrice", "ListPriceUnit", "OwnerID", "SplitItemID",
    "SplitItemName", "SplitAccountID", "SplitAccountName", "CostUnit", "NickName",
    "ProductDetailCode", "BizType", "AdjustType",
]
INSTANCE_AMOUNT_FIELDS = [
    "PretaxGrossAmount", "InvoiceDiscount", "DeductedByCoupons", "PretaxAmount",
    "Currency_Amount", "PaymentAmount", "OutstandingAmount", "AdjustAmount",
]

INSTANCE_LINES = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in INSTANCE_TEXT_FIELDS]
    + [T.StructField(c, T.DoubleType()) for c in INSTANCE_AMOUNT_FIELDS]
)

DETAIL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("item_count", T.IntegerType()),
])

# Detail-bill API text fields, in API order (94 fields; RoundAmount is the
# only numeric one).
DETAIL_TEXT_FIELDS = [
    "BillDetailId", "BillID", "InstanceNo", "BillPeriod", "BusiPeriod", "ExpenseDate",
    "ExpenseBeginTime", "ExpenseEndTime", "TradeTime", "Product", "ProductZh", "SolutionZh",
    "Element", "ElementCode", "Factor", "FactorCode", "ConfigName", "ConfigurationCode",
    "InstanceName", "Region", "RegionCode", "Zone", "ZoneCode", "CountryRegion", "Count",
    "Unit", "UseDuration", "UseDurationUnit", "DeductionCount", "DeductionUseDuration",
    "Price", "PriceUnit", "PriceInterval", "MarketPrice", "Formula", "MeasureInterval",
    "OriginalBillAmount", "PreferentialBillAmount", "DiscountBillAmount", "RealValue",
    "PretaxRealValue", "SettleRealValue", "SettlePretaxRealValue", "PayableAmount",
    "PreTaxPayableAmount", "SettlePayableAmount", "SettlePreTaxPayableAmount", "PretaxAmount",
    "PosttaxAmount", "SettlePretaxAmount", "SettlePosttaxAmount", "Tax", "SettleTax",
    "TaxRate", "PaidAmount", "UnpaidAmount", "CreditCarriedAmount", "CouponAmount",
    "DiscountInfo", "SavingPlanDeductionDiscountAmount", "SavingPlanDeductionSpID",
    "SavingPlanOriginalAmount", "ReservationInstance", "Currency", "CurrencySettlement",
    "ExchangeRate", "BillingMode", "BillingMethodCode", "BillingFunction", "BusinessMode",
    "SellingMode", "SettlementType", "DiscountBizBillingFunction",
    "DiscountBizMeasureInterval", "DiscountBizUnitPrice", "DiscountBizUnitPriceInterval",
    "OwnerID", "OwnerUserName", "OwnerCustomerName", "PayerID", "PayerUserName",
    "PayerCustomerName", "SellerID", "SellerUserName", "SellerCustomerName", "Project",
    "ProjectDisplayName", "BillCategory", "SubjectName", "Tag", "MainContractNumber",
    "OriginalOrderNo", "EffectiveFactor", "ExpandField",
]

DETAIL_LINES = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
     T.StructField("RoundAmount", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in DETAIL_TEXT_FIELDS]
)

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("record_count", T.LongType()),
])

SYNC_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("records_fetched", T.LongType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
])

BUDGETS = T.StructType([
    T.StructField("budget_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("currency", T.StringType()),
])

LANDING_SCHEMAS = {
    "instance_pages": INSTANCE_PAGES,
    "instance_lines": INSTANCE_LINES,
    "detail_pages": DETAIL_PAGES,
    "detail_lines": DETAIL_LINES,
    "api_requests": API_REQUESTS,
    "sync_runs": SYNC_RUNS,
}

# ---------------------------------------------------------------------------
# Stored instance bills: 48 snake_case columns. Each pair is (stored column,
# API field it is read from); the last entries have no API field.
# ---------------------------------------------------------------------------

INSTANCE_TEXT_COLUMNS = [
    ("instance_id", "InstanceID"), ("instance_name", "InstanceName"),
    ("bill_account_id", "BillAccountID"), ("bill_account_name", "BillAccountName"),
    ("billing_cycle", None), ("product_code", "ProductCode"), ("product_name", "ProductName"),
    ("product_type", "ProductType"), ("product_detail", "ProductDetail"),
    ("subscription_type", "SubscriptionType"), ("pricing_unit", "PricingUnit"),
    ("currency", "Currency"), ("billing_type", "BillingType"), ("usage", "Usage"),
    ("usage_unit", "UsageUnit"), ("region", "Region"), ("zone", "Zone"),
    ("instance_spec", "InstanceSpec"), ("internet_ip", "InternetIP"),
    ("intranet_ip", "IntranetIP"), ("resource_group", "ResourceGroup"),
    ("cost_unit", "CostUnit"), ("service_period", "ServicePeriod"),
    ("service_period_unit", "ServicePeriodUnit"), ("list_price", "ListPrice"),
    ("list_price_unit", "ListPriceUnit"), ("owner_id", "OwnerID"),
    ("split_item_id", "SplitItemID"), ("split_item_name", "SplitItemName"),
    ("split_account_id", "SplitAccountID"), ("split_account_name", "SplitAccountName"),
    ("nick_name", "NickName"), ("product_detail_code", "ProductDetailCode"),
    ("biz_type", "BizType"), ("adjust_type", "AdjustType"), ("granularity", None),
]
INSTANCE_AMOUNT_COLUMNS = [
    ("pretax_gross_amount", "PretaxGrossAmount"), ("invoice_discount", "InvoiceDiscount"),
    ("deducted_by_coupons", "DeductedByCoupons"), ("pretax_amount", "PretaxAmount"),
    ("currency_amount", "Currency_Amount"), ("payment_amount", "PaymentAmount"),
    ("outstanding_amount", "OutstandingAmount"), ("adjust_amount", "AdjustAmount"),
]

INSTANCE_BILLS = T.StructType(
    [T.StructField(c, T.StringType()) for c, _ in INSTANCE_TEXT_COLUMNS]
    + [T.StructField("billing_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c, _ in INSTANCE_AMOUNT_COLUMNS]
    + [T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
       T.StructField("created_at", T.TimestampType()),
       T.StructField("updated_at", T.TimestampType())]
)
INSTANCE_BILL_COLUMNS = [f.name for f in INSTANCE_BILLS.fields]

# Storage keys: the sort key of each stored table, which is also the key that
# a forced merge collapses on. The amount is part of each key.
MONTHLY_KEY = ["billing_cycle", "product_code", "instance_id", "bill_account_id",
               "subscription_type", "payment_amount"]
DAILY_KEY = ["billing_date", "product_code", "instance_id", "bill_account_id",
             "subscription_type", "payment_amount"]
DETAIL_KEY = ["BillPeriod", "ExpenseDate", "InstanceNo", "ExpenseBeginTime", "Product",
              "ElementCode", "PayableAmount"]

# ---------------------------------------------------------------------------
# Stored detail bills: 40 API fields as columns, the other 55 text fields in
# other_fields, plus audit times.
# ---------------------------------------------------------------------------

DETAIL_COLUMN_FIELDS = [
    "BillDetailId", "BillID", "InstanceNo", "BillPeriod", "BusiPeriod", "ExpenseDate",
    "ExpenseBeginTime", "ExpenseEndTime", "TradeTime", "Product", "ProductZh", "Element",
    "ElementCode", "ConfigName", "InstanceName", "Region", "RegionCode", "Zone", "Count",
    "Unit", "Price", "OriginalBillAmount", "PreferentialBillAmount", "DiscountBillAmount",
    "RoundAmount", "PayableAmount", "PreTaxPayableAmount", "Tax", "PaidAmount",
    "UnpaidAmount", "CouponAmount", "DiscountInfo", "Currency", "BillingMode", "OwnerID",
    "PayerID", "Project", "BillCategory", "Tag", "ExpandField",
]
DETAIL_OTHER_FIELDS = [c for c in DETAIL_TEXT_FIELDS if c not in DETAIL_COLUMN_FIELDS]

DETAIL_BILLS = T.StructType(
    [T.StructField(c, T.DoubleType() if c == "RoundAmount" else T.StringType())
     for c in DETAIL_COLUMN_FIELDS]
    + [T.StructField("other_fields", T.MapType(T.StringType(), T.StringType())),
       T.StructField("created_at", T.TimestampType()),
       T.StructField("updated_at", T.TimestampType())]
)
DETAIL_BILL_COLUMNS = [f.name for f in DETAIL_BILLS.fields]

# Money columns of the detail bills, held as text by the source.
DETAIL_MONEY_FIELDS = [
    "OriginalBillAmount", "PreferentialBillAmount", "DiscountBillAmount", "RealValue",
    "PretaxRealValue", "SettleRealValue", "SettlePretaxRealValue", "PayableAmount",
    "PreTaxPayableAmount", "SettlePayableAmount", "SettlePreTaxPayableAmount", "PretaxAmount",
    "PosttaxAmount", "SettlePretaxAmount", "SettlePosttaxAmount", "Tax", "SettleTax",
    "PaidAmount", "UnpaidAmount", "CreditCarriedAmount", "CouponAmount",
    "SavingPlanDeductionDiscountAmount", "SavingPlanOriginalAmount",
]

# Cost figures: amounts as exact decimals.
AMOUNT = T.DecimalType(20, 8)
TOTAL = T.DecimalType(30, 8)
CHANGE = T.DecimalType(31, 8)
