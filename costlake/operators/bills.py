"""Row-level operators over stored bills: selection, tags, resource keys, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlake.functions.money import money_or_zero
from costlake.functions.tags import parse_tags
from costlake.functions.text import is_missing
from costlake.schemas import DAILY_KEY, DETAIL_KEY, MONTHLY_KEY


def _equals_all(conditions: dict) -> Column:
    """ANDed equality; a null stored value never matches."""
    pred = F.lit(True)
    for column, value in conditions.items():
        pred = pred & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return pred


def filter_instance_bills(bills: DataFrame, billing_cycle=None, billing_date=None,
                          product_code=None, product_type=None, subscription_type=None,
                          owner_id=None, instance_ids=None, hide_zero: bool = False) -> DataFrame:
    """Instance bills matching every given parameter exactly; absent parameters are ignored."""
    pred = F.lit(True)
    for column, value in (("billing_cycle", billing_cycle), ("billing_date", billing_date),
                          ("product_code", product_code), ("product_type", product_type),
                          ("subscription_type", subscription_type), ("owner_id", owner_id)):
        if value is not None:
            pred = pred & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    if instance_ids is not None:
        pred = pred & F.coalesce(F.col("instance_id").isin(list(instance_ids)), F.lit(False))
    if hide_zero:
        pred = pred & F.coalesce(F.col("payment_amount") != 0, F.lit(False))
    return bills.where(pred)


def filter_detail_bills(bills: DataFrame, bill_period=None, expense_date=None, instance_no=None,
                        bill_categories=None, billing_modes=None, products=None, owner_ids=None,
                        payer_ids=None, ignore_zero: bool = False) -> DataFrame:
    """Detail bills matching every given parameter; an empty list matches nothing."""
    pred = F.lit(True)
    for column, value in (("BillPeriod", bill_period), ("ExpenseDate", expense_date),
                          ("InstanceNo", instance_no)):
        if value is not None:
            pred = pred & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    for column, values in (("BillCategory", bill_categories), ("BillingMode", billing_modes),
                           ("Product", products), ("OwnerID", owner_ids), ("PayerID", payer_ids)):
        if values is not None:
            values = list(values)
            pred = pred & (F.coalesce(F.col(column).isin(values), F.lit(False)) if values
                           else F.lit(False))
    if ignore_zero:
        pred = pred & (money_or_zero(F.col("PayableAmount")) != 0)
    return bills.where(pred)


def drop_zero_amounts(bills: DataFrame) -> DataFrame:
    """Rows with payment_amount >= 0.001; zero, tiny and negative (refund) amounts go."""
    return bills.where(F.col("payment_amount") >= 0.001)


SELECT_DEFAULT_COLUMNS = ["billing_cycle", "billing_date", "instance_id", "product_code",
                          "payment_amount"]


def select_rows(bills: DataFrame, conditions: dict | None = None, columns=None,
                limit: int | None = None, order=None) -> DataFrame:
    """Chosen columns under equality conditions, with an optional ordered limit.

    A limit needs an order (ascending, nulls first): an unordered limit would
    return arbitrary rows.
    """
    columns = list(columns or SELECT_DEFAULT_COLUMNS)
    out = bills.where(_equals_all(conditions or {}))
    if limit is not None:
        if not order:
            raise ValueError("a limit needs an order")
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(limit)
    return out.select(*columns)


def filter_by_tag(bills: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """Every row with tag_value = tags[key] ('' when absent), or only rows where tags[key] == value."""
    found = F.try_element_at(F.col("tags"), F.lit(key))
    if value is None:
        return bills.withColumn("tag_value", F.coalesce(found, F.lit("")))
    return bills.where(F.coalesce(found == F.lit(value), F.lit(False))).withColumn(
        "tag_value", F.lit(value))


def tag_pairs(items: DataFrame, provider: str) -> DataFrame:
    """One row per item and distinct tag key, from the Tag text of landed items."""
    return items.select(
        F.lit(provider).alias("provider"), "page_id", "pos",
        F.explode(parse_tags("Tag")).alias("tag_key", "tag_value"),
    )


def resource_keys(bills: DataFrame) -> DataFrame:
    """Resource id and identifier of each instance bill, with fallbacks for a missing id."""
    iid, name = F.col("instance_id"), F.col("instance_name")
    rid = F.when(is_missing(iid), F.concat_ws("-", F.col("product_code"),
                                              F.col("bill_account_id"))).otherwise(iid)
    ident = (F.when(~is_missing(iid), iid).when(~is_missing(name), name)
             .otherwise(F.concat_ws("-", F.col("product_code"), F.col("region"))))
    return bills.select("instance_id", "instance_name", "product_code", "bill_account_id",
                        "region", rid.alias("resource_id"), ident.alias("resource_identifier"))


def dedup_latest(bills: DataFrame, key: list[str], arrival: list[str]) -> DataFrame:
    """One row per storage key: the row that arrived last (greatest arrival order).

    Only the first row of each key's order is asked for, so Spark drops the
    others of a hot key before the shuffle and no task ever holds all of them.
    """
    latest = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in arrival])
    return bills.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def _by_table(bills: DataFrame, names: dict[str, str], *measures: Column) -> DataFrame:
    """Measures of each stored table that has rows, all from one read; names maps granularities to tables."""
    table = F.coalesce(*[F.when(F.col("granularity") == kind, name) for kind, name in names.items()])
    return bills.groupBy(table.alias("table_name")).agg(F.count(F.lit(1)).alias("rows"), *measures).where("table_name IS NOT NULL")


def table_stats(bills: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rows, load-time range, exact distinct instances and products, total payment per table."""
    return _by_table(
        bills, names, F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"),
        F.count_distinct("instance_id").alias("instances"), F.count_distinct("product_code").alias("products"),
        F.sum("payment_amount").alias("total_payment"))


def integrity_counts(bills: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rows with an empty instance id, an empty product code or a negative payment, per table."""
    return _by_table(
        bills, names, F.count_if(F.col("instance_id") == "").alias("empty_instance"),
        F.count_if(F.col("product_code") == "").alias("empty_product"),
        F.count_if(F.col("payment_amount") < 0).alias("negative_payment"))


def storage_key(granularity: str) -> list[str]:
    return {"MONTHLY": MONTHLY_KEY, "DAILY": DAILY_KEY, "DETAIL": DETAIL_KEY}[granularity]
