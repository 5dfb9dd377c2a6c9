"""Instance bills: validation and normalization of published API items.

Items of the published instance snapshots are validated in order (first
failure wins); accepted items become rows of the 48-column stored schema,
rejected ones go to quarantine with their reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.functions.dates import EARLIEST_BILL_DATE, strict_day, to_date
from costlake.functions.tags import parse_tags
from costlake.operators.snapshots import published_instance_pages, published_lines
from costlake.schemas import (
    INSTANCE_AMOUNT_COLUMNS,
    INSTANCE_BILL_COLUMNS,
    INSTANCE_TEXT_COLUMNS,
)
from costlake.sources.landing import Landing

# Reasons, in the order the rules are checked.
REJECT_REASONS = [
    "empty_instance_id", "empty_product_code", "invalid_date", "date_before_2018",
    "date_in_future",
]


def reject_reason(as_of) -> Column:
    """Name of the first validation rule an instance item breaks, null when it passes.

    Negative amounts pass. Dates must be exactly yyyy-MM-dd, real, from
    2018-01-01 and not after as_of.
    """
    as_of = to_date(as_of)
    date_text = F.col("BillingDate")
    day = strict_day(date_text)
    has_date = date_text.isNotNull() & (date_text != "")
    return (
        F.when(F.col("InstanceID").isNull() | (F.col("InstanceID") == ""), "empty_instance_id")
        .when(F.col("ProductCode").isNull() | (F.col("ProductCode") == ""), "empty_product_code")
        .when(has_date & day.isNull(), "invalid_date")
        .when(has_date & (day < F.lit(EARLIEST_BILL_DATE)), "date_before_2018")
        .when(has_date & (day > F.lit(as_of)), "date_in_future")
    )


def normalize_instance(items: DataFrame, loaded_at: Column | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """API items (with their page's billing cycle) as stored instance bill rows.

    Null text becomes '' and null amounts 0. The billing date is parsed (null
    when BillingDate is ''), which also decides the granularity. Absent
    InstanceName, AdjustType, PricingUnit, ProductDetailCode and Currency_Amount
    fall back to '', '', ListPriceUnit, ProductDetail and 0. Columns named in
    keep are carried along.
    """
    loaded_at = F.current_timestamp() if loaded_at is None else loaded_at
    fallbacks = {
        "PricingUnit": F.col("ListPriceUnit"),
        "ProductDetailCode": F.col("ProductDetail"),
    }
    billing_date = F.when(F.col("BillingDate") != "", strict_day(F.col("BillingDate")))
    cols = {}
    for name, field in INSTANCE_TEXT_COLUMNS:
        if field is None:
            continue
        value = F.col(field)
        if field in fallbacks:
            value = F.coalesce(value, fallbacks[field])
        cols[name] = F.coalesce(value, F.lit(""))
    cols["billing_cycle"] = F.col("page_billing_cycle")
    cols["granularity"] = F.when(billing_date.isNotNull(), "DAILY").otherwise("MONTHLY")
    cols["billing_date"] = billing_date
    for name, field in INSTANCE_AMOUNT_COLUMNS:
        cols[name] = F.coalesce(F.col(field), F.lit(0.0))
    cols["tags"] = parse_tags("Tag")
    cols["created_at"] = loaded_at
    cols["updated_at"] = loaded_at
    return items.select(*[cols[c].alias(c) for c in INSTANCE_BILL_COLUMNS], *keep)


def published_instance_items(landing: Landing, line_filter: Column | None = None,
                             page_filter: Column | None = None) -> DataFrame:
    """API items of the published instance snapshots, once per (page_id, pos).

    line_filter, if given, is a predicate over the API fields applied at the
    scan so that Parquet statistics can skip data. page_filter, over the
    granularity and period fetched, limits the pages before lines are joined.
    """
    lines = landing.instance_lines
    if line_filter is not None:
        lines = lines.where(line_filter)
    pages = published_instance_pages(landing.instance_pages)
    return published_lines(lines, pages if page_filter is None else pages.where(page_filter))


def validated_instance_items(landing: Landing, as_of, line_filter: Column | None = None) -> DataFrame:
    """Published instance items with reject_reason (null when accepted)."""
    return published_instance_items(landing, line_filter).withColumn(
        "reject_reason", reject_reason(as_of))


def instance_bills(landing: Landing, as_of, loaded_at: Column | None = None,
                   line_filter: Column | None = None) -> DataFrame:
    """Published instance bills: accepted items of the latest complete snapshots."""
    items = validated_instance_items(landing, as_of, line_filter)
    return normalize_instance(items.where(F.col("reject_reason").isNull()), loaded_at)


def day_filter(days: list[dt.date]) -> Column:
    """Scan-level predicate keeping instance items dated on the given days.

    A date parses only from exact yyyy-MM-dd text, so equality on the text is
    the same test and reaches the Parquet reader.
    """
    return F.col("BillingDate").isin([d.isoformat() for d in days])
