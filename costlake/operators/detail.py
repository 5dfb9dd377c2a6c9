"""Detail bills: normalization of published API items and a typed view.

Detail items are stored as landed: 40 API fields as columns, the other 55 in
other_fields. Null text becomes '' and a null RoundAmount 0; padding, case and
unparsable money are kept. Items are not validated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.functions.dates import strict_day
from costlake.functions.money import parse_money
from costlake.operators.snapshots import published_detail_pages, published_lines
from costlake.schemas import (
    AMOUNT,
    DETAIL_BILL_COLUMNS,
    DETAIL_COLUMN_FIELDS,
    DETAIL_MONEY_FIELDS,
    DETAIL_OTHER_FIELDS,
)
from costlake.sources.landing import Landing


def normalize_detail(items: DataFrame, loaded_at: Column | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored detail rows from API items; columns named in keep are carried along."""
    loaded_at = F.current_timestamp() if loaded_at is None else loaded_at
    cols = []
    for name in DETAIL_COLUMN_FIELDS:
        if name == "RoundAmount":
            cols.append(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
        else:
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
    other = F.create_map(*[
        part for name in DETAIL_OTHER_FIELDS
        for part in (F.lit(name), F.coalesce(F.col(name), F.lit("")))
    ])
    cols += [other.alias("other_fields"), loaded_at.alias("created_at"),
             loaded_at.alias("updated_at")]
    return items.select(*cols, *keep)


def published_detail_items(landing: Landing, line_filter: Column | None = None,
                           once: bool = True, page_filter: Column | None = None) -> DataFrame:
    """API items of the published detail snapshots, once per (page_id, pos).

    once=False keeps landed copies of an item (identical rows). page_filter,
    over the granularity and period fetched, limits the pages before lines are joined.
    """
    lines = landing.detail_lines
    if line_filter is not None:
        lines = lines.where(line_filter)
    pages = published_detail_pages(landing.detail_pages)
    return published_lines(lines, pages if page_filter is None else pages.where(page_filter), once)


def detail_bills(landing: Landing, loaded_at: Column | None = None,
                 line_filter: Column | None = None) -> DataFrame:
    """Published detail bills in the stored 43-column schema."""
    return normalize_detail(published_detail_items(landing, line_filter), loaded_at)


def detail_field(name: str) -> Column:
    """An API field of a stored detail bill, whether a column or in other_fields."""
    if name in DETAIL_COLUMN_FIELDS:
        return F.col(name)
    return F.col("other_fields").getItem(name)


def type_detail_bills(bills: DataFrame) -> DataFrame:
    """Money text as decimal(20,8) (0 when unparsable) and ExpenseDate as a date.

    bad_amounts counts the money columns of the row that did not parse.
    """
    # Each text is parsed once; its value and its flag both come from that.
    parsed = bills.select("BillDetailId", "BillPeriod", strict_day(F.col("ExpenseDate")).alias("expense_date"),
                          *[parse_money(detail_field(c)).alias(c) for c in DETAIL_MONEY_FIELDS])
    bad = sum((F.col(c).isNull().cast("int") for c in DETAIL_MONEY_FIELDS), F.lit(0))
    return parsed.select("BillDetailId", "BillPeriod", "expense_date",
                         *[F.coalesce(c, F.lit(0).cast(AMOUNT)).alias(c) for c in DETAIL_MONEY_FIELDS], bad.alias("bad_amounts"))


def day_filter(days) -> Column:
    """Scan-level predicate keeping detail items whose ExpenseDate is one of the days."""
    return F.col("ExpenseDate").isin([d.isoformat() for d in days])


__all__ = ["DETAIL_BILL_COLUMNS", "detail_bills", "normalize_detail", "type_detail_bills"]
