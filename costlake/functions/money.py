"""Money held as text by the source, read as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.functions.text import trim_unicode
from costlake.schemas import AMOUNT


def parse_money(col: Column) -> Column:
    """Trimmed text as decimal(20,8), null when it is not a plain or scientific number.

    '1e2' reads as 100 and '-3' as -3; '', 'abc', 'NaN' and '1,204.50' read as null.
    Values are rounded half-up to 8 places.
    """
    return trim_unicode(col).try_cast(AMOUNT)


def money_or_zero(col: Column) -> Column:
    """Money text as decimal(20,8), with 0 for anything that does not parse."""
    return F.coalesce(parse_money(col), F.lit(0).cast(AMOUNT))


def money_is_bad(col: Column) -> Column:
    """True when the text gives 0 only because it did not parse."""
    return parse_money(col).isNull()


def double_amount(col: Column) -> Column:
    """A floating amount as decimal(20,8), null read as 0."""
    return F.coalesce(col.cast(AMOUNT), F.lit(0).cast(AMOUNT))
