"""Text helpers built from Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: ASCII blanks and controls \t \n \v \f \r,
# space, NEL, no-break space, ogham space mark, en quad to hair space, line
# and paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.
_WS = "[\\t\\n\\x0B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
_EDGE_WS = f"^{_WS}+|{_WS}+$"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def blank_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def is_missing(col: Column) -> Column:
    """A resource field counts as missing when it is null, '' or '-'."""
    return col.isNull() | col.isin("", "-")


def sql_literal(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
