"""Parse the free-text Tag field of a bill line into a string map.

Two forms are accepted. A JSON object whose values are all strings or null
becomes its members (null reads as ''; for a repeated key the last wins).
Anything else is split on ';', each piece cut at its first ':', both sides
trimmed of Unicode white space, and pieces with no ':' or an empty key
skipped; the last value of a repeated key wins. Parsing never fails, and
everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.functions.text import _EDGE_WS, sql_literal

_JSON_WS = "[ \\t\\n\\r]*"
# Possessive groups are matched in a loop, so long tags don't use up the stack.
_JSON_STRING = '"(?:[^"\\\\\\x00-\\x1F]|\\\\(?:["\\\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_JSON_VALUE = f"(?:{_JSON_STRING}|null)"
_JSON_MEMBER = f"{_JSON_WS}{_JSON_STRING}{_JSON_WS}:{_JSON_WS}{_JSON_VALUE}{_JSON_WS}"
# A whole JSON object of string or null values, nothing before or after.
FLAT_STRING_OBJECT = (
    f"\\A{_JSON_WS}\\{{(?:{_JSON_MEMBER}(?:,{_JSON_MEMBER})*+|{_JSON_WS})\\}}{_JSON_WS}\\z"
)


def _tags_sql(col_sql: str) -> str:
    ws = sql_literal(_EDGE_WS)
    obj = sql_literal(FLAT_STRING_OBJECT)
    pairs = (
        f"filter(transform(split({col_sql}, ';'), p -> named_struct("
        f"'key', regexp_replace(substring_index(p, ':', 1), {ws}, ''), "
        f"'value', regexp_replace(substr(p, instr(p, ':') + 1), {ws}, ''), "
        f"'cut', instr(p, ':'))), e -> e.cut > 0 AND e.key != '')"
    )
    members = f"map_entries(from_json({col_sql}, 'map<string,string>'))"

    def last_wins(entries: str) -> str:
        # Sorted by key with the last entry first, each key's first entry is the one to keep.
        ordered = (f"sort_array(transform({entries}, (e, i) -> "
                   f"named_struct('key', e.key, 'i', -i, 'value', coalesce(e.value, ''))))")
        return (f"map_from_entries(transform(array({ordered}), s -> transform("
                f"filter(s, (e, i) -> i = 0 OR e.key != s[i - 1].key), "
                f"e -> named_struct('key', e.key, 'value', e.value)))[0])")

    return (
        f"CASE WHEN {col_sql} IS NULL OR {col_sql} = '' "
        f"THEN cast(map() as map<string,string>) "
        f"WHEN {col_sql} RLIKE {obj} THEN {last_wins(members)} ELSE {last_wins(pairs)} END"
    )


def parse_tags(column_name: str) -> Column:
    """Tag text of the named column as map<string,string>."""
    return F.expr(_tags_sql(f"`{column_name}`"))
