"""Quality rules for texts, run as a short-circuit cascade of SQL expressions.

Each rule is a condition that a good text meets. Rules differ in cost (a word count against a
search for repeated word windows) and in how many texts they reject. Both are measured on a sample
of rows, and the rules are chained so that those with the most rejections per second come first; a
text that fails one rule skips the rest. The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space and tab to carriage return.
_SEPARATORS = " \t\n\x0b\f\r"
_WINDOW = 5
Rule = Callable[[Column], Column]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once for each row, also where use needs it for every element."""
    return F.transform(F.array(value), use)[0]


def n_words(text: Column) -> Column:
    """Number of words."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def word_chars(text: Column) -> Column:
    """Number of characters inside words."""
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long")


def n_symbols(text: Column) -> Column:
    """Number of characters that markup and junk are full of."""
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _with(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")


def n_repeat_words(text: Column) -> Column:
    """Number of words inside windows of five words that the text holds twice or more, the first included."""

    def hashes(words: Column) -> Column:
        last = F.size(words) - _WINDOW
        window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(_WINDOW)])
        return F.when(last > 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>"))

    def repeated(found: Column) -> Column:
        # Equal windows stand side by side once sorted; their places then tell how many words they cover.
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda all: F.filter(all, lambda x, k: F.coalesce(x.h == F.get(all, k - 1).h, F.lit(False))
                                     | F.coalesce(x.h == F.get(all, k + 1).h, F.lit(False)))
        places = _with(ordered, lambda all: F.sort_array(F.transform(twice(all), lambda x: x.i)))
        step = lambda all: F.transform(all, lambda p, k: F.coalesce(F.least(F.lit(_WINDOW), p - F.get(all, k - 1)), F.lit(_WINDOW)))
        return F.aggregate(_with(places, step), F.lit(0), lambda total, n: total + n)

    words = F.split(F.btrim(text, F.lit(_SEPARATORS)), r"[\x20\x09-\x0D]+")
    count = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeated(found)).otherwise(0)
    return _with(_with(words, hashes), count).cast("long")


#: A text with fewer words says too little, and one that repeats itself says little that is new.
BASE_RULES: dict[str, Rule] = {
    "enough_words": lambda text: n_words(text) >= 10,
    "few_repeats": lambda text: 100 * n_repeat_words(text) <= 20 * n_words(text),
}
#: Prose has next to no markup symbols, and few of its letters are capitals.
STYLE_RULES: dict[str, Rule] = {
    "few_symbols": lambda text: 10 * n_symbols(text) <= n_words(text),
    "few_capitals": lambda text: 10 * F.regexp_count(text, F.lit(r"\p{Lu}")) <= 3 * F.regexp_count(text, F.lit(r"\p{L}")),
    "few_dup_lines": lambda text: 10 * n_dup_lines(text) <= 6 * F.size(F.split(text, "\n")),
}


def cascade_order(docs: DataFrame, rules: dict[str, Rule], text_column: str = "text", sample_rows: int = 2000) -> list[str]:
    """Names of the rules by rejections per second on about sample_rows rows, the most first.

    Only the order depends on the sample; an empty table leaves the rules as they are given.
    """
    rows = docs.count()
    text = F.coalesce(F.col(text_column), F.lit(""))
    sample = docs.select(text.alias("text")).sample(min(1.0, sample_rows / max(rows, 1)), seed=1).persist()
    try:
        size = sample.count()
        if not size:
            return list(rules)
        worth = {}
        for name, rule in rules.items():
            begin = time.perf_counter()
            rejected = sample.agg(F.count_if(~rule(F.col("text")))).first()[0]
            worth[name] = (rejected + 0.5) / (time.perf_counter() - begin)
        return sorted(rules, key=worth.get, reverse=True)
    finally:
        sample.unpersist()


def passes(text: Column, rules: dict[str, Rule], order: list[str] | None = None) -> Column:
    """Whether a text meets all rules, tried in the given order until one fails; a null text counts as empty."""
    text, verdict = F.coalesce(text, F.lit("")), None
    for name in order or rules:
        fails = ~rules[name](text)
        verdict = F.when(fails, False) if verdict is None else verdict.when(fails, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def keep_good(docs: DataFrame, rules: dict[str, Rule] | None = None, text_column: str = "text") -> DataFrame:
    """The rows whose text meets all rules (by default all of this module), with their columns unchanged.

    Null and empty texts have no words and go; repeated rows are judged alike; an empty table stays empty.
    """
    rules = BASE_RULES | STYLE_RULES if rules is None else rules
    return docs.where(passes(F.col(text_column), rules, cascade_order(docs, rules, text_column)))
