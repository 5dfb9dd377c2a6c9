"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from costlake.llm.collocations import mine_collocations


def plain(rows, longest, least, top, percent):
    counts, totals, out = Counter(), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    frequent = {key: f for key, f in counts.items() if f >= least and len(key[1]) > 1}
    for (lang, words), a in frequent.items():
        inside = any(100 * f >= percent * a and other == lang and len(more) > len(words)
                     and any(more[i:i + len(words)] == words for i in range(len(more))) for (other, more), f in frequent.items())
        if not inside:
            cuts = [(k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (l + r), k, l, r) for k, l, r in cuts)
            out.append((lang, " ".join(words), a, left, right, totals[lang], score))
    ranked = []
    for lang in {row[0] for row in out}:
        rows = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        ranked += [(lang, i + 1, *row[1:]) for i, row in enumerate(rows)]
    return sorted(ranked)


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(*row, "phrase") for row in rows], "lang string, text string, phrase string")
    return sorted(tuple(r) for r in mine_collocations(docs, **options).collect())


def test_random_texts_equal_a_plain_count(spark):
    rng, rows = random.Random(3), []
    for _ in range(250):
        words = [rng.choice(["New York", "new  york city", "a", "the", "of\tthe", "é", "x.", "b,\n", "THE end", "?"]) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "de", None, "und"]), " ".join(words)))
    rows += [("en", None), (None, None), ("de", ""), rows[0], rows[0], ("fr", "one word " * 5000)]
    for top in (5, 2000):
        assert mined(spark, rows, least=8, top=top) == plain(rows, 4, 8, top, 80)


def test_rare_phrases_and_no_rows(spark):
    assert mined(spark, [("en", "a b c"), ("en", "a b c")]) == []
    assert mined(spark, []) == []
