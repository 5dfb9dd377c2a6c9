import random
import re
from collections import Counter

from pyspark.sql import functions as F

from costlake.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if count[g] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_brute_force(spark):
    # Invented texts: few distinct words, so windows and lines repeat and overlap.
    pick = random.Random(2)
    texts = ["", " ", "\n\n", "a b c d e", "a b c d e f", "a " * 3000, "\x85x y é𝔘 z", "<b>#\n<b>#\n \n \n"]
    texts += ["".join(pick.choice(["a", "bb", "c", "é", "#"]) + pick.choice([" ", " ", "\n", "\t "]) for _ in range(pick.randrange(80)))
              for _ in range(300)]
    text = F.col("text")
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = df.select("i", q.n_words(text), q.word_chars(text), q.n_symbols(text), q.n_dup_lines(text), q.n_repeat_words(text)).collect()
    for row in rows:
        assert tuple(row[1:]) == measures(texts[row.i]), repr(texts[row.i])


def test_keeps_prose_in_any_order(spark):
    prose = " ".join(f"word{i}" for i in range(40)) + "."
    rows = [(1, prose, "kept"), (2, None, ""), (3, "", ""), (4, "too short", ""), (5, prose.upper(), ""),
            (6, prose.replace(" ", "### "), ""), (7, "one two three four five six " * 9, ""), (1, prose, "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(map(tuple, q.keep_good(df).collect())) == [rows[0], rows[0]]
    rules = q.BASE_RULES | q.STYLE_RULES
    for order in (list(rules), list(rules)[::-1]):
        assert [r[0] for r in df.select(q.passes(F.col("text"), rules, order)).collect()] == [r[2] == "kept" for r in rows]
    assert q.keep_good(df.limit(0)).collect() == [] and set(q.cascade_order(df, rules)) == set(rules)


def test_agrees_with_quality_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    kept = docs.join(labels, "doc_id").select("quality", q.passes(F.col("text"), q.STYLE_RULES).alias("kept"))
    right = kept.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9
