"""Periodic runs of words against a plain search through all periods."""

import random

from pyspark.sql import functions as F

from costlake.llm.periodic_runs import collapse_runs, lyndon_lengths


def plain_lyndon(letters):
    def is_lyndon(word):
        return all(word < word[k:] for k in range(1, len(word)))
    return [max(j - i for j in range(i + 1, len(letters) + 1) if is_lyndon(letters[i:j])) for i in range(len(letters))]


def plain_runs(words):
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        for i in range(len(words) - period):
            if i and words[i - 1] == words[i - 1 + period]:
                continue
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            smallest = not any(words[i:j + period - q] == words[i + q:j + period] for q in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                runs.add((i, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(spark, texts):
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "at int, text string, runs string")
    out = rows.withColumn("found", collapse_runs(F.col("text"))).orderBy("at").collect()
    return [([tuple(run) for run in r.found.runs], r.found.text) for r in out]


def test_lyndon_words_of_random_sequences():
    rng = random.Random(2)
    for _ in range(400):
        letters = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 13))]
        assert lyndon_lengths(letters) == plain_lyndon(letters)


def test_random_texts_equal_a_plain_search(spark):
    rng, texts, expected = random.Random(4), [], []
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [rng.choice("ab" if rng.random() < 0.6 else "abcdefgh") for _ in range(rng.randint(1, 5))] * rng.choice([1, 1, 2, 4, 5, 9])
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        texts.append(rng.choice(["", " ", "\n\t"]) + rng.choice([" ", "  ", "\n"]).join(words) + rng.choice(["", " "]))
        expected.append((runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert collapsed(spark, texts) == expected


def test_nulls_blank_long_and_repeated_texts(spark):
    long = "a b c " * 100_000
    texts = [None, "", " \n ", "word", long, "x " * 6, "x " * 6, "x " * 5]
    assert collapsed(spark, texts) == [([], ""), ([], ""), ([], ""), ([], "word"), ([(0, 300_000, 3)], "a b c"),
                                       ([(0, 6, 1)], "x"), ([(0, 6, 1)], "x"), ([], "x x x x x")]


def test_no_rows(spark):
    assert collapsed(spark, []) == []
