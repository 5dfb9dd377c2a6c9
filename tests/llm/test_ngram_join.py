import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlake.llm import ngram_join
from costlake.llm.components import connected_components
from costlake.llm.ngram_join import group_near_copies, keep_one_of_each

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, percent, n):
    sets = [(i, shingles(t, n)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


@pytest.mark.parametrize(("percent", "n", "chunk"), [(75, 5, 1000), (75, 5, 8), (60, 2, 5)])
def test_matches_brute_force(spark, monkeypatch, percent, n, chunk):
    # Invented texts: copies with random edits, so that many pairs lie close to the limit.
    monkeypatch.setattr(ngram_join, "_CHUNK", chunk)
    pick = random.Random(chunk)
    bases = [[f"w{pick.randrange(300)}" for _ in range(pick.choice([4, 9, 40, 90]))] for _ in range(10)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "ONE"), (1005, "one two"), (1006, "one one"), (1007, "é " * 900)]
    for i in range(260):
        words = list(bases[min(9, int(pick.expovariate(0.4)))])
        for _ in range(pick.randrange(6)):
            words[pick.randrange(len(words))] = pick.choice(["new", "X", f"w{pick.randrange(300)}"])
        rows.append((i, pick.choice([" ", "\n"]).join(words)))
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, group_near_copies(df, percent, n).collect())) == brute_force(rows, percent, n)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d e f", 1), (5, "a b c d e f", 2), (5, "a b c d e f", 2), (4, "a b c d e f", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    assert sorted(map(str, (r.component_id for r in group_near_copies(df).collect()))) == ["4", "4", "4", "None"]
    assert group_near_copies(df.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 299: 299, 300: 299}


def test_one_of_each_group_stays_whatever_the_ids(spark):
    prose = lambda start: " ".join(f"w{i}" for i in range(start, start + 40))
    rows = [("b", prose(0)), ("a", prose(0) + " end"), ("a", prose(100)), (None, prose(200)), (None, prose(200) + " end"), ("c", prose(200) + " more"),
            (None, prose(300)), ("d", None), ("d", None), ("e", " \n"), ("f", prose(400)), ("f", prose(400))]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id string, text string, key int")
    kept = sorted(r.key for r in keep_one_of_each(docs).collect())
    assert kept[:-1] == [1, 2, 5, 6, 7, 8, 9] and kept[-1] in (10, 11)
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_shuffle_files_go_while_groups_are_found(spark, monkeypatch):
    key, seen, find = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], ngram_join.connected_components
    before = spark.conf.get(key)
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: seen.append(spark.conf.get(key)) or find(links))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h")], "doc_id long, text string")
    found = ngram_join.group_near_copies(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3)]
    assert seen == ["true"] and spark.conf.get(key) == before


def test_long_texts_are_taken_in_small_parts():
    # Invented texts of 400 KB each.
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 80_000] * 10 + [None, ""]})
    parts = list(ngram_join._parts(iter([batch])))
    assert pa.concat_tables(parts).to_pylist() == batch.to_pylist()
    assert max(part.nbytes for part in parts) < 1_500_000


def test_tasks_get_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 5000, 1, 1).select(F.repeat(F.lit("word "), 400).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with ngram_join._little_held(spark):
        assert max(row["size"] for row in texts.mapInArrow(sizes, "size long").collect()) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
