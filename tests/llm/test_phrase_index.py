import random
import re

import numpy as np
import pyarrow as pa
import pytest

from costlake.llm.phrase_index import drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        grams = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [20_000_000, 700])
def test_matches_brute_force(spark, block_chars):
    # Invented texts over few words, so that windows repeat, overlap and meet at text ends.
    pick = random.Random(11)
    text = lambda n: " ".join(pick.choice(["Ab", "ab", "c", "é", "d-e", "F,", "g"]) for _ in range(n))
    items = [(i, text(pick.randrange(1, 12))) for i in range(25)] + [(90, None), (91, ""), (92, "?!"), (3, "c c c c")]
    docs = [(i, " ".join([text(pick.randrange(0, 30)), pick.choice(items)[1] or "", text(3)])) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "-"), (503, "ab " * 4000), (7, docs[7][1])]
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                        spark.createDataFrame(items, "item_id long, text string"), window=5, block_chars=block_chars)
    expected = sorted((i, *brute_force(t, items, 5)) for i, t in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == expected


def test_blocks_name_the_same_documents_in_any_row_order(spark):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(pa.array(np.random.default_rng().permutation(len(batch))))

    # Every read gives the rows in another order; each document holds one item, and each item is in one document.
    texts = [(i, f"w{i} x{i} y{i}") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2).mapInArrow(shuffled, "doc_id long, text string")
    got = find_passages(docs, spark.createDataFrame(texts, "item_id long, text string"), window=3, block_chars=150).collect()
    assert sorted((r.doc_id, r["items"]) for r in got) == [(i, [i]) for i, _ in texts]


def test_proximity_matches_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "zero one two x three four five"), (2, "one two three four"), (3, "four three two one")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    near = {r.doc_id: r.passages for r in find_passages(docs, items, window=4, slop=1).collect()}
    assert [p.exact for p in near[1]] == [False] and [tuple(p) for p in near[2]] == [(9, 0, 4, True)] and near[3] == []
    assert [r.n_hit for r in find_passages(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert find_passages(docs.limit(0), items).collect() == []


def test_rows_are_dropped_by_their_own_text(spark):
    item, clean = "one two three four five", "other words about nothing at all"
    rows = [(1, clean), (1, item), (None, item), (None, clean), (2, None), (3, ""), (4, item), (4, item), (5, clean), (5, clean)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, text_key int")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert sorted(r.text_key for r in drop_contaminated(docs, items, window=4).collect()) == [0, 3, 4, 5, 8, 9]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_ids_keep_their_own_type(spark):
    docs = spark.createDataFrame([("a-1", "x one two three"), ("b-2", "none"), (None, "one two three")], "doc_id string, text string")
    items = spark.createDataFrame([("i-9", "one two three"), (None, "none")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in find_passages(docs, items).collect()}
    assert got == {"a-1": (3, ["i-9"]), "b-2": (1, []), None: (3, ["i-9"])}
