import random
import re

import pytest

from costlake.llm.substring_dedup import COVERS, cut_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """Kept words by row, from every pair of windows; rows are (id, text) in the order that counts."""
    seen, out = set(), []
    for _, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append([w for i, w in enumerate(words) if i not in gone])
    return out


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [5, 20])
def test_matches_brute_force(spark, window):
    # Invented texts: random words with passages shared at odd offsets, loops, copies and empty texts.
    pick = random.Random(7)
    text = lambda n: [f"w{pick.randrange(400)}" for _ in range(n)]
    passages = [text(pick.choice([window - 1, window, window + 1, 60])) for _ in range(8)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a " * 50), (5, "a " * 60 + "b"), (6, "é" * 3000)]
    for i in range(10, 60):
        parts = [text(pick.randrange(0, 40)) + pick.choice(passages) for _ in range(3)]
        rows.append((i, pick.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(100, rows[20][1]), (101, rows[20][1]), (102, rows[20][1])]
    shuffled = rows[:]
    pick.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "doc_id long, text string")
    got = {r.document.doc_id: r for r in cut_repeats(df, window, bucket_chars=2000).collect()}
    for (i, text_in), words in zip(rows, brute_force(rows, window)):
        assert WORD.findall(got[i].document.text or "") == words, i
        assert got[i].n_words - got[i].n_removed == len(words)
        assert (got[i].document.text is None) == (text_in is None)
        if got[i].n_removed == 0:
            assert got[i].document.text == text_in


def test_repeated_ids_null_ids_and_other_columns(spark):
    copy = " ".join(f"w{i}" for i in range(30))
    rows = [(1, copy, "x", 5), (1, copy, "y", 6), (None, copy, "z", 7), (None, copy, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, hash string, n_words int")
    got = cut_repeats(df).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, 0, 30]
    assert sorted((r.document.hash or "", r.document.n_words or 0) for r in got) == [("", 0), ("x", 5), ("y", 6), ("z", 7)]
    assert cut_repeats(df.limit(0)).collect() == []
