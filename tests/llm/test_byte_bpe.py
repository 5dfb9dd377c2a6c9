"""The byte-level BPE operator against the tokenizer library."""

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlake.llm.byte_bpe import decode_ids, encode_text, learn_words
from costlake.llm.queries import byte_vocabulary

PIECES = ["'", "s", "re", "ll", "'ve", " ", "  ", "\n", "\t", "　", " ", "é", "字", "1", "²", "-", "#", "<|endoftext|>", "<|endo", "Z", "ͅ",
          "\U00010570", "\x00", "🙂", " the", " table", "'T"]


def round_trip(spark, texts, most=1000):
    """Ids and decoded texts by row, with an extra column whose name clashes with the operator's."""
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "at int, text string, ids string")
    table = learn_words(rows.select("text"), byte_vocabulary(), most)
    out = rows.withColumn("found", encode_text(F.col("text"), table)).withColumn("back", decode_ids(F.col("found"), table))
    return [(r.found, r.back) for r in out.orderBy("at").collect()]


def expected(texts):
    library = Tokenizer.from_file(byte_vocabulary())
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(i, library.decode(i, skip_special_tokens=False)) for i in ids]


def test_random_texts_equal_the_library(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 15))) for _ in range(3000)]
    assert round_trip(spark, texts) == expected(texts)
    # Without room for frequent words every word is encoded where it stands.
    assert round_trip(spark, texts[:300], most=0) == expected(texts[:300])


def test_nulls_long_words_and_repeated_rows(spark):
    texts = [None, "", "ab" * 40_000, "'" * 2_000, " " * 9_000 + "x", "same text", "same text", "word " * 50_000]
    assert round_trip(spark, texts) == expected(texts)


def test_no_rows(spark):
    assert round_trip(spark, []) == []


def test_ids_without_a_piece_and_broken_characters(spark):
    ids = [[50_000, 900_000, -1, None, 13], None, [140, 229], [229, 140, 50_256]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "at int, found array<int>")
    table = learn_words(spark.createDataFrame([], "text string"), byte_vocabulary())
    back = [r.back for r in rows.withColumn("back", decode_ids(F.col("found"), table)).orderBy("at").collect()]
    library = Tokenizer.from_file(byte_vocabulary())
    known = [[i for i in row or [] if i is not None and 0 <= i <= 50_256] for row in ids]
    assert back == [library.decode(row, skip_special_tokens=False) for row in known]
