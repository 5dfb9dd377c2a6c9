import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from costlake.llm.piece_codec import PieceCodec, decode_ids, encode_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def odd_texts():
    """Invented texts: runs of spaces, loops, rare characters, control characters and long words."""
    pick = random.Random(3)
    letters = "aaabcdeeehinorst  \n\t\r.,!é日本𝔘▁\x00<s></s>▁ 0123ﬁ"
    texts = ["", " ", "  ", "a", " a", "a ", "\n", "aaaaaaa", "ababababab", "x" * 5000, "▁", "<unk>", "the" * 300]
    texts += [" " * n + "end" for n in range(1, 80)] + ["a" + " " * n for n in range(1, 80, 7)]
    return texts + ["".join(pick.choices(letters, k=pick.randrange(1, 200))) for _ in range(1500)]


def test_equals_the_library_on_odd_texts(library):
    codec = PieceCodec(open(PATH, "rb").read())
    texts = odd_texts()
    ids, offsets = codec.encode(pa.array(texts))
    data, at = codec.decode(ids, offsets)
    for i, text in enumerate(texts):
        own = ids[offsets[i]:offsets[i + 1]].tolist()
        assert own == library.encode(text, add_eos=True), repr(text)
        assert data[at[i]:at[i + 1]].decode() == library.decode(own), repr(text)


def test_decodes_any_ids_like_the_library(library):
    codec, pick = PieceCodec(open(PATH, "rb").read()), random.Random(5)
    for _ in range(300):
        ids = [pick.choice([pick.randrange(32000), pick.randrange(3, 259), 0]) for _ in range(11)] + [2]
        data, _ = codec.decode(np.array(ids), np.array([0, 12]))
        assert data.decode() == library.decode(ids), ids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_equals_the_library(spark, data_dir, library, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").withColumn("ids", F.lit("clash"))
    ids = docs.select("text", encode_text(spark, F.col("text"), PATH).alias("own"))
    for text, own, back in ids.select("*", decode_ids(spark, F.col("own"), PATH)).collect():
        assert own == library.encode(text or "", add_eos=True)
        assert back == library.decode(own)
    assert ids.limit(0).collect() == []
