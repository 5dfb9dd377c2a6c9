"""Token counts against the tokenizer library, and classifiers by held-out accuracy."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from costlake.llm import queries
from costlake.llm.language_id import count_languages, predict_language
from costlake.llm.quality_neighbours import fit_quality, score_quality
from costlake.llm.token_counts import TokenCounter, count_tokens, read_vocabulary
from costlake.llm.word_hashes import text_parts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("byte_fallback, letters", [
    (True, "aabehinorst  \n.é日𝔘0"), (False, "aabehinorst  .0"), (False, "aabehinorst  \n.é日𝔘0")])
def test_token_counts_equal_the_library(byte_fallback, letters):
    proto = sentencepiece_model_pb2.ModelProto.FromString(open(PATH, "rb").read())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = proto.trainer_spec.UNIGRAM, byte_fallback
    pick = random.Random(1)  # invented scores and texts, with spaces and characters outside the vocabulary
    pieces = [p for p in proto.pieces if p.type != p.BYTE or byte_fallback]
    for piece in pieces:
        piece.score = -pick.uniform(3, 15) if piece.type == piece.NORMAL else 0
    del proto.pieces[:]
    proto.pieces.extend(p for p in pieces if p.piece not in "é日")
    model = proto.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "a", "  a  ", "the " * 50, None] + ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(3000)]
    got = TokenCounter(read_vocabulary(model)).count_texts(pa.array(texts))
    assert got.tolist() == [len(library.encode(t or "")) for t in texts]


def test_languages_and_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert all(share > 0.8 for _, share in right), right


@pytest.mark.parametrize("rows", [0, 5])
def test_odd_rows(spark, rows):
    texts = [None, "", "123 --", "plain words", "plain words"][:rows]
    df = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, quality int")
    empty = count_languages(df)
    assert [r[0].lang for r in df.select(predict_language(F.col("text"), empty)).collect()] == ["und"] * rows
    known = count_languages(df.withColumn("lang", F.lit("en")))
    assert [r[0].lang for r in df.select(predict_language(F.col("text"), known)).collect()] == ["und", "und", "und", "en", "en"][:rows]
    scores = [r[0] for r in df.select(score_quality(F.col("text"), fit_quality(df, df), df)).collect()]
    assert len(scores) == rows and all(0 <= s <= 1 for s in scores)
    assert [r[0] for r in df.select(count_tokens(spark, F.col("text"), PATH)).collect()][:2] == [0, 0][:rows]


def test_long_texts_are_taken_a_few_at_a_time():
    texts = pa.array(["a" * 3_000_000, None, "b", "", "c" * 2_500_000, "d" * 2_500_000, *["e"] * 1200])
    cuts = text_parts(texts, 4_000_000, 1000)
    assert [a for a, _ in cuts] == [0, *(b for _, b in cuts[:-1])] and cuts[-1][1] == len(texts)
    assert all(b - a <= 1001 and sum(len(t or "") for t in texts[a:b].to_pylist()) < 7_000_000 for a, b in cuts)
