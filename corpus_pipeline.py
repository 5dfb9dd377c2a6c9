"""Turns a table of raw documents into encoded training text.

Five stages run in turn: low-quality texts go, one document of each group of near copies stays,
passages seen earlier in the corpus are cut, documents that quote benchmark items go, and what is
left is encoded into token ids. Each stage's result is written as a Parquet table and read again, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.ngram_join import keep_one_of_each
from costlake.llm.phrase_index import drop_contaminated
from costlake.llm.piece_codec import decode_ids, encode_text
from costlake.llm.quality_rules import keep_good
from costlake.llm.queries import piece_model
from costlake.llm.substring_dedup import cut_repeats
from costlake.session import new_run_dir


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet all quality rules."""
    return keep_good(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles agree by three quarters."""
    return keep_one_of_each(docs, percent=75, n=5)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that stand earlier in the corpus."""
    kept = cut_repeats(docs, window=20).select("document.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=13)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ids = docs.withColumn("ids", encode_text(spark, F.col("text"), piece_model()))
    return ids.withColumn("text", decode_ids(spark, F.col("ids"), piece_model()))


STAGES = [
    ("quality_rules", good_texts),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", without_repeats),
    ("benchmark_passages", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
