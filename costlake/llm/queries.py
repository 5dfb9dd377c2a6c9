"""Queries over the text tables: each takes (spark, folder) and runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm import byte_bpe, collocations, html_text, language_id, ngram_join, periodic_runs, phrase_index, piece_codec, quality_neighbours, quality_rules, substring_dedup, token_counts

_SPACES = " \t\n\x0b\f\r"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    """Lower-case hex digest of a text's UTF-8 bytes; a null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses as repeats of earlier text, and a digest of the words kept."""
    out = substring_dedup.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=20)
    words = F.regexp_replace(F.btrim("document.text", F.lit(_SPACES)), r"[\x20\x09-\x0D]+", " ")
    return out.select("document.doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document quotes, the words under them, and whether they contaminate it.

    A document is contaminated when at least a twentieth of its words lie in benchmark passages.
    """
    found = phrase_index.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13)
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(listed).alias("items_sha256"), phrase_index.contaminated().alias("contaminated"))


def piece_model() -> str:
    """The BPE model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's piece ids, and a digest of the text that they decode to."""
    docs = _table(spark, folder, "documents")
    ids = docs.select("doc_id", piece_codec.encode_text(spark, F.col("text"), piece_model()).alias("ids"))
    back = ids.withColumn("back", piece_codec.decode_ids(spark, F.col("ids"), piece_model()))
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(F.array_join("ids", " ")).alias("ids_sha256"),
                       _sha256(F.col("back")).alias("decoded_sha256"))


def byte_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and a digest of the text that they decode to."""
    docs = _table(spark, folder, "documents")
    table = byte_bpe.learn_words(docs.select("text"), byte_vocabulary())
    ids = docs.select("doc_id", byte_bpe.encode_text(F.col("text"), table).alias("ids"))
    back = ids.withColumn("back", byte_bpe.decode_ids(F.col("ids"), table))
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(F.array_join("ids", ",")).alias("ids_sha256"),
                       _sha256(F.col("back")).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two to four words in each language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, folder, "documents"), longest=4, least=30, top=2000, covered_percent=80)


def periodic_passages(docs: DataFrame) -> DataFrame:
    """How often each document goes round in circles: its longest periodic run, and digests of all runs and of the words kept."""
    found = docs.select("doc_id", periodic_runs.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    run = found.withColumn("run", longest)
    return run.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("run.col2")).alias("start"), F.col("run.length"),
                      (-F.col("run.col3")).alias("period"), F.expr("1000 * run.length div -run.col3").alias("exponent_milli"),
                      _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("text")).alias("collapsed_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text, whether it fails the base limits, and whether all rules keep it."""
    docs, rules = _table(spark, folder, "documents"), quality_rules.STYLE_RULES
    order = quality_rules.cascade_order(docs, rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = {m.__name__: m(text) for m in (quality_rules.n_words, quality_rules.word_chars, quality_rules.n_symbols,
                                              quality_rules.n_dup_lines, quality_rules.n_repeat_words)}
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = docs.select("doc_id", "text", *[m.alias(name) for name, m in measures.items()]).withColumn("base_failed", failed)
    kept = F.when(F.col("base_failed"), False).otherwise(quality_rules.passes(F.col("text"), rules, order))
    return measured.select("doc_id", *measures, "base_failed", kept.alias("kept"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, at three quarters of shared five-word shingles."""
    return ngram_join.group_near_copies(_table(spark, folder, "documents"), percent=75, n=5)


def _held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the texts that aren't held out."""
    docs = _table(spark, folder, "documents")
    counts = language_id.count_languages(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language_id.predict_language(F.col("text"), counts).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labels of documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = quality_neighbours.fit_quality(docs, _table(spark, folder, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_neighbours.score_quality(F.col("text"), model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary, and its characters for each token."""
    docs = _table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                          token_counts.count_tokens(spark, F.col("text"), piece_model()).alias("n_tokens"))
    return counted.withColumn("chars_per_token", F.col("n_chars") / F.nullif("n_tokens", F.lit(0)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
