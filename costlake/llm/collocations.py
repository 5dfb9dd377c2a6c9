"""Finds phrases whose words belong together more than their parts' frequencies explain.

Phrases are counted from one word up; a longer phrase is only counted where both phrases one word shorter
are frequent, since it can't occur more often than they do. The counts that remain are small streams, kept
in two orders: by a phrase's first words and by its last words. Merging each stream with the phrases that
begin or end so gives the counts of both parts of every cut and of every phrase's longer neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlake.llm.word_hashes import Words, hash_windows, hash_words, mix, parts, split_words
from costlake.session import new_run_dir

#: Bytes that end a piece of text: no phrase goes across them. Words are separated by these, spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Frequent phrases are remembered in so many bits. More phrases blur the filter, which costs time but loses none.
FILTER_BITS = 1 << 26
_SLICE_BYTES = 3_000_000
_ROWS = 100_000
_PARTS = 64


class _Phrases:
    """All words of some texts, and a key for each run of n words of one piece and language."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.words: Words = split_words(texts, PIECE_ENDS + b" \t", lower=True)
        table = np.zeros(256, bool)
        table[list(PIECE_ENDS)] = True
        ends = np.concatenate([[0], np.cumsum(table[self.words.data], dtype=np.int32)])
        count = self.words.counts()
        self.piece = ends[self.words.starts] + np.repeat(np.arange(len(count)), count)
        which = pc.fill_null(langs, "und").dictionary_encode()
        self.langs = which.dictionary
        seeds = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in self.langs.to_pylist()]
        self.lang = np.repeat(which.indices.to_numpy(), count)
        self.seed = np.array(seeds, np.uint64)
        self.hashes = hash_words(self.words)

    def keys(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys by first word, and whether the n words from there are a phrase."""
        keys = hash_windows(self.hashes, n)
        if not len(keys):
            return keys, np.zeros(0, bool)
        return mix(keys ^ self.seed[self.lang[: len(keys)]]), self.piece[n - 1 :] == self.piece[: len(keys)]

    def texts(self, first: np.ndarray, n: int) -> pa.Array:
        """The phrases of n words from each given word, joined by single spaces."""
        starts = self.words.starts[first[:, None] + np.arange(n)].ravel()
        sizes = self.words.ends[first[:, None] + np.arange(n)].ravel() - starts
        at = np.concatenate([[0], np.cumsum(sizes + 1)])
        place = np.arange(at[-1]) - np.repeat(at[:-1] - starts, sizes + 1)
        data = self.words.data[np.minimum(place, len(self.words.data) - 1)]
        data[at[1:] - 1] = 0x20
        # Each phrase leaves out the space after its last word.
        keep = np.ones(len(data), bool)
        keep[at[n::n] - 1] = False
        offsets = (at[::n] - np.arange(len(first) + 1)).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[keep])))


def _seen(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(FILTER_BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _frequent_bits(frequent: DataFrame, n: int) -> np.ndarray:
    """A bit set of fixed size with the keys of all phrases of n words in a table."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _Phrases(batch.column("lang"), batch.column("phrase"))
            at = phrases.keys(n)[0][phrases.words.offsets[:-1]] % np.uint64(FILTER_BITS) if batch.num_rows else np.zeros(0, np.uint64)
            bit = np.uint64(1) << (at & np.uint64(63))
            yield pa.record_batch([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))], ["slot", "bits"])

    found = frequent.select("lang", "phrase").mapInArrow(slots, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _count(docs: DataFrame, n: int, shorter: np.ndarray | None) -> DataFrame:
    """Occurrences of each phrase of n words by language, leaving out some with rare parts."""
    shared = None if shorter is None else docs.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            for a, b in parts(sizes.astype(np.int64), _SLICE_BYTES):
                phrases = _Phrases(batch.column("lang")[a:b], batch.column("text")[a:b])
                keys, whole = phrases.keys(n)
                if shared is not None and len(keys):
                    known = _seen(shared.value, phrases.keys(n - 1)[0])
                    whole &= known[:-1] & known[1:]
                places = np.flatnonzero(whole)
                _, first, times = np.unique(keys[places], return_index=True, return_counts=True)
                first = places[first]
                for k in range(0, len(first), _ROWS):
                    some = first[k : k + _ROWS]
                    yield pa.record_batch([phrases.langs.take(pa.array(phrases.lang[some])), phrases.texts(some, n), pa.array(times[k : k + _ROWS])],
                                          ["lang", "phrase", "f"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to `longest` words that occur at least `least` times, and the number of words, by language."""
    spark, frequent, bits = docs.sparkSession, [], None
    for n in range(1, longest + 1):
        path = new_run_dir(spark, f"phrases-{n}")
        counts = _count(docs, n, bits)
        (counts if n == 1 else counts.where(F.col("f") >= least)).write.parquet(path)
        stored = spark.read.schema("lang string, phrase string, f long").parquet(path)
        if n == 1:
            totals = stored.groupBy("lang").agg(F.sum("f").alias("n"))
        frequent.append(stored.where(F.col("f") >= least).withColumn("words", F.lit(n)))
        if n < longest:
            bits = _frequent_bits(frequent[-1], n)
    counts = frequent[0]
    for more in frequent[1:]:
        counts = counts.unionByName(more)
    return counts, totals


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The best phrases of 2 to `longest` words in each language, from documents with columns lang and text.

    Letters A-Z are lower-cased, and phrases don't go across punctuation or line ends. A phrase that occurs
    a times, and whose parts before and after a cut occur l and r times, scores 2000000 * a / (l + r) there,
    rounded down; its worst cut counts. Phrases that mostly occur inside one longer phrase are left out.
    Gives lang, rank, phrase, a, l, r, n (words of the language) and score. A null language is `und`; null
    and empty texts count nothing, repeated rows count as often as they occur; no text gives no rows.
    """
    counts, totals = count_phrases(docs, longest, least)
    cuts = counts.where("words > 1").withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', cut)")).withColumn("tail", F.expr("substring_index(phrase, ' ', cut - words)"))
    # In the order of first words, a phrase meets its beginnings; in the order of last words, its endings.
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    heads = part.select("lang", F.col("part").alias("head"), F.col("part_f").alias("l"))
    tails = part.select("lang", F.col("part").alias("tail"), F.col("part_f").alias("r"))
    merged = cuts.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])
    score = F.expr("cast(2000000 * cast(f as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)")
    best = merged.groupBy("lang", "phrase", F.col("f").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    # Of all longer phrases around one, the most frequent are one word longer.
    longer = cuts.where("cut = words - 1").select("lang", F.col("head").alias("phrase"), "f").unionByName(
        cuts.where("cut = 1").select("lang", F.col("tail").alias("phrase"), "f")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    alone = best.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer").cast("decimal(20,0)") < covered_percent * F.col("a").cast("decimal(20,0)"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = alone.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    # A language's best are among the best of its parts, so no task ranks a whole language.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))).orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
