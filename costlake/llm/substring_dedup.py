"""Removes passages that repeat text found earlier in the corpus, down to a window of words.

A window of `window` words repeats when the same words in the same order start earlier: in a row
with a smaller id, or earlier in the same row. Every word under a repeating window is cut.

Hashing every window of every text would move the whole corpus several times over. Instead each
text is anchored: short windows are hashed only at positions whose remainder modulo a period lies
in a difference cover. For any two positions some common shift puts both on the cover, so any two
equal windows share an aligned anchor. Only windows around anchors seen twice are then compared in
full length, and the first place of each decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.word_hashes import hash_windows, hash_words, split_words, window_starts

#: Difference covers by period: every difference modulo the period is that of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def _period(window: int) -> int:
    """The longest period that leaves anchors a third of the window's length."""
    return max(p for p in COVERS if p == 1 or 3 * p <= 2 * window)


def _in_order(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table, sort_keys=[("id", "ascending"), ("text", "ascending")]))


def _anchors(words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the anchors of a batch, and their hashes."""
    period = _period(window)
    length = window - period + 1
    values = hash_windows(hashes, length)
    starts = np.flatnonzero(window_starts(words.offsets, length))
    begin = words.offsets[np.searchsorted(words.offsets, starts, "right") - 1]
    on_cover = np.zeros(period, bool)
    on_cover[list(COVERS[period])] = True
    starts = starts[on_cover[(starts - begin) % period]]
    return starts, values[starts]


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _sorted_hashes(table: pa.Table) -> np.ndarray:
    return np.sort(table["hash"].to_numpy().view(np.uint64))


def cut_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text",
                bucket_chars: int = 8_000_000) -> DataFrame:
    """Cuts repeated passages; returns (document, n_words, n_removed), one row for each input row.

    `document` is a struct of all input columns under their own names, its text without the words
    cut; text between kept words stays as it was. Words are runs of characters other than space
    and tab to carriage return.

    A null text has no words and stays null. A text shorter than the window loses nothing. Rows
    that share an id count as one document, in the order of their texts, so of repeated rows one
    keeps its text. Rows with a null id are returned unchanged and don't count as earlier text.
    An empty table gives an empty result. Ids are whole numbers, since their order decides what is earlier.

    Texts meet in buckets of about bucket_chars characters, chosen by a hash of the id. Between
    buckets only hashes travel, each at most once from a bucket, so a passage that every document
    holds costs one row for each bucket.
    """
    total = docs.agg(F.sum(F.length(text_column))).first()[0] or 0
    buckets = F.lit(total // bucket_chars + 1)
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(
        F.pmod(F.xxhash64(F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text))), buckets).alias("bucket"),
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column]).alias("rest"))

    def anchors(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        words = split_words(table.filter(pc.is_valid(table["id"]))["text"])
        values, counts = np.unique(_anchors(words, hash_words(words), window)[1], return_counts=True)
        return pa.table({"hash": _longs(values), "bucket": pa.array(np.full(len(values), bucket)), "twice": pa.array(counts > 1)})

    def windows(table: pa.Table, repeated: pa.Table) -> pa.Table:
        table = _in_order(table.filter(pc.is_valid(table["id"])))
        words = split_words(table["text"])
        hashes = hash_words(words)
        starts, values = _anchors(words, hashes, window)
        starts = starts[_member(values, _sorted_hashes(repeated))]
        near = np.zeros(len(hashes) + 2, np.int32)
        np.add.at(near, np.maximum(starts - _period(window) + 1, 0), 1)
        np.add.at(near, starts + 1, -1)
        inside = window_starts(words.offsets, window)
        places = np.flatnonzero(inside & (np.cumsum(near)[: len(inside)] > 0))
        values, first = np.unique(hash_windows(hashes, window)[places], return_index=True)
        first = np.searchsorted(words.offsets, places[first], "right") - 1
        return pa.table({"hash": _longs(values), "id": pa.array(table["id"].to_numpy()[first].astype(np.int64))})

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        without = table.filter(pc.is_null(table["id"]))
        table = _in_order(table.filter(pc.is_valid(table["id"])))
        words = split_words(table["text"])
        inside = np.flatnonzero(window_starts(words.offsets, window))
        values = hash_windows(hash_words(words), window)[inside]
        again = np.ones(len(values), bool)
        again[np.unique(values, return_index=True)[1]] = False
        starts = inside[again | _member(values, _sorted_hashes(earlier))]
        under = np.zeros(len(words.starts) + 1, np.int32)
        np.add.at(under, starts, 1)
        np.add.at(under, starts + window, -1)
        gone = np.cumsum(under[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
        return pa.concat_tables([
            _result(table, _without(table["text"], words, gone), words.counts(), removed),
            _result(without, without["text"], split_words(without["text"]).counts(), np.zeros(len(without), np.int64))])

    def _result(table: pa.Table, text, n_words: np.ndarray, n_removed: np.ndarray) -> pa.Table:
        rest = table["rest"].combine_chunks()
        rest = rest if isinstance(rest, pa.Array) else pa.concat_arrays(rest.chunks)
        text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
        fields = {f.name: rest.field(i) for i, f in enumerate(rest.type)} | {text_column: text}
        return pa.table({"document": pa.StructArray.from_arrays([fields[c] for c in names], names),
                         "n_words": pa.array(n_words.astype(np.int64)), "n_removed": pa.array(n_removed.astype(np.int64))})

    names = docs.columns
    by_bucket = keyed.groupBy("bucket")
    same = Window.partitionBy("hash")
    repeated = (by_bucket.applyInArrow(anchors, "hash long, bucket long, twice boolean")
                .withColumn("n", F.count(F.lit(1)).over(same))
                .where("n > 1 OR twice").select("bucket", "hash"))
    earlier = (by_bucket.cogroup(repeated.groupBy("bucket")).applyInArrow(windows, "hash long, id long")
               .withColumn("first", F.min("id").over(same)).where("id > first")
               .select(F.pmod(F.xxhash64("id"), buckets).alias("bucket"), "hash"))
    kept = T.StructType([T.StructField("document", T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema])),
                         T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return by_bucket.cogroup(earlier.groupBy("bucket")).applyInArrow(cut, kept)


def _without(column: pa.ChunkedArray, words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked, each cut up to where the next word or the text ends."""
    column = column.combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    if not gone.any():
        return column
    last = words.offsets[1:][words.counts() > 0] - 1
    until = np.append(words.starts[1:], 0)
    until[last] = words.text_offsets[1:][words.counts() > 0]
    edges = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(edges, words.starts[gone], 1)
    np.add.at(edges, until[gone], -1)
    keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.text_offsets]
    text = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep]))
    return pc.if_else(pc.is_valid(column), text.cast(column.type), pa.scalar(None, column.type))
