"""Finds passages of a set of items in a corpus through a positional inverted index.

Each task turns its texts into an index segment: for every word that occurs in the items, the
places of that word in the segment. The segments are stored as a table. Word counts over the whole
table give every window of the items an order from its rarest word to its commonest. The search
takes the places of the rarest word, shifted back by the word's offset in the window, and keeps
those at which each further word also occurs, until none or only whole matches are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm.word_hashes import ASCII_PUNCTUATION, hash_words, split_words
from costlake.session import new_run_dir

_SEGMENT_BYTES = 16_000_000
_POSTINGS = "segment long, word long, places array<int>, ids array<{id}>, keys array<long>, n long"


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, id_column: str = "doc_id",
                  item_column: str = "item_id", text_column: str = "text", block_chars: int = 20_000_000) -> DataFrame:
    """Documents with the item passages they hold: (id, n_words, n_hit, items, passages), one row for each document.

    A passage is a window of consecutive item words, or a whole item with fewer words. Words are
    runs of digits, letters and other non-ASCII characters, with A-Z read as a-z. `passages` has
    the places found as (item, start, end, exact), neighbours joined; start and end count words
    from 0, end excluded. `n_hit` counts the words inside them. With a slop, each word may also lie
    that many places from where the phrase has it; such proximity matches are not exact.

    Null and empty texts have no words and match nothing; neither do such items. Repeated rows of
    documents each get a row. Ids may be of any type. Items with a null id hit words but aren't listed.
    With no items, all documents are returned without a hit.

    Items are a query set that tasks hold in memory; above block_chars characters they are searched
    in several blocks, each with its own index.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("key"))
    items = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    if blocks > 1:
        # Each index reads the documents anew, maybe in other parts and another order; stored keys stay the same.
        path = new_run_dir(docs.sparkSession, "keyed-documents")
        docs.write.parquet(path)
        docs = docs.sparkSession.read.schema(docs.schema).parquet(path)
    rows, found = None, None
    for block in range(blocks):
        queries = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        windows = _Windows(queries, window)
        index = _index(docs, windows.vocabulary, window + 2 * slop)
        counts = dict(index.where("word IS NOT NULL").groupBy("word").agg(F.sum("n")).collect())
        windows.sort(counts)
        matches = _search(index, windows, slop, items.schema["item"].dataType.simpleString())
        found = matches if found is None else found.unionByName(matches)
        if rows is None:
            rows = index.where("word IS NULL").select(F.explode(F.arrays_zip("keys", "ids", "places")).alias("of"))
            rows = rows.select(F.col("of.keys").alias("key"), F.col("of.ids").alias(id_column), F.col("of.places").cast("long").alias("n_words"))
    spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n")), lambda a, s: F.struct(
        F.greatest(a.until, s.end).alias("until"), (a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.until))).alias("n")), lambda a: a.n)
    found = found.groupBy("key").agg(
        spans.alias("spans"), F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_list(F.struct("item", "start", "end", "exact"))).alias("passages"))
    none = lambda name: F.coalesce(F.col(name), F.array()).alias(name)
    return (rows.join(found.withColumn("n_hit", covered), "key", "left")
            .select(id_column, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), none("items"), none("passages")))


class _Windows:
    """All windows of the items, as rows of vocabulary numbers with the offset of each word."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"], ASCII_PUNCTUATION, lower=True)
        self.vocabulary, number = np.unique(hash_words(words), return_inverse=True)
        numbers = items["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        numbers = pa.concat_arrays(numbers.chunks) if isinstance(numbers, pa.ChunkedArray) else numbers
        self.ids, self.item, rows = numbers.dictionary, [], []
        for item, a, b in zip(numbers.indices.to_pylist(), words.offsets[:-1], words.offsets[1:]):
            own = [number[i : min(i + window, b)] for i in range(a, max(b - window, a) + 1)] if b > a else []
            rows += own
            self.item += [item] * len(own)
        self.size = np.array([len(r) for r in rows], np.int64)
        self.words = np.full((len(rows), window), -1, np.int64)
        for i, row in enumerate(rows):
            self.words[i, : len(row)] = row
        self.offsets = np.tile(np.arange(window), (len(rows), 1))

    def sort(self, counts: dict[int, int]) -> None:
        """Puts the rarest word of each window first, and padding last."""
        of = np.array([counts.get(w, 0) for w in self.vocabulary.view(np.int64).tolist()] + [np.iinfo(np.int64).max])
        order = np.argsort(of[self.words], axis=1, kind="stable")
        self.words = np.take_along_axis(self.words, order, 1)
        self.offsets = np.take_along_axis(self.offsets, order, 1)


def _index(docs: DataFrame, vocabulary: np.ndarray, gap: int) -> DataFrame:
    """Stores and returns the index: a row for each segment and word, and one without a word for its documents."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, held, size = TaskContext.get().partitionId() << 24, [], 0
        for batch in batches:
            # A batch may hold many long texts, so it is cut by size too.
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.searchsorted(sizes, np.arange(_SEGMENT_BYTES, int(sizes[-1]) if len(sizes) else 0, _SEGMENT_BYTES))
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                held.append(batch.slice(a, b - a))
                size += held[-1].nbytes
                if size >= _SEGMENT_BYTES:
                    yield _segment(pa.Table.from_batches(held), segment, vocabulary, gap)
                    segment, held, size = segment + 1, [], 0
        if held:
            yield _segment(pa.Table.from_batches(held), segment, vocabulary, gap)

    path, schema = new_run_dir(docs.sparkSession, "postings"), _POSTINGS.format(id=docs.schema["id"].dataType.simpleString())
    docs.mapInArrow(postings, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _segment(table: pa.Table, segment: int, vocabulary: np.ndarray, gap: int) -> pa.RecordBatch:
    words = split_words(table["text"], ASCII_PUNCTUATION, lower=True)
    hashes = hash_words(words)
    number = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    at = np.flatnonzero(vocabulary[number] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
    number = number[at]
    # A gap after each text keeps phrases from running into the next one.
    places = at + gap * (np.searchsorted(words.offsets, at, "right") - 1)
    order = np.argsort(number.astype(np.uint16) if len(vocabulary) < 1 << 16 else number, kind="stable")
    number, places = number[order], places[order]
    begins = np.flatnonzero(np.diff(number, prepend=-1))
    ends = np.append(begins, len(places)).astype(np.int32)
    n = len(begins)
    offsets = np.append(ends, len(places) + len(table)).astype(np.int32)
    of_documents = pa.array(np.append(np.zeros(n + 1), len(table)).astype(np.int32))
    ids, keys = (pa.ListArray.from_arrays(of_documents, pa.concat_arrays(table[name].chunks)) for name in ("id", "key"))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, segment)),
        pa.concat_arrays([pa.array(vocabulary[number[begins]].view(np.int64)), pa.array([None], pa.int64())]),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([places, words.counts()]).astype(np.int32))),
        ids,
        keys,
        pa.array(np.diff(offsets).astype(np.int64)),
    ], ["segment", "word", "places", "ids", "keys", "n"])


def _search(index: DataFrame, windows: _Windows, slop: int, item_type: str) -> DataFrame:
    """Passages of each segment as (key, item, start, end, exact), with the key of the document."""
    schema = f"key long, item {item_type}, start int, end int, exact boolean"
    gap = windows.words.shape[1] + 2 * slop

    def search(table: pa.Table) -> pa.Table:
        documents = pc.index(pc.is_null(table["word"]), True).as_py()
        lists = table["places"].combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
        flat, at = lists.values.to_numpy(), lists.offsets.to_numpy()
        numbers = np.searchsorted(windows.vocabulary, pc.fill_null(table["word"], 0).to_numpy().view(np.uint64))
        places = {int(v): flat[at[i] : at[i + 1]] for i, v in enumerate(numbers) if i != documents}
        counts = flat[at[documents] : at[documents + 1]].astype(np.int64)
        begins = np.cumsum(counts + gap) - counts - gap
        here = np.zeros(len(windows.vocabulary) + 1, bool)
        here[list(places)] = True
        here[-1] = True
        found = []
        for w in np.flatnonzero(here[windows.words].all(axis=1)):
            starts, exact = None, None
            for v, offset in zip(windows.words[w, : windows.size[w]].tolist(), windows.offsets[w].tolist()):
                if starts is None:
                    starts = places[v] - offset
                    exact = np.ones(len(starts), bool)
                    continue
                far = _distance(places[v], starts + offset)
                near = far <= slop
                starts, exact = starts[near], exact[near] & (far[near] == 0)
                if not len(starts):
                    break
            if len(starts):
                found.append((np.full(len(starts), w), starts, exact))
        if not found:
            return pa.table({c: pa.array([], t) for c, t in zip(("key", "item", "start", "end", "exact"),
                             (pa.int64(), windows.ids.type, pa.int32(), pa.int32(), pa.bool_()))})
        which, starts, exact = (np.concatenate(x) for x in zip(*found))
        ends = starts + windows.size[which]
        row = np.searchsorted(begins, starts + windows.offsets[which, 0], "right") - 1
        starts, ends = np.maximum(starts - begins[row], 0), np.minimum(ends - begins[row], counts[row])
        keys = table["keys"][documents].values.to_numpy()
        return _joined(keys, row, windows.ids, np.array(windows.item)[which], starts, ends, exact)

    return index.groupBy("segment").applyInArrow(search, schema)


def _distance(places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How far the nearest of the sorted places is from each wanted one."""
    after = np.searchsorted(places, wanted)
    right = np.abs(places[np.minimum(after, len(places) - 1)] - wanted)
    return np.minimum(right, np.abs(places[np.maximum(after - 1, 0)] - wanted))


def _joined(keys: np.ndarray, row, items: pa.Array, item, starts, ends, exact) -> pa.Table:
    """Matches of one document, item and kind that touch become one passage."""
    order = np.lexsort((starts, exact, item, row))
    row, item, starts, ends, exact = (x[order] for x in (row, item, starts, ends, exact))
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(row)) - 1
    return pa.table({"key": pa.array(keys[row[first]]),
                     "item": items.take(pa.array(item[first])), "start": pa.array(starts[first].astype(np.int32)),
                     "end": pa.array(ends[last].astype(np.int32)), "exact": pa.array(exact[first])})


def contaminated() -> Column:
    """Whether the passages found in a document make up a twentieth of its words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, text_column: str = "text") -> DataFrame:
    """The rows whose text isn't contaminated by the items, with all their columns.

    Each row is judged by its own text alone. So rows that share an id, or have none, stay or go by
    themselves, and repeated rows stay or go together. Null and empty texts stay.
    """
    key = F.xxhash64(F.col(text_column))
    texts = docs.select(key.alias("text_key"), F.col(text_column).alias("text"))
    found = find_passages(texts, items, window, id_column="text_key").where(contaminated()).select("text_key").distinct()
    return docs.join(found, key == found["text_key"], "left_anti")
