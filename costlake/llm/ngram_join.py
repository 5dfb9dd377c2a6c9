"""Groups documents whose sets of word n-grams are nearly equal, by an exact similarity join.

Every document's n-grams are put in one order, from those rare in the corpus to common ones. Two
sets that reach the similarity must share an n-gram within the first part of that order, so only
those prefixes are joined. Documents that meet there are compared in cells, first by short profiles that
tell how each set spreads over hash bins; only documents with a partner of like length and profile
bring their whole sets. There the place of the first shared n-gram drops more pairs, and the rest
is verified. A pair whose documents are already in one group needs no
further look, so large groups of near copies give few links, not all pairs.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.components import connected_components
from costlake.llm.word_hashes import hash_windows, hash_words, mix, spans, split_words, text_parts, window_starts
from costlake.llm.worker_memory import give_back
from costlake.session import new_run_dir

_CELLS = 1 << 20
_SLICES = 64
_BINS = 512
_SLICE_ROWS = 1500
_SLICE_BYTES = 1_000_000
#: Most documents of one hot n-gram that meet in a task come from two chunks of about this size.
_CHUNK = 1000


def group_near_copies(docs: DataFrame, percent: int = 75, n: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near copies as (id, n_shingles, component_id), one row for each document.

    Words are runs of characters other than space and tab to carriage return, with A-Z read as a-z.
    A document's set holds its distinct windows of n words, or all its words as one if there are
    fewer. Two documents link when their sets share at least `percent` % of their union;
    component_id is the smallest id that a chain of links reaches, the document's own included.

    Null and empty texts have an empty set and link with nothing. Repeated rows each get a row with
    the same component. A row with a null id links with nothing and has no component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # What this computes is kept in files, so no later job needs the shuffles behind it.
    with _little_held(docs.sparkSession):
        classes = _frequency_classes(docs, n)
        rows, roots = _roots(docs, percent, n, classes)
    rooted = rows.drop("profile").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component"))
    found = rooted.join(least, "root", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))


def _roots(docs: DataFrame, percent: int, n: int, classes: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The documents (id, node, n_shingles, profile) and the root of each node that has links."""
    spark = docs.sparkSession

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = _Sets(part["text"], n, classes)
            node = pa.array(sets.nodes().view(np.int64), mask=sets.sizes == 0)
            yield _batch(id=part["id"], node=node, n_shingles=sets.sizes, profile=sets.profiles())

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for part in _parts(batches):
            sets = _Sets(part.filter(pc.is_valid(part["id"]))["text"], n, classes)
            nodes = sets.nodes()
            new = np.zeros(len(nodes), bool)
            new[np.unique(nodes, return_index=True)[1]] = True
            new &= ~np.isin(nodes, seen)
            seen = np.concatenate([seen, nodes[new]])
            first = sets.places() < np.repeat(np.where(new, _prefix(sets.sizes, percent), 0), sets.sizes)
            yield _batch(gram=sets.grams[first].view(np.int64), node=np.repeat(nodes, sets.sizes)[first].view(np.int64))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = _Sets(part["text"], n, classes)
            grams = pa.ListArray.from_arrays(pa.array(sets.offsets.astype(np.int32)), pa.array(sets.grams.view(np.int64)))
            yield _batch(node=sets.nodes().view(np.int64), grams=grams)

    path, schema = new_run_dir(spark, "shingle-sets"), "id long, node long, n_shingles long, profile binary"
    docs.mapInArrow(members, schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    one = rows.where("id IS NOT NULL AND node IS NOT NULL").groupBy("node").agg(F.min_by(F.struct("id", "n_shingles", "profile"), "id").alias("of"))

    same = Window.partitionBy("gram")
    met = (docs.mapInArrow(prefixes, "gram long, node long")
           .select("node", F.min("node").over(same).alias("hub"), F.max("node").over(same).alias("last"))
           .where("hub < last").select("hub", "node").distinct().checkpoint())
    near = (_cells(met).join(one, "node").select("cell", "i", "j", "side", "node", "of.*").groupBy("cell", "i", "j")
            .applyInArrow(lambda table: _near(table, percent), "cell long, i int, j int, side int, node long, id long").checkpoint())
    sets = docs.join(near.select("id").distinct(), "id", "left_semi").mapInArrow(whole, "node long, grams array<long>")
    links = (near.drop("id").join(sets, "node").groupBy("cell", "i", "j")
             .applyInArrow(lambda table: _link(table, percent), "a long, b long"))
    return rows, connected_components(links)


def _prefix(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams from the start of the order a set must show to meet every set similar to it."""
    return np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)


def _batch(**columns) -> pa.RecordBatch:
    arrays = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()]
    arrays = [pa.concat_arrays(a.chunks) if isinstance(a, pa.ChunkedArray) else a for a in arrays]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches in parts small enough for the arrays that are built from them."""
    for batch in batches:
        for a, b in text_parts(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
            yield pa.Table.from_batches([batch.slice(a, b - a)])
        give_back()


def _shingles(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, repeated ones too, and the number for each text."""
    words = split_words(texts, lower=True)
    hashes, counts = hash_words(words), words.counts()
    values = hash_windows(hashes, n)[window_starts(words.offsets, n)]
    sizes = np.maximum(counts - n + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if not len(short):
        return values, sizes
    whole = np.array([hash_windows(hashes[words.offsets[t] : words.offsets[t + 1]], int(counts[t]))[0] for t in short], np.uint64)
    at = np.cumsum(sizes)[short]
    sizes[short] = 1
    return np.insert(values, at, mix(whole + counts[short].astype(np.uint64))), sizes


class _Sets:
    """The distinct n-grams of each text, rare ones first: the top byte is the frequency class."""

    def __init__(self, texts: pa.ChunkedArray, n: int, classes: np.ndarray):
        values, sizes = _shingles(texts, n)
        grams = (classes[values >> np.uint64(44)].astype(np.uint64) << np.uint64(56)) | (values & np.uint64((1 << 56) - 1))
        ends = np.cumsum(sizes)
        for a, b in zip(ends - sizes, ends):
            grams[a:b].sort()
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        new[(ends - sizes)[sizes > 0]] = True
        self.grams = grams[new]
        self.offsets = np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])]
        self.sizes = np.diff(self.offsets)

    def nodes(self) -> np.ndarray:
        """A hash that stands for the whole set."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.grams))])
        return mix(sums[self.offsets[1:]] - sums[self.offsets[:-1]] + self.sizes.astype(np.uint64))

    def profiles(self) -> pa.Array:
        """How many n-grams of each set fall in each of the bins, up to 255, as bytes."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        counts = np.bincount(owner * _BINS + (self.grams % np.uint64(_BINS)).astype(np.int64), minlength=len(self.sizes) * _BINS)
        data = np.minimum(counts, 255).astype(np.uint8)
        return pa.Array.from_buffers(pa.binary(_BINS), len(self.sizes), [None, pa.py_buffer(data)]).cast(pa.binary())

    def places(self) -> np.ndarray:
        return np.arange(len(self.grams)) - np.repeat(self.offsets[:-1], self.sizes)


def _frequency_classes(docs: DataFrame, n: int) -> np.ndarray:
    """For each hash cell of n-grams, how frequent its n-grams are in the corpus, as a logarithm of one byte.

    All n-grams of all documents are counted, in a table of fixed size. The class only orders
    n-grams, so cells that hold several of them cost time at most, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.int64)
        for part in _parts(batches):
            counts += np.bincount((_shingles(part["text"], n)[0] >> np.uint64(44)).astype(np.int64), minlength=_CELLS)
        yield table(counts.reshape(_SLICES, -1), np.arange(_SLICES), np.full(_SLICES, TaskContext.get().partitionId() % 64))

    def table(counts: np.ndarray, slices: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
        offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1])
        return _batch(slice=slices.astype(np.int32), shard=shard.astype(np.int32), counts=pa.ListArray.from_arrays(offsets, pa.array(counts.ravel())))

    def total(group: pa.Table) -> pa.Table:
        counts = sum(c.values.to_numpy().reshape(len(c), -1).sum(0) if not c.offset else c.flatten().to_numpy().reshape(len(c), -1).sum(0)
                     for c in group["counts"].chunks)
        return pa.Table.from_batches([table(counts[None, :], group["slice"].to_numpy()[:1], np.zeros(1))])

    schema = "slice int, shard int, counts array<long>"
    counted = docs.select("text").mapInArrow(count, schema)
    counted = counted.groupBy("slice", "shard").applyInArrow(total, schema).groupBy("slice").applyInArrow(total, schema)
    counts = np.zeros((_SLICES, _CELLS // _SLICES), np.int64)
    for row in counted.toLocalIterator():
        counts[row["slice"]] = row["counts"]
    return np.minimum(8 * np.log2(1 + counts.ravel()), 255).astype(np.uint8)


def _cells(met: DataFrame) -> DataFrame:
    """Where documents are compared: (cell, i, j, node, side).

    Small groups around a shared n-gram lie in common cells; a large one is dealt in chunks, and
    each pair of chunks has its own cell, so no task holds the whole group.
    """
    total = met.count()
    sizes = met.groupBy("hub").agg(F.ceil(F.count("*") / _CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    dealt = met.join(sizes, "hub").withColumn("side", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    cell = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("hub"), F.lit(total // _CHUNK + 1))).otherwise(F.col("hub"))
    return dealt.select(cell.alias("cell"), F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "node", "side").distinct()


def _least(total, percent: int):
    """The overlap that two sets need for the similarity, from the sum of their sizes."""
    return -(-percent * total // (100 + percent))


def _near(table: pa.Table, percent: int) -> pa.Table:
    """The documents of one cell that have a partner there of fitting length and profile."""
    table = table.take(pc.sort_indices(table["n_shingles"]))
    sizes, side = table["n_shingles"].to_numpy(), table["side"].to_numpy()
    across = table["i"][0].as_py() != table["j"][0].as_py()
    profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, _BINS).astype(np.int16)
    paired = np.zeros(len(sizes), bool)
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for x, end in enumerate(ends):
        y = np.arange(x + 1, end)
        if paired[x]:
            y = y[~paired[y]]
        if across:
            y = y[side[y] != side[x]]
        # Sets that spread differently over the bins differ in at least as many n-grams.
        apart = np.abs(profiles[y] - profiles[x]).sum(1, dtype=np.int32)
        both = sizes[y] + sizes[x]
        y = y[apart <= both - 2 * _least(both, percent)]
        if len(y):
            paired[y] = paired[x] = True
    return table.filter(pa.array(paired)).select(["cell", "i", "j", "side", "node", "id"])


def _link(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the similar documents of one cell into groups."""
    node, side = table["node"].to_numpy(), table["side"].to_numpy()
    across = table["i"][0].as_py() != table["j"][0].as_py()
    lists = table["grams"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    grams = lists.flatten().to_numpy().view(np.uint64)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(node)), sizes)
    place = np.arange(len(grams)) - begins[owner]
    postings = np.flatnonzero(place < _prefix(sizes, percent)[owner])
    postings = postings[np.argsort(grams[postings], kind="stable")]
    edge = np.flatnonzero(np.concatenate([[True], np.diff(grams[postings]) != 0, [True]])[: len(postings) + 1])
    count, start = np.repeat(np.diff(edge), np.diff(edge)), np.repeat(edge[:-1], np.diff(edge))
    first, start, count = postings[count > 1], start[count > 1], count[count > 1]
    by_doc = np.lexsort((place[first], owner[first]))
    first, start, count = first[by_doc], start[by_doc], count[by_doc]
    bounds = np.searchsorted(owner[first], np.arange(len(node) + 1))
    group = np.arange(len(node))
    done = np.zeros(len(node), bool)
    links = []
    # Documents that share most come first: they join the largest groups and spare later pairs.
    for x in np.argsort(-np.diff(bounds), kind="stable"):
        a, b = bounds[x], bounds[x + 1]
        done[x] = True
        if a == b:
            continue
        at = postings[spans(start[a:b], count[a:b])]
        x_place = np.repeat(place[first[a:b]], count[a:b])
        y = owner[at]
        fit = ~done[y] & (group[y] != group[x]) & ((side[y] != side[x]) if across else True)
        y, at, x_place = y[fit], at[fit], x_place[fit]
        y, earliest = np.unique(y, return_index=True)
        both = sizes[x] + sizes[y]
        least = _least(both, percent)
        # Length and position: what lies beyond the first shared n-gram must still suffice.
        rest = np.minimum(sizes[x] - x_place[earliest], sizes[y] - place[at[earliest]])
        fit = (rest >= least) & (np.minimum(sizes[x], sizes[y]) >= least)
        y, both = y[fit], both[fit]
        if not len(y):
            continue
        own = grams[begins[x] : begins[x] + sizes[x]]
        other = grams[spans(begins[y], sizes[y])]
        same = own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other
        overlap = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[y]) - sizes[y])
        y = y[100 * overlap >= percent * (both - overlap)]
        if len(y):
            joined, one = np.unique(group[y], return_index=True)
            links.append((np.full(len(one), node[x]), node[y[one]]))
            group[np.isin(group, joined)] = group[x]
    a, b = (np.concatenate(v) for v in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


@contextlib.contextmanager
def _little_held(spark: SparkSession) -> Iterator[None]:
    """Jobs inside hold little disk and memory.

    They remove their shuffle files when they end, not when the driver collects its garbage, and
    pass texts to Python in batches of a few MB, as both sides hold a batch outside the JVM's heap.
    """
    values = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def keep_one_of_each(docs: DataFrame, percent: int = 75, n: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Rows are told apart by their texts: different texts with one id stay, and of rows equal in both one does.
    Ids may be of any type that has an order. A row with a null id only stays for a group without ids.
    Documents without words have no near copies and all stay.
    """
    words = F.coalesce(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    place = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"))
    placed = docs.where(words).select(F.struct("*").alias("document"), place.alias("place"), F.col(text_column).alias("text"))
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "first-of-each")
    with _little_held(spark):
        groups = group_near_copies(placed.select("place.key", "text"), percent, n, "key", "text").select("key", "component_id").distinct()
        first = placed.select("place", "place.key").join(groups, "key").groupBy("component_id").agg(F.min("place").alias("place")).select("place")
        first.write.parquet(path)
    kept = placed.select("document", "place").join(spark.read.schema(first.schema).parquet(path), "place", "left_semi").dropDuplicates(["place"])
    return kept.select("document.*").unionByName(docs.where(~words))
