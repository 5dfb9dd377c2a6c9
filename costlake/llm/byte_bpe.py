"""Encodes texts with a byte-level BPE vocabulary through a table of distinct words, and decodes ids.

Texts are split into words inside Spark tasks and the distinct words are counted over the whole corpus.
Each frequent word is encoded once; the resulting table has a bounded size and goes to all tasks, which
join the ids of their words to it and put them back by position. Words too rare for the table are encoded
where they stand, once for each slice of text, so nothing but word counts is ever shuffled.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.word_hashes import parts, spans, text_buffer, text_slices
from costlake.session import new_run_dir

#: Largest number of words in the table, and the longest word in it in bytes: together they bound its size.
TABLE_WORDS = 400_000
TABLE_WORD_BYTES = 48
_SLICE_BYTES = 4_000_000
_SLICE_IDS = 1_000_000
_SHORT = 100

_SPACE, _LETTER, _NUMBER, _OTHER, _ADDED, _UNKNOWN = range(6)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Word splitter, encoder and decoder of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, before, after = spec["model"], spec["pre_tokenizer"] or {}, spec["decoder"] or {}
        odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
        if model.get("type", "BPE") != "BPE" or odd or spec["normalizer"]:
            raise ValueError(f"only plain byte-level BPE without normalization is supported, not {odd or spec['normalizer'] or model['type']}")
        if {before.get("type"), after.get("type")} != {"ByteLevel"} or before["add_prefix_space"] or not before.get("use_regex", True):
            raise ValueError("words must be split by the byte-level pattern, with no space put first")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take neighbouring characters aren't supported")
        self.added = {text.encode(): i for text, i in added.items()}
        self.added_pattern = re.compile(b"|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or b"(?!)")
        letters, vocabulary = _byte_letters(), model["vocab"]
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocabulary[left + right] for left, right in pairs]
        pieces = {i: bytes(letters[c] for c in piece) for piece, i in vocabulary.items()} | {i: t for t, i in self.added.items()}
        shown = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_at = np.concatenate([[0], np.cumsum([len(p) for p in shown])])
        self.classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def _learn_classes(self, points: np.ndarray) -> None:
        """Finds out how the tokenizer library classes characters, whose Unicode version differs from others at hand.

        A character belongs to the class of a letter, digit or sign if it stays in one word with it.
        """
        from tokenizers.pre_tokenizers import ByteLevel

        new = np.unique(points[self.classes[points] == _UNKNOWN])
        if len(new):
            text = "".join(f"a{chr(c)}1{chr(c)}-{chr(c)}" for c in new.tolist())
            cut = np.zeros(len(text) + 1, bool)
            cut[[a for _, (a, _) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]] = True
            cut = cut[:-1].reshape(-1, 6)[:, 1::2]
            self.classes[new] = np.select([~cut[:, 0], ~cut[:, 1], ~cut[:, 2]], [_LETTER, _NUMBER, _OTHER], _SPACE)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in one array, and the offsets of the texts in it; words tile their text.

        A word is a run of letters, digits or other signs with one space before it, a contraction such as
        's or 'll, white space up to the last one before a word, or an added token.
        """
        data, text_at = text_buffer(texts)
        if not len(data):
            return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, np.int64)
        lead = np.flatnonzero(data & 0xC0 != 0x80)
        points = data if len(lead) == len(data) else np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        self._learn_classes(points)
        kind = self.classes[points]
        begins = np.searchsorted(lead, np.unique(text_at[text_at < len(data)]))
        first = np.zeros(len(kind) + 1, bool)
        first[begins] = first[-1] = True
        for match in self.added_pattern.finditer(data):
            a, b = np.searchsorted(lead, match.span())
            if not first[a + 1 : b].any():
                kind[a:b] = _ADDED
                first[[a, b]] = True
        change = first.copy()
        change[1:-1] |= kind[1:] != kind[:-1]
        # A run of spaces before a word leaves its last character to that word, or alone if it's no plain space.
        start = change.copy()
        at = np.flatnonzero(change[1:-1] & (kind[1:] != _SPACE) & (kind[1:] != _ADDED) & (kind[:-1] == _SPACE) & ~first[1:-1]) + 1
        start[at - 1] = True
        start[at[points[at - 1] == 0x20]] = False
        self._cut_contractions(start, first, points)
        starts = lead[np.flatnonzero(start[:-1])]
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
        return words, np.searchsorted(starts, text_at)

    @staticmethod
    def _cut_contractions(start: np.ndarray, first: np.ndarray, points: np.ndarray) -> None:
        """Makes 's 't 'm 'd 're 've 'll words of their own where a word would start with the apostrophe."""
        at = np.flatnonzero(start[:-1] & (np.append(points, 0)[:-1] == ord("'")))
        padded, ends = np.append(points, [0, 0, 0]), np.append(first, [True, True])
        one, two = padded[at + 1], padded[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), bool)
        for pair in ("re", "ve", "ll"):
            long |= (one == ord(pair[0])) & (two == ord(pair[1])) & ~ends[at + 2]
        found = (short | long) & ~ends[at + 1]
        at, size = at[found], np.where(short, 2, 3)[found]
        start[at + 1] = False
        start[at + size] = True

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: of all adjacent pairs the one that was merged first in training merges first."""
        if word in self.added:
            return [self.added[word]]
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > _SHORT:
            return self._merge_long(ids)
        rank, none = self.ranks.get, len(self.merged)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at : at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, so that the time for a long word grows little faster than its length."""
        n, rank = len(ids), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = {i: rank(pair) for i, pair in enumerate(zip(ids, ids[1:]))}
        heap = [(r, i) for i, r in waiting.items() if r is not None]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            if waiting.get(i) != best:
                continue
            j = after[i]
            ids[i], ids[j], after[i] = self.merged[best], -1, after[j]
            waiting[i] = waiting[j] = None
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    waiting[a] = rank((ids[a], ids[b]))
                    if waiting[a] is not None:
                        heapq.heappush(heap, (waiting[a], a))
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of flat ids; ids outside the vocabulary show nothing, bytes that are no character U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self.shown_at) - 1), ids, len(self.shown_at) - 1)
        shown_at = np.append(self.shown_at, self.shown_at[-1])
        sizes = shown_at[ids + 1] - shown_at[ids]
        data = self.shown[spans(shown_at[ids], sizes)].tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([data[a:b].decode(errors="replace") for a, b in zip(at[:-1], at[1:])], pa.string())


@dataclass(frozen=True)
class WordTable:
    """A vocabulary with the ids of a corpus's frequent words, held by every worker."""

    name: str
    shared: object

    def load(self) -> tuple[ByteBpe, pa.Array, np.ndarray, np.ndarray]:
        if self.name not in _loaded:
            definition, words, ids = self.shared.value
            _loaded.clear()
            _loaded[self.name] = (ByteBpe(definition), words, ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64))
        return _loaded[self.name]


_loaded: dict[str, tuple] = {}


def learn_words(texts: DataFrame, definition_path: str, most: int = TABLE_WORDS) -> WordTable:
    """The table of frequent words for a DataFrame with one column of texts; nulls count as empty.

    The table takes all words that occur at least n times, with the smallest n that keeps it within `most`
    words. No text, or only rare words, gives a smaller table; results don't depend on it.
    """
    spark = texts.sparkSession
    with open(definition_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = spark.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(vocabulary.value)
        for batch in batches:
            for part in text_slices(batch.column(0), _SLICE_BYTES):
                words, n = codec.split(part)[0].value_counts().flatten()
                short = pc.less_equal(pc.binary_length(words), TABLE_WORD_BYTES)
                yield pa.record_batch([words.cast(pa.binary()).filter(short), n.filter(short)], ["word", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(vocabulary.value)
        for batch in batches:
            ids = [codec.encode_word(word) for word in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    path = new_run_dir(spark, "word-counts")
    texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    # The least count is rounded up to a power of two, so a few rows tell how many words any choice takes.
    by_class = counts.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()
    least = min((row["size"] for row in by_class if sum(r["count"] for r in by_class if r["size"] >= row["size"]) <= most), default=64)
    frequent = counts.where(F.floor(F.log2("n")) >= least).select("word").mapInArrow(encode, "word binary, ids array<int>").toArrow()
    words, ids = frequent["word"].cast(pa.large_binary()).combine_chunks(), frequent["ids"].combine_chunks()
    if isinstance(words, pa.ChunkedArray):
        words, ids = pa.array([], pa.large_binary()), pa.array([], pa.list_(pa.int32()))
    return WordTable(path, spark.sparkContext.broadcast((definition, words, ids)))


def _encode(texts: pa.Array, table: WordTable) -> pa.Array:
    codec, known, known_ids, known_at = table.load()
    words, text_at = codec.split(texts)
    which = words.dictionary_encode()
    distinct, which = which.dictionary, which.indices.to_numpy()
    at = pc.index_in(distinct, value_set=known)
    rare = [codec.encode_word(word) for word in distinct.filter(at.is_null()).to_pylist()]
    at = at.to_numpy(zero_copy_only=False)
    missing = np.isnan(at) if at.dtype.kind == "f" else np.zeros(len(at), bool)
    at = np.where(missing, 0, at).astype(np.int64)
    at[missing] = len(known_at) - 1 + np.arange(len(rare))
    ends = np.concatenate([known_at, known_at[-1] + np.cumsum([len(ids) for ids in rare], dtype=np.int64)])
    all_ids = np.concatenate([known_ids, np.array([i for ids in rare for i in ids], np.int32)]) if rare else known_ids
    sizes = (ends[at + 1] - ends[at])[which]
    ids = all_ids[spans(ends[at][which], sizes)]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[text_at]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))


def encode_text(text: Column, table: WordTable) -> Column:
    """Ids of a text column as array<int>, equal to the tokenizer library's without special tokens around.

    Null and empty texts give an empty array; an added token written out in a text is one id.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(_encode(part, table) for part in text_slices(texts, _SLICE_BYTES))])

    return encode(text)


def decode_ids(ids: Column, table: WordTable) -> Column:
    """The texts of arrays of ids, each id joined to its piece; null arrays and null ids show nothing."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec, sizes = table.load()[0], pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        out = [pa.array([], pa.string())]
        for a, b in parts(sizes, _SLICE_IDS):
            flat = pc.fill_null(ids[a:b].flatten(), -1).to_numpy(zero_copy_only=False)
            out.append(codec.decode(flat, np.concatenate([[0], np.cumsum(sizes[a:b])])))
        return pa.concat_arrays(out)

    return decode(ids)
