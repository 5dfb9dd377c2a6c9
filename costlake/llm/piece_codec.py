"""Encodes texts with the pieces of a SentencePiece BPE model file, and decodes piece ids.

All new words of a batch are encoded together on flat numpy arrays of symbols. A round finds the
best-scored adjacent pair of every word, merges all its places from left to right at once, and
closes the gaps; words without a pair in the vocabulary leave the arrays. Words keep their ids in
a bounded table, so a word that returns costs one lookup.
"""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from costlake.llm.word_hashes import Words, hash_words, spans, text_buffer
from costlake.llm.worker_memory import give_back

SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_SHIFT = np.int64(1 << 22)
_WORDS_KEPT = 600_000
_TEXT_CHARS = 2_000_000

codecs.register_error("one_by_one", lambda e: ("�", e.start + 1))


def spaced_words(texts: pa.Array, lone_newline: bool, widest: int = 0) -> Words:
    """Texts with a space put first, cut into words with the spaces before them.

    lone_newline makes each newline a word of its own. With `widest`, long runs of spaces are cut
    into pieces of that width, as merging from the left would do.
    """
    data, offsets = text_buffer(pc.replace_substring(texts, SPACE, " "))
    sizes = np.diff(offsets)
    offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
    first = offsets[:-1][sizes > 0]
    spaced = np.full(offsets[-1], 0x20, np.uint8)
    inner = np.ones(len(spaced), bool)
    inner[first] = False
    spaced[inner] = data
    space = spaced == 0x20
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[first] = True
    runs = np.flatnonzero(start)
    if lone_newline:
        newline = spaced == 0x0A
        start |= newline
        start[1:] |= newline[:-1]
    if widest:
        stops = np.flatnonzero(np.diff(np.append(space, False).astype(np.int8)) == -1) + 1
        stops = stops[np.searchsorted(stops, runs, "right")] if len(runs) else stops
        stops = np.minimum(stops, np.append(first, len(space))[np.searchsorted(first, runs, "right")])
        for a, b in zip(runs[stops - runs >= 2 * widest], stops[stops - runs >= 2 * widest]):
            start[np.arange(a, b - widest, widest)] = True
    starts = np.flatnonzero(start)
    return Words(spaced, starts, np.append(starts[1:], len(spaced)), np.searchsorted(starts, offsets), offsets)


class PieceCodec:
    """Encoder and decoder over the pieces, scores and types of one model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, piece = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must be of type BPE with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces:
            raise ValueError("the model must leave characters and white space as they are and put a space first")
        if any(p.type in (piece.USER_DEFINED, piece.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces aren't supported")
        self.end_id = proto.trainer_spec.eos_id
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == piece.NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        shown = []
        for i, p in enumerate(proto.pieces):
            if p.type == piece.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                shown.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == piece.UNKNOWN:
                shown.append(proto.trainer_spec.unk_surface.encode())
            else:
                shown.append(p.piece.replace(SPACE, " ").encode() if p.type == piece.NORMAL else b"")
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.spaced = np.array([p.type == piece.NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])
        self.shown_at = np.concatenate([[0], np.cumsum([len(b) for b in shown])])
        # Symbols are piece ids; a character without a piece of its own is its code point beyond them.
        self.n_pieces = len(proto.pieces)
        self.symbols = np.arange(0x110000, dtype=np.int32) + self.n_pieces
        for p, i in normal.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        scores = sorted({p.score for p in proto.pieces if p.type == piece.NORMAL}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        pairs = {}
        symbol = lambda s: normal.get(s, self.n_pieces + ord(s) if len(s) == 1 else -1)
        for p, i in normal.items():
            for cut in range(1, len(p)):
                left, right = symbol(p[:cut]), symbol(p[cut:])
                if left >= 0 and right >= 0:
                    pairs[left * int(_SHIFT) + right] = (rank[proto.pieces[i].score], i)
        self._store_pairs(pairs)
        shared = np.bincount([rank[proto.pieces[i].score] for p, i in normal.items() if len(p) > 1], minlength=len(scores)) > 1
        self.shared_rank = np.append(shared, False)
        # Only pieces made of spaces alone hold a space after another character, so words stand alone.
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces that span words aren't supported")
        self.widest = max((len(p) for p in normal if not p.strip(SPACE)), default=1)
        self.lone_newline = not any("\n" in p for p in normal)
        self._forget()

    def _store_pairs(self, pairs: dict[int, tuple[int, int]]) -> None:
        """Keeps the pairs in a hash table, in the first free slot from the one that a key's hash names."""
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.array(list(pairs.values()), np.int32)
        self.pair_bits = np.uint64(64 - int(4 * len(pairs)).bit_length())
        size = 1 << (64 - int(self.pair_bits))
        self.pairs = np.full(size, -1, np.int64)
        self.ranks, self.merged = np.full(size, _NONE, np.int32), np.zeros(size, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.pairs[slot] == -1
            taken, first = np.unique(slot[free], return_index=True)
            chosen = np.flatnonzero(free)[first]
            self.pairs[taken], self.ranks[taken], self.merged[taken] = keys[chosen], values[chosen, 0], values[chosen, 1]
            rest = np.ones(len(keys), bool)
            rest[chosen] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.pair_bits).astype(np.int64)

    def _forget(self) -> None:
        """Empties the table of words: their hashes in order, the number of each, and the ids by number."""
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks and merged pieces of symbol pairs; the rank of a pair that is no piece is _NONE."""
        key = left.astype(np.int64) * _SHIFT + right
        at = self._slot(key)
        found = self.pairs[at]
        open_ = np.flatnonzero((found != key) & (found != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(self.pairs)
            found = self.pairs[at[open_]]
            open_ = open_[(found != key[open_]) & (found != -1)]
        # A key that isn't there ends at a free slot, whose rank is _NONE.
        return self.ranks[at], self.merged[at]

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of words given as characters, and the word of each, in any order of words."""
        rank = np.full(len(symbols), _NONE, np.int32)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        rank[same] = self._pair(symbols[same], symbols[same + 1])[0]
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(rank, starts)
            if (best == _NONE).any():
                final = np.repeat(best == _NONE, sizes)
                done.append((symbols[final], owner[final]))
                symbols, owner, rank = symbols[~final], owner[~final], rank[~final]
                sizes, best = sizes[best != _NONE], best[best != _NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of places that overlap, every second one from the left merges now.
            new_run = np.concatenate([[True], at[1:] != at[:-1] + 1])
            run_start = at[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
            at = at[(at - run_start) % 2 == 0]
            # Where different pieces have one score, only the leftmost pair is surely next.
            tied = self.shared_rank[rank[at]]
            if tied.any():
                first = np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])
                at = at[first | ~tied]
            symbols[at] = self._pair(symbols[at], symbols[at + 1])[1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            for place in (at, at[at > 0] - 1):
                inner = place < len(symbols) - 1
                inner[inner] = owner[place[inner] + 1] == owner[place[inner]]
                rank[place[~inner]] = _NONE
                place = place[inner]
                rank[place] = self._pair(symbols[place], symbols[place + 1])[0]
        return np.concatenate([s for s, _ in done]), np.concatenate([o for _, o in done])

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> None:
        """Encodes new words, given as spans of UTF-8 bytes, and adds them to the table."""
        data = data[spans(begins, sizes)]
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(sizes)), sizes)[data & 0xC0 != 0x80]
        symbols, owner = self._merge(self.symbols[np.where(points == 0x20, ord(SPACE), points)], owner)
        order = np.argsort(owner, kind="stable")
        symbols, owner = symbols[order], owner[order]
        rare = np.flatnonzero(symbols >= self.n_pieces)
        if len(rare):
            # Characters without a piece become the pieces of their UTF-8 bytes.
            spelt = [self.byte_ids[list(chr(s - self.n_pieces).encode())] for s in symbols[rare].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[rare] = [len(s) for s in spelt]
            inner = np.repeat(symbols >= self.n_pieces, times)
            symbols, owner = np.repeat(symbols, times), np.repeat(owner, times)
            symbols[inner] = np.concatenate(spelt)
        self.numbers = np.concatenate([self.numbers, len(self.numbers) + np.arange(len(hashes))])
        self.known = np.concatenate([self.known, hashes])
        order = np.argsort(self.known)
        self.known, self.numbers = self.known[order], self.numbers[order]
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(np.bincount(owner, minlength=len(hashes)))])
        self.ids = np.concatenate([self.ids, symbols])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, each followed by the end id, and the offsets of the texts."""
        words = spaced_words(texts, self.lone_newline, self.widest)
        hashes, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
        if len(self.known) > _WORDS_KEPT:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            self._learn(hashes[new], words.data, words.starts[first[new]], (words.ends - words.starts)[first[new]])
        at = self.numbers[np.searchsorted(self.known, hashes)][which] if len(hashes) else np.zeros(0, np.int64)
        begins, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        # The end id takes the place after the last word of each text.
        text_sizes = np.diff(np.concatenate([[0], np.cumsum(sizes)])[words.offsets])
        offsets = np.concatenate([[0], np.cumsum(text_sizes + 1)])
        out = np.empty(offsets[-1], np.int32)
        inner = np.ones(len(out), bool)
        inner[offsets[1:] - 1] = False
        out[inner] = self.ids[spans(begins, sizes)]
        out[~inner] = self.end_id
        return out, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """UTF-8 bytes of all texts and their offsets; bytes that are no character become U+FFFD.

        Control ids, such as the end id, show nothing, and bytes before and after one join.
        """
        begins, sizes = self.shown_at[ids], self.shown_at[ids + 1] - self.shown_at[ids]
        data = self.shown[spans(begins, sizes)]
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        # The space that encoding put before the text goes again.
        shown = np.flatnonzero(sizes > 0)
        first = np.searchsorted(shown, offsets[:-1][at[1:] > at[:-1]])
        first = shown[first]
        first = (np.cumsum(sizes) - sizes)[first[self.spaced[ids[first]]]]
        keep = np.ones(len(data), bool)
        keep[first] = False
        at = np.concatenate([[0], np.cumsum(keep)])[at]
        data = data[keep].tobytes()
        try:
            data.decode()
        except UnicodeDecodeError:
            texts = [data[a:b].decode(errors="one_by_one").encode() for a, b in zip(at[:-1], at[1:])]
            data, at = b"".join(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        return data, at.astype(np.int64)


_codecs: dict[int, PieceCodec] = {}


def _codec(model) -> PieceCodec:
    """The codec of a broadcast model file, built once in a worker."""
    key = hash(model.value)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model.value)
    return _codecs[key]


def _parts(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of rows that hold about `most` in all; a larger row stands alone."""
    group = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]


def encode_text(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Piece ids of a text column as array<int>, with the end id last; null and empty texts give it alone."""
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        out = [pa.array([], pa.list_(pa.int32()))]
        for a, b in _parts(sizes, _TEXT_CHARS):
            ids, offsets = codec.encode(texts[a:b])
            out.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)))
        give_back()
        return pa.concat_arrays(out)

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The texts of arrays of piece ids; a null array gives an empty text."""
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(model)
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        out = [pa.array([], pa.string())]
        for a, b in _parts(sizes, _TEXT_CHARS):
            data, at = codec.decode(ids[a:b].flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes[a:b])]))
            out.append(pa.StringArray.from_buffers(b - a, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)))
        give_back()
        return pa.concat_arrays(out)

    return decode(ids)
