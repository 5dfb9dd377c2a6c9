"""Words of whole Arrow text columns as flat numpy arrays, with 64-bit hashes of words and windows.

Everything here works on one batch inside a task: the UTF-8 bytes of all texts lie in one buffer,
word boundaries come from a byte table, and hashes from prefix sums, so no step loops over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the ASCII control characters tab to carriage return.
SPACE_SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII bytes but digits and letters.
ASCII_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_SLICE_BYTES = 1 << 20


@dataclass
class Words:
    """Words of a batch of texts: word i is data[starts[i]:ends[i]]; text t has words offsets[t]:offsets[t+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_buffer(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of rows that hold about `most` in all; a larger row stands alone."""
    group = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]


def text_parts(column: pa.Array, most: int, texts: int) -> list[tuple[int, int]]:
    """Ranges of up to `texts` rows that hold about `most` bytes of text; a longer text stands alone."""
    return parts(np.diff(text_buffer(column)[1]) + most // texts, most)


def text_slices(column: pa.Array, most: int) -> list[pa.Array]:
    """A text column in slices of about `most` bytes; a longer text stands alone."""
    return [column[a:b] for a, b in parts(np.diff(text_buffer(column)[1]), most)]


def split_words(column: pa.ChunkedArray | pa.Array, separators: bytes = SPACE_SEPARATORS, lower: bool = False) -> Words:
    """Splits texts at runs of separator bytes; lower turns A-Z into a-z and leaves all else."""
    data, text_offsets = text_buffer(column)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    edge = inside[1:] != inside[:-1]
    # A text's end also ends its last word, and the next text's first byte may start one.
    cuts = text_offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[::2], bounds[1::2]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables["up"]) < n:
        _tables["up"] = _powers(max(n, _SLICE_BYTES + 4096), int(_BYTE_BASE))
        _tables["down"] = _powers(max(n, _SLICE_BYTES + 4096), pow(int(_BYTE_BASE), -1, 1 << 64))
    return _tables["up"], _tables["down"]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task and on every machine."""
    out = np.empty(len(words.starts), np.uint64)
    first = 0
    while first < len(out):
        begin = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, begin + _SLICE_BYTES, "right")))
        part = words.data[begin : words.ends[last - 1]].astype(np.uint64)
        part += np.uint64(1)
        up, down = _power_tables(len(part) + 1)
        part *= up[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        starts, ends = words.starts[first:last] - begin, words.ends[first:last] - begin
        out[first:last] = (sums[ends] - sums[starts]) * down[starts]
        first = last
    return mix(out)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive values, by its first position; short input gives none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, size = hashes, 1
    total, done = None, 0
    while True:
        if length & size:
            if total is None:
                total = power.copy()
            else:
                m = len(hashes) - done - size + 1
                total = total[:m] * np.uint64(pow(_WORD_BASE, size, 1 << 64)) + power[done : done + m]
            done += size
        if done == length:
            return mix(total[:n])
        m = len(hashes) - 2 * size + 1
        power = power[:m] * np.uint64(pow(_WORD_BASE, size, 1 << 64)) + power[size : size + m]
        size *= 2


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """For each position where a window of `length` words could start: whether it stays within one text."""
    n = max(0, int(offsets[-1]) - length + 1)
    inside = np.ones(n + 1, np.int32)
    inside[:] = 0
    # A window starting in the last length - 1 words of a text would run into the next text.
    low = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    np.add.at(inside, np.minimum(low, n), 1)
    np.add.at(inside, np.minimum(offsets[1:], n), -1)
    return np.cumsum(inside[:-1]) == 0


def spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1, ... of each span, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
