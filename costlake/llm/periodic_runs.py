"""Finds passages of a text that repeat the same few words over and over, and cuts them to one round.

A run is a stretch of words that equal the words one period before, as long as it goes on to both sides.
Each run holds a Lyndon root: a longest Lyndon word, under the order of the letters or its reverse, that
is one period long. The first phase of Baier's suffix sorter groups suffixes by exactly these words, so it
gives the roots directly; comparing the text with itself one root further on extends them into runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.llm.word_hashes import Words, hash_windows, hash_words, split_words, text_slices, window_starts

#: A run spans at least this many periods and at least this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
_SLICE_BYTES = 4_000_000
_WINDOW = LEAST_WORDS - 1


def lyndon_lengths(letters: list[int]) -> list[int]:
    """For each position, the length of the longest Lyndon word that starts there.

    Positions are grouped by the part of that word known so far, at first its first letter. Groups are
    finished from the highest down. Finishing one appends its word to those of the nearest unfinished
    positions on the left, once for each member next to them, which moves these into higher groups.
    """
    n = len(letters)
    rank = {letter: r for r, letter in enumerate(sorted(set(letters)))}
    groups: list[list[int]] = [[] for _ in rank]
    # Position i is stored as i + 1, so that 0 can say that nothing is left on the left.
    of = [-1, *(rank[letter] for letter in letters)]
    for i in range(1, n + 1):
        groups[of[i]].append(i)
    lower, higher = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    length, open_at = [1] * (n + 1), list(range(n + 1))
    group = len(groups) - 1
    while group >= 0:
        members = [i for i in groups[group] if of[i] == group]
        for i in members:
            open_at[i] = i - 1
        times: dict[int, int] = {}
        for i in members:
            at = i - 1
            while open_at[at] != at:
                open_at[at] = open_at[open_at[at]]
                at = open_at[at]
            open_at[i] = at
            if at:
                times[at] = times.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, k in times.items():
            moved.setdefault((of[at], k), []).append(at)
            length[at] += k * length[members[0]]
        below = {}
        for old, k in sorted(moved):
            new, under = len(groups), below.get(old, old)
            groups.append(moved[old, k])
            lower.append(under)
            higher.append(higher[under])
            lower[higher[under]] = higher[under] = below[old] = new
            for at in moved[old, k]:
                of[at] = new
        group = lower[group]
    return length[1:]


def _repeating(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Whether each word may be part of a run; words that aren't need no further look.

    In a run, each window of five words has an equal one within a period, so within a quarter of any
    stretch around the run. Windows without one drop out, which shortens the stretches, and so on; no run
    is ever lost, whatever the number of turns.
    """
    texts = np.repeat(np.arange(len(words.offsets) - 1), words.counts())
    at = np.flatnonzero(window_starts(words.offsets, _WINDOW))
    key = hash_windows(hashes, _WINDOW)[at]
    order = np.argsort(key, kind="stable")
    key, sorted_at = key[order], at[order]
    twin = (key[1:] == key[:-1]) & (texts[sorted_at[1:]] == texts[sorted_at[:-1]])
    a, b = sorted_at[:-1][twin], sorted_at[1:][twin]
    part, size = texts, words.counts()
    for _ in range(4):
        near = (part[a] == part[b + _WINDOW - 1]) & (LEAST_PERIODS * (b - a) <= size[part[a]])
        a, b = a[near], b[near]
        edge = np.zeros(len(texts) + 1, np.int64)
        for begin in (a, b):
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + _WINDOW, -1)
        covered = np.cumsum(edge[:-1]) > 0
        new = np.concatenate([[True], (covered[1:] != covered[:-1]) | (texts[1:] != texts[:-1])]) if len(texts) else covered
        part = np.cumsum(new) - 1
        size = np.bincount(part, minlength=1)
    return covered & (size[part] >= LEAST_WORDS) if len(texts) else covered


def _extend(letters: np.ndarray, first: int, period: int, roots: np.ndarray) -> set[tuple[int, int, int]]:
    """Runs around roots of one length: from the last mismatch one period apart before each to the next after it."""
    mismatch = np.flatnonzero(letters[period:] != letters[:-period])
    at = np.searchsorted(mismatch, roots)
    begins = np.append(-1, mismatch)[at] + 1
    ends = np.append(mismatch, len(letters) - period)[at] + period
    long = ends - begins >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return {(first + a, b - a, period) for a, b in zip(begins[long].tolist(), ends[long].tolist())}


def word_runs(words: Words) -> np.ndarray:
    """All runs of a batch of texts as rows of start, length and period, in order; starts count over all texts."""
    hashes = hash_words(words)
    kept = np.flatnonzero(_repeating(words, hashes))
    if not len(kept):
        return np.zeros((0, 3), np.int64)
    texts = np.searchsorted(words.offsets, kept, "right")
    starts = np.flatnonzero(np.concatenate([[True], (kept[1:] != kept[:-1] + 1) | (texts[1:] != texts[:-1])]))
    sizes = np.diff(np.append(starts, len(kept)))
    # Stretches stand side by side, each after a letter of its own that is lower than all words.
    letters = np.unique(hashes[kept], return_inverse=True)[1] + len(starts)
    apart = np.insert(letters, starts, np.arange(len(starts)))
    begins = starts + np.arange(len(starts)) + 1
    reverse = np.where(apart < len(starts), apart, len(starts) + apart.max() - apart)
    size_at = np.repeat(sizes, sizes + 1)
    found = set()
    for order in (apart, reverse):
        period = np.array(lyndon_lengths(order.tolist()))
        # A run holds a root with a whole period on its left and two from its start on.
        root = np.flatnonzero((LEAST_PERIODS * period <= size_at) & (apart >= len(starts)))
        root = root[(root >= period[root]) & (root + 2 * period[root] <= len(apart))]
        for periods, back in ((-1, 0), (0, 0), (0, 1), (1, 1)):
            at = root + periods * period[root] - back
            root = root[apart[at] == apart[at + period[root]]]
        size = period[root]
        stretch = np.searchsorted(begins, root, "right") - 1
        by = np.lexsort((root, size, stretch))
        root, size, stretch = root[by], size[by], stretch[by]
        cuts = np.flatnonzero(np.concatenate([[True], (size[1:] != size[:-1]) | (stretch[1:] != stretch[:-1])])) if len(root) else []
        for a, b in zip(cuts, [*cuts[1:], len(root)]):
            begin, n = begins[stretch[a]], sizes[stretch[a]]
            found |= _extend(apart[begin : begin + n], int(kept[starts[stretch[a]]]), int(size[a]), root[a:b] - begin)
    return np.array(sorted((a, p, n) for a, n, p in found), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts without the words that a run repeats, the words left joined by one space."""
    edge = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    texts = np.searchsorted(words.offsets, kept, "right")
    more = np.append(texts[1:] == texts[:-1], False) if len(kept) else np.zeros(0, bool)
    data, inside = words.data.copy(), np.zeros(len(words.data) + 2, np.int8)
    data[words.ends[kept[more]]] = 0x20
    inside[words.starts[kept]] += 1
    inside[words.ends[kept] + more] -= 1
    shown = np.cumsum(inside[: len(data)], dtype=np.int8).astype(bool)
    at = np.concatenate([[0], np.cumsum(shown)])[words.text_offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data[shown])))


def collapse_runs(text: Column) -> Column:
    """Periodic runs of a text's words, and the text with each run cut to its first period.

    Gives struct<runs: array<struct<start, length, period>>, text>: runs by start and period, words counted
    from 0 and separated by ASCII white space. The text's words are joined by single spaces. Runs may
    overlap; a word goes if any run repeats it. Null, empty and short texts have no runs; a null text gives
    an empty one. Each row is judged by itself, so repeated rows give equal results.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def collapse(texts: pa.Array) -> pa.Array:
        found, left = [pa.array([], pa.list_(run))], [pa.array([], pa.string())]
        for part in text_slices(texts, _SLICE_BYTES):
            words = split_words(part)
            runs = word_runs(words)
            offsets = np.searchsorted(runs[:, 0], words.offsets)
            starts = runs[:, 0] - np.repeat(words.offsets[:-1], np.diff(offsets))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in (starts, runs[:, 1], runs[:, 2])], fields=list(run))
            found.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rows))
            left.append(_collapsed(words, runs))
        return pa.StructArray.from_arrays([pa.concat_arrays(found), pa.concat_arrays(left)], ["runs", "text"])

    return collapse(text)
