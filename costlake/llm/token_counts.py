"""Counts the tokens that a unigram tokenizer would give, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word. Walking them by end position, each
position keeps the best score of any way to get there and the number of pieces on that way. Of ways
with equal scores the one whose last piece is longest wins, as in the tokenizer itself. Pieces
don't span words, so each word is worked out once and its count looked up after that.

Scores are 32-bit floats and are added up as such, like in the tokenizer. It adds them up over the whole
text, though, and here each word starts from zero: where two ways to cut a word differ by less than the
rounding of a long text's total, the tokenizer may choose the other one.
"""

from __future__ import annotations

import math
from ctypes import c_float
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from costlake.llm.piece_codec import SPACE, spaced_words
from costlake.llm.word_hashes import hash_words, text_slices

_WORDS_KEPT = 1_000_000
_SLICE_BYTES = 3_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, and whether unknown characters are spelt in bytes or joined to one unknown token."""

    scores: dict[str, float]
    byte_fallback: bool = True


def read_vocabulary(model: bytes) -> Vocabulary:
    """Pieces and unigram scores of a SentencePiece model file.

    A unigram model has its own scores. The pieces of a BPE model are ranked by frequency, and get
    the logarithm of a Zipf share by rank.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces:
        raise ValueError("the model must leave characters and white space as they are and put a space first")
    if any(p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces):
        raise ValueError("models with user-defined or unused pieces aren't supported")
    normal = [p for p in proto.pieces if p.type == p.NORMAL]
    total = sum(1 / (rank + 2.7) for rank in range(len(normal)))
    own = proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM
    scores = {p.piece: p.score if own else -math.log((rank + 2.7) * total) for rank, p in enumerate(normal)}
    return Vocabulary({piece: c_float(score).value for piece, score in scores.items()}, proto.trainer_spec.byte_fallback)


class TokenCounter:
    """Token counts of words under a unigram vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        scores = vocabulary.scores
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("pieces that span words aren't supported")
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = c_float(min(scores.values()) - 10).value
        self.byte_fallback = vocabulary.byte_fallback
        self.lone_newline = not any("\n" in p for p in scores)
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros((0, 3), np.int64)

    def count_word(self, word: str) -> tuple[int, bool, bool]:
        """Tokens of one word, given with its leading spaces as the space mark; whether it begins and ends unknown.

        Without byte fallback, unknown characters side by side are one token.
        """
        best = [0.0] + [-math.inf] * len(word)
        count, begins, ends = [0] * (len(word) + 1), [False] * (len(word) + 1), [False] * (len(word) + 1)
        matches = self.automaton.iter(word)
        end, found = next(matches, (len(word), None))
        for i in range(len(word)):
            alone = False
            # Longest pieces come first, so a later one must be better to win.
            while end == i:
                size, score = found
                alone |= size == 1
                at = i + 1 - size
                total = c_float(best[at] + score).value
                if total > best[i + 1]:
                    best[i + 1], count[i + 1], begins[i + 1], ends[i + 1] = total, count[at] + 1, begins[at], False
                end, found = next(matches, (len(word), None))
            if not alone and (total := c_float(best[i] + self.unknown).value) > best[i + 1]:
                more = len(word[i].encode()) if self.byte_fallback else int(not ends[i])
                best[i + 1], count[i + 1] = total, count[i] + more
                begins[i + 1], ends[i + 1] = begins[i] or not i, True
        return count[-1], begins[-1] and not self.byte_fallback, ends[-1] and not self.byte_fallback

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        words = spaced_words(texts, self.lone_newline)
        hashes, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
        if len(self.known) > _WORDS_KEPT:
            self.known, self.counts = self.known[:0], self.counts[:0]
        first = first[new := ~np.isin(hashes, self.known, assume_unique=True)]
        data = words.data.tobytes()
        counts = [self.count_word(data[a:b].decode().replace(" ", SPACE)) for a, b in zip(words.starts[first], words.ends[first])]
        self.known, self.counts = np.concatenate([self.known, hashes[new]]), np.concatenate([self.counts, np.array(counts, np.int64).reshape(-1, 3)])
        order = np.argsort(self.known)
        self.known, self.counts = self.known[order], self.counts[order]
        counts, begins, ends = self.counts[np.searchsorted(self.known, hashes)][which].T
        # An unknown token goes on over the border of two words of one text.
        joined = np.append(False, (begins[1:] & ends[:-1]) > 0)[: len(counts)]
        joined[words.offsets[:-1][words.counts() > 0]] = False
        return np.diff(np.concatenate([[0], np.cumsum(counts - joined)]).astype(np.int64)[words.offsets])


_counters: dict[str, TokenCounter] = {}


def count_tokens(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Tokens of a text column under the vocabulary of a model file; null and empty texts have 0.

    Each row is counted by itself, whole and however long, so repeated rows have equal counts.
    """
    with open(model_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(read_vocabulary(file.read()))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if model_path not in _counters:
            _counters[model_path] = TokenCounter(vocabulary.value)
        counter = _counters[model_path]
        parts = [counter.count_texts(part) for part in text_slices(texts, _SLICE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return count(text)
