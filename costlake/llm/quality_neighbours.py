"""Scores text quality by the labels of the most similar labelled texts.

Texts become vectors in a latent space: hashed counts of character shapes, character n-grams and
repeated windows are weighted and projected on the main directions of a labelled sample. The
sample's vectors go to every task, which compares each text with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm.word_hashes import hash_windows, hash_words, split_words, text_parts, window_starts

_CELLS = 2048
_WIDTH = 2 * _CELLS + 2
_TEXTS, _BYTES = 500, 2_000_000
_DIRECTIONS = 64
_NEIGHBOURS = 15


def features(texts: pa.Array) -> np.ndarray:
    """Shares of hashed byte trigrams, by character kind and as they are, and of repeated and of few words."""
    words = split_words(texts)
    data, sizes = words.data, np.diff(words.text_offsets)
    owner = np.repeat(np.arange(len(texts)), sizes)
    kind = np.arange(256, dtype=np.uint32)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 97, 65, 48, 97
    out = np.zeros((len(texts), _WIDTH), np.float32)
    inside = owner[2:] == owner[:-2]
    for at, values in ((0, kind[data]), (_CELLS, data.astype(np.uint32))):
        grams = (values[:-2] * np.uint32(0x10001) + values[1:-1] * np.uint32(0x101) + values[2:]) * np.uint32(0x9E3779B1) >> np.uint32(21)
        counts = np.bincount(owner[2:][inside] * _CELLS + grams[inside], minlength=len(texts) * _CELLS).reshape(-1, _CELLS)
        out[:, at : at + _CELLS] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    starts = np.flatnonzero(window_starts(words.offsets, 5))
    text = np.searchsorted(words.offsets, starts, "right") - 1
    windows = hash_windows(hash_words(words), 5)[starts] + text.astype(np.uint64)
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    counts = words.counts()
    out[:, -2] = 2 * np.sqrt(np.bincount(text[again], minlength=len(texts)) / np.maximum(counts, 1))
    out[:, -1] = 2 / np.sqrt(np.maximum(counts, 1))
    return out


class QualityModel:
    """Weights, directions, and the vectors and labels of the labelled sample."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.weights = np.log(1 + len(rows) / (1 + (rows > 0).sum(0))).astype(np.float32) if len(rows) else np.ones(_WIDTH, np.float32)
        rows = rows * self.weights
        # Main directions by subspace iteration from a fixed start.
        size = min(_DIRECTIONS, len(rows))
        basis = np.random.default_rng(1).standard_normal((_WIDTH, size)).astype(np.float32)
        for _ in range(4):
            basis, _ = np.linalg.qr(rows.T @ (rows @ basis)) if size else (basis, None)
        self.basis = basis
        self.vectors = _unit(rows @ basis)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest sample texts; 0 for a text without words."""
        rows = features(texts)
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = np.maximum(_unit((rows * self.weights) @ self.basis) @ self.vectors.T, 0) ** 4 + 1e-9
        k = min(_NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, best, 1)
        return np.where(split_words(texts).counts() > 0, (near * self.labels[best]).sum(1) / near.sum(1), 0).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """A model from at most sample_rows labelled texts, chosen by a hash of their ids.

    Rows without a label or id are left out. Without any labelled text all scores are 0.5.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    chosen = labels.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_parts(batch["text"], _BYTES, _TEXTS):
                part = batch.slice(a, b - a)
                found = features(part["text"])
                offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * _WIDTH)
                yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], ["id", "label", "row"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    id_type = docs.schema[id_column].dataType.simpleString()
    sample = texts.select("id", "label", "text").mapInArrow(rows, f"id {id_type}, label int, row array<float>").toArrow().sort_by("id")
    found = np.concatenate([np.zeros(0, np.float32), *(c.flatten().to_numpy() for c in sample["row"].chunks)]).reshape(-1, _WIDTH)
    return QualityModel(found, sample["label"].to_numpy())


def score_quality(text: Column, model: QualityModel, docs: DataFrame) -> Column:
    """The score of each text under the model, from 0 to 1; a null text counts as empty.

    Each row is scored by itself, from its whole text, so repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts[a:b]) for a, b in text_parts(texts, _BYTES, _TEXTS)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
