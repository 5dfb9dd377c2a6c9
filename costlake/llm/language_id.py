"""Recognises the language of texts with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm.word_hashes import text_buffer, text_parts

_CELLS = 1 << 16
_GRAMS = (2, 3)
_TEXTS, _BYTES = 1000, 4_000_000
_LANGUAGES = 500
UNKNOWN = "und"


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-grams: the hash cells of all n-grams in lower case, and the text of each."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[data & 0xC0 != 0x80]
    value = points
    for n in range(2, max(_GRAMS) + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ points[n - 1 :] if len(value) else value
        if n in _GRAMS:
            inside = owner[n - 1 :] == owner[: len(value)]
            yield ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)[inside], owner[: len(value)][inside]


def count_languages(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> dict[str, np.ndarray]:
    """N-gram counts of each language over all rows with a language and a text.

    Tasks add up counts before anything moves, so what is moved depends on the number of languages
    and tasks alone. More than 500 languages raise an error, as the model is held in memory.
    """
    rows = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    if rows.select("lang").distinct().limit(_LANGUAGES + 1).count() > _LANGUAGES:
        raise ValueError(f"more than {_LANGUAGES} languages")
    schema = "lang string, shard int, counts array<long>"

    def batch(lang: list[str], shard: int, counts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array([shard] * len(lang), pa.int32()),
                                           pa.array(counts, pa.list_(pa.int64()))], ["lang", "shard", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for own in batches:
            for a, b in text_parts(own["text"], _BYTES, _TEXTS):
                part = own.slice(a, b - a)
                names = part["lang"].dictionary_encode()
                label = names.indices.to_numpy()
                for cells, owner in _grams(part["text"]):
                    both = np.bincount(label[owner] * _CELLS + cells, minlength=len(names.dictionary) * _CELLS).reshape(-1, _CELLS)
                    for name, values in zip(names.dictionary.to_pylist(), both):
                        counts[name] = counts.get(name, 0) + values
        yield batch(list(counts), TaskContext.get().partitionId() % 64, list(counts.values()))

    def total(group: pa.Table) -> pa.Table:
        counts = sum(np.asarray(row.values) for row in group["counts"])
        return pa.Table.from_batches([batch(group["lang"][:1].to_pylist(), 0, [counts])])

    counted = rows.mapInArrow(count, schema).groupBy("lang", "shard").applyInArrow(total, schema)
    return {r.lang: np.array(r.counts) for r in counted.groupBy("lang").applyInArrow(total, schema).collect()}


def predict_language(text: Column, counts: dict[str, np.ndarray]) -> Column:
    """The likeliest language of a text and its probability, as struct<lang, score>.

    A text that is null or has no letter gets `und` and 0, and so does every text if no language
    was learned. Equal probabilities go to the language first in the alphabet. Each row is judged by
    itself, from its whole text, so repeated rows get equal results.
    """
    names = sorted(counts)
    shares = [(counts[n] + 0.5) / (counts[n] + 0.5).sum() for n in names]
    logs = np.log(np.array(shares).reshape(len(names), _CELLS)).astype(np.float32)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for a, b in text_parts(texts, _BYTES, _TEXTS):
            part = texts[a:b]
            likely = np.zeros((len(names), len(part)))
            for cells, owner in _grams(part):
                for row, log in zip(likely, logs):
                    row += np.bincount(owner, log[cells], len(part))
            known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(names)
            best = likely.argmax(0) if names else np.zeros(len(part), int)
            sums = np.exp(likely - likely.max(0)).sum(0) if names else np.ones(len(part))
            lang += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            score.append(np.where(known, 1 / sums, 0.0))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.concatenate([np.zeros(0), *score]))], ["lang", "score"])

    return predict(text)
