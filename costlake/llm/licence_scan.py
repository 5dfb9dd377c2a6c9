"""Finds the licence of each file of a source tree, from notices in the file or from the directories above.

Every file is compared with known licences by the cosine of sparse TF-IDF vectors: its single lines
and its paragraphs with short notices, tags and headers, its comments and the file as a whole with
full licence texts. Files named like a licence speak for their directory; a file without a notice of
its own takes the licence of the nearest directory above it that has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.llm.word_hashes import ASCII_PUNCTUATION, hash_words, spans, split_words

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
        "the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_GNU_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} version {1} "
             "as published by the Free Software Foundation.")
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"
#: Usual notices, titles and the telling paragraph of standard headers, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007", _GNU.format(_AGPL, "3"), _GNU_ONLY.format(_AGPL, "3")],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with "
        "this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, "
        'Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.", "Licensed under the BSD 3-Clause License.", "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "GNU General Public License Version 2, June 1991",
                _GNU.format(_GPL, "2"), _GNU_ONLY.format(_GPL, "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License Version 3, 29 June 2007",
                _GNU.format(_GPL, "3"), _GNU_ONLY.format(_GPL, "3")],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999", _GNU.format(_LGPL, "2.1"), _GNU_ONLY.format(_LGPL, "2.1")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "GNU Lesser General Public License Version 3, 29 June 2007", _GNU.format(_LGPL, "3"), _GNU_ONLY.format(_LGPL, "3")],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
for _name, _texts in NOTICES.items():
    _texts += [f"SPDX-License-Identifier: {_name}{end}" for end in (("", "-only", "-or-later") if "GPL" in _name else ("",))]
#: Names of files that hold the licence of their directory.
LICENCE_FILES = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)([.-][^/]*)?$"
#: Who holds the copyright says nothing about the licence.
_HOLDER = r"(?i)copyright\s*(?:\(c\)|©|\d{4})"
_COMMENT = r"(?i)^\s*(?:#|//|/?\*|;|--|%|\.\.|dnl\b|rem\b)"
_COMMENT_END = r"\*/|-->"
_TEXTS = 1000
_ROWS = 500


def licence_texts() -> dict[str, list[str]]:
    """Full licence texts by SPDX identifier."""
    folder = resources("costlake.llm") / "licence_texts"
    return {f.name.removesuffix(".txt"): [f.read_text(encoding="utf-8")] for f in folder.iterdir() if f.name.endswith(".txt")}


class _Templates:
    """Unit TF-IDF vectors of known texts over their own words."""

    def __init__(self, texts: dict[str, list[str]]):
        self.names = np.array([name for name, own in sorted(texts.items()) for _ in own], object)
        words = split_words(pa.array([t for _, own in sorted(texts.items()) for t in own], pa.string()), ASCII_PUNCTUATION, lower=True)
        self.vocabulary, number = np.unique(hash_words(words), return_inverse=True)
        counts = np.zeros((len(self.names), len(self.vocabulary) + 1))
        np.add.at(counts, (np.repeat(np.arange(len(self.names)), words.counts()), number), 1)
        # The last place stands for all words that no template has; they are the rarest.
        self.idf = 1 + np.log((1 + len(self.names)) / (1 + (counts > 0).sum(0)))
        self.vectors = counts * self.idf
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True)

    def best(self, hashes: np.ndarray, passage: np.ndarray, text_of: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the name of the template that one of its passages is most similar to, and how similar.

        `passage` has the ascending passage number of each word, and `text_of` the text of each passage.
        """
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        number = np.where(known, number, len(self.vocabulary))
        # Most passages share next to no word with any template, and need no vector.
        sizes = np.bincount(passage, minlength=len(text_of))
        rows = np.flatnonzero(np.bincount(passage[known], minlength=len(text_of)) * 2 >= np.maximum(sizes, 4))
        which, score = np.zeros(texts, np.int64), np.zeros(texts)
        ends = np.cumsum(sizes)
        for a in range(0, len(rows), _ROWS):
            part = rows[a : a + _ROWS]
            words = spans(ends[part] - sizes[part], sizes[part])
            places = np.repeat(np.arange(len(part)), sizes[part]) * len(self.idf) + number[words]
            weighed = np.bincount(places, minlength=len(part) * len(self.idf)).reshape(len(part), -1) * self.idf
            cosine = (weighed @ self.vectors.T) / np.linalg.norm(weighed, axis=1, keepdims=True)
            best = cosine.max(1)
            order = np.lexsort((-np.arange(len(part)), best))  # the best passage is written last; of equals, the first
            order = order[best[order] > score[text_of[part[order]]]]
            score[text_of[part[order]]] = best[order]
            which[text_of[part[order]]] = cosine.argmax(1)[order]
        return self.names[which], score


def _own_licences(texts: pa.Array, notices: _Templates, full: _Templates) -> tuple[np.ndarray, np.ndarray]:
    """The licence that each text is most similar to, and how similar."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy())
    lines = lines.flatten()
    words = split_words(lines, ASCII_PUNCTUATION, lower=True)
    hashes, sizes = hash_words(words), words.counts()
    line = np.repeat(np.arange(len(lines)), sizes)
    matches = lambda pattern: pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    comment, holder = matches(_COMMENT), matches(_HOLDER)
    before = lambda flags: np.concatenate([[False], flags[:-1]])
    # Lines after the start of a block comment need no mark of their own.
    turns = (comment != before(comment)) & ~before(matches(r"^\s*/\*")) | before(matches(_COMMENT_END))
    section = (np.diff(text_of, prepend=-1) != 0) | turns
    bare = (sizes == 0) | holder
    paragraph = section | bare | before(bare)

    name, score = notices.best(hashes, line, text_of, len(texts))
    told = ~holder[line]
    hashes, line = hashes[told], line[told]
    whole = np.arange(len(texts))
    for templates, begins in ((notices, paragraph), (full, section), (full, None)):
        passage = text_of[line] if begins is None else (np.cumsum(begins) - 1)[line]
        other, similar = templates.best(hashes, passage, whole if begins is None else text_of[begins], len(texts))
        name, score = np.where(similar > score, other, name), np.maximum(similar, score)
    return name, score


def scan_licences(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.8, id_column: str = "doc_id",
                  path_column: str = "path", text_column: str = "text") -> DataFrame:
    """The licence of each file as (id, path, own_licence, similarity, licence, licence_path), one row for each input row.

    `own_licence` is the licence whose notice, header or full text the file holds, null below the
    least similarity. `notices` are texts to look for in place of the usual ones.
    `licence` is that or, failing it, the licence of the nearest directory at or above the file
    with a licence file, whose path is in `licence_path`. Of several licence files in a directory
    the most similar counts, then the first by path. Null and empty texts have no notice; a null
    path inherits nothing; both may still have the other.
    """
    short, full = (_Templates(texts) for texts in ((NOTICES, licence_texts()) if notices is None else (notices, notices)))
    id_type = files.schema[id_column].dataType.simpleString()
    rows = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), _TEXTS):
                part = batch.slice(a, _TEXTS)
                name, score = _own_licences(part["text"], short, full)
                own = pa.array(name, pa.string(), mask=score < least)
                yield pa.RecordBatch.from_arrays([part["id"], part["path"], own, pa.array(score)], ["id", "path", "own_licence", "similarity"])

    found = rows.mapInArrow(scan, f"id {id_type}, path string, own_licence string, similarity double")
    found = found.withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", ""))
    spoken = (found.where(F.col("own_licence").isNotNull() & F.col("path").rlike(LICENCE_FILES)).groupBy(F.col("directory").alias("above"))
              .agg(F.min(F.struct(-F.col("similarity"), "path", F.col("own_licence").alias("licence"))).alias("of")))
    # Each directory is joined once with all directories above it, whatever number of files it has.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    near = (found.select("directory").where("directory IS NOT NULL").distinct().withColumn("above", F.explode(F.array_distinct(above)))
            .join(spoken, "above").groupBy("directory").agg(F.max_by("of", F.length("above")).alias("of")))
    inherited = found.join(near, "directory", "left")
    own = F.col("own_licence").isNotNull()
    return inherited.select(F.col("id").alias(id_column), "path", "own_licence", "similarity", F.coalesce("own_licence", "of.licence").alias("licence"),
                            F.when(own, F.col("path")).otherwise(F.col("of.path")).alias("licence_path"))
