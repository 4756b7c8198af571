"""Licence notices in documents, by similarity to templates.

Texts are compared with every template by the Dice coefficient of their distinct
word pairs: twice the shared ones over the sum of both sizes.  Two sets of very
different size cannot reach the threshold, so most templates are ruled out before
anything is compared.  Besides lines and whole documents, runs of words are compared
wherever enough pairs of a template stand close together; that finds notices that
are wrapped over several lines or have other words around them.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import ALNUM, SpanHash, TextBlock, byte_class, runs, shingle_hashes, text_blocks
from starloom.tables import table_path

DICE = 0.8
#: Notices in the wording their licences recommend or that is in common use.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Released under the 3-Clause BSD License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 text": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC0-1.0": "This work has been dedicated to the public domain under CC0 1.0.",
    "Apache-2.0 short": "Licensed under the Apache License 2.0.",
    "MIT short": "Licensed under the MIT License.",
    "BSD short": "Licensed under the BSD License.",
    "BSD header": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"),
    "BSD-3-Clause text": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."),
    "GPL-3.0 short": "Licensed under the GNU General Public License v3.0.",
    "GPL-2.0 short": "Licensed under the GNU General Public License v2.0.",
    **{f"{name} header": (
        f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.") for name, kind, title, version in (
            ("GPL-3.0", "program", "General Public", "3"), ("GPL-2.0", "program", "General Public", "2"),
            ("LGPL-3.0", "library", "Lesser General Public", "3"), ("LGPL-2.1", "library", "Lesser General Public", "2.1"),
            ("AGPL-3.0", "program", "Affero General Public", "3"))},
    "GPL-2.0-only header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation."),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    **{f"CC-{name}-4.0 text": f"This work is licensed under a Creative Commons {title} 4.0 International License."
       for name, title in (("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                           ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}
_LINE = ~byte_class((0x0A, 0x0A), (0x0D, 0x0D))
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("score", pa.float64())]))


def _pairs(block: TextBlock, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word pairs and the part, between two ``offsets``, that each is in."""
    words = runs(block.data, offsets, ALNUM)
    hashes, bounds = shingle_hashes(SpanHash(block.data)(words.starts, words.ends), words.bounds, 2)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


class Passage(NamedTuple):
    """A run ``start:end`` of the word pairs of a block that resembles template ``k``."""

    shared: int
    score: float
    k: int
    start: int
    end: int


def apart(passages: list[Passage]) -> list[Passage]:
    """Passages that do not overlap; of those that do, the one with most shared pairs, then the most similar."""
    kept: list[Passage] = []
    taken: list[int] = []
    for p in sorted(passages, key=lambda p: (-p.shared, -p.score, p.k, p.start)):
        at = bisect(taken, p.start)
        if at % 2 == 0 and (at == len(taken) or taken[at] >= p.end):
            taken[at:at] = [p.start, p.end]
            kept.append(p)
    return kept


class Templates:
    """Word pairs of all templates: the templates that hold pair ``k`` are ``holds[k]``."""

    def __init__(self, texts: dict[str, str]):
        self.names = list(texts)
        block = next(text_blocks(iter([pa.record_batch([pa.array(list(texts.values()))], names=["text"])])))
        hashes, owner = _pairs(block, block.offsets)
        self.sizes = np.bincount(owner, minlength=len(texts))
        self.pairs, which = np.unique(hashes, return_inverse=True)
        self.holds = np.zeros((len(self.pairs), len(texts)), dtype=bool)
        self.holds[which, owner] = True

    def similar(self, block: TextBlock, offsets: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """Part, template and score wherever the score is at least ``least``."""
        hashes, owner = _pairs(block, offsets)
        sizes = np.bincount(owner, minlength=len(offsets) - 1)
        place = np.minimum(np.searchsorted(self.pairs, hashes), len(self.pairs) - 1)
        fits = (sizes >= self.sizes.min() * least / (2 - least)) & (sizes <= self.sizes.max() * (2 - least) / least)
        known = (self.pairs[place] == hashes) & fits[owner]
        parts, first = np.unique(owner[known], return_index=True)
        if not len(parts):
            return
        shared = np.add.reduceat(self.holds[place[known]].astype(np.int64), first, axis=0)
        score = 2 * shared / (sizes[parts][:, None] + self.sizes)
        for i, k in zip(*np.nonzero(score >= least), strict=True):
            yield int(parts[i]), int(k), float(score[i, k])

    def passages(self, hashes: np.ndarray, bounds: np.ndarray, least: float) -> Iterator[Passage]:
        """From every place where enough pairs of a template follow closely, the run most similar to it.

        ``hashes`` are word pairs in reading order, those of text ``i`` being ``bounds[i]:bounds[i + 1]``.
        """
        place = np.minimum(np.searchsorted(self.pairs, hashes), len(self.pairs) - 1)
        hits = np.flatnonzero(self.pairs[place] == hashes)
        place = place[hits]
        text_ends = bounds[np.searchsorted(bounds, hits, "right")] if len(hits) else hits
        for k, size in enumerate(self.sizes.tolist()):
            fewest = max(1, math.ceil(size * least / (2 - least) - 1e-9))
            longest = int(size * (2 - least) / least + 1e-9)
            own = np.flatnonzero(self.holds[place, k])
            if len(own) < fewest:
                continue
            first, last = hits[own[:len(own) - fewest + 1]], hits[own[fewest - 1:]]
            limit = np.minimum(first + longest, text_ends[own[:len(first)]])
            wanted = self.pairs[self.holds[:, k]]
            for start, end in zip(first[last < limit].tolist(), limit[last < limit].tolist(), strict=True):
                run = hashes[start:end]
                fresh = np.zeros(len(run), dtype=bool)
                fresh[np.unique(run, return_index=True)[1]] = True
                shared = np.cumsum(fresh & np.isin(run, wanted))
                score = 2 * shared / (np.cumsum(fresh) + size)
                best = int(np.argmax(score))
                if score[best] >= least:
                    yield Passage(int(shared[best]), float(score[best]), k, start, start + best + 1)


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = DICE) -> DataFrame:
    """Add ``licenses``: the templates that a line, a run of words or the whole text resembles.

    Each has the template's name, its score and the number of the line where it starts,
    counted from 1 over lines that are not empty; line 0 stands for the whole text.  Of
    several templates like one line, the most similar counts, the first named one of
    equals.  A run of words counts unless it lies in such a line or is the notice that
    the whole text resembles; of notices that overlap, the one that shares most word
    pairs with its template counts.  NULL and empty texts have none.  A column of this
    name is replaced.
    """
    rest = docs.drop("licenses")
    shared = rest.sparkSession.sparkContext.broadcast(Templates(templates))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in text_blocks(batches):
            lines = runs(block.data, block.offsets, _LINE)
            owners = lines.owners()
            words = runs(block.data, block.offsets, ALNUM)
            hashes, bounds = shingle_hashes(SpanHash(block.data)(words.starts, words.ends), words.bounds, 2)
            offsets = np.append(lines.starts, len(block.data))
            like: dict[int, tuple[float, int]] = {}
            for part, k, score in known.similar(block, offsets, least) if len(owners) else ():
                like[part] = max(like.get(part, (0.0, 0)), (score, -k))
            whole: dict[int, tuple[float, int]] = {}
            for doc, k, score in known.similar(block, block.offsets, least):
                if lines.bounds[doc + 1] - lines.bounds[doc] > 1:
                    whole[doc] = max(whole.get(doc, (0.0, 0)), (score, -k))
            notices: list[list[Passage]] = [[] for _ in range(block.rows.num_rows)]
            inside = {}
            for part, (score, k) in like.items():
                doc = int(owners[part])
                shift = int(bounds[doc] - words.bounds[doc])
                start, end = (np.searchsorted(words.starts, offsets[part:part + 2]) + shift).tolist()
                end = max(start + 1, end - 1)
                inside[part] = end
                size = len(np.unique(hashes[start:end])) + int(known.sizes[-k])
                notices[doc].append(Passage(round(score * size / 2), score, -k, start, end))

            def line_of(doc: int, pair: int) -> int:
                word = words.starts[pair - bounds[doc] + words.bounds[doc]]
                return int(np.searchsorted(lines.starts, word, "right")) - 1

            for p in known.passages(hashes, bounds, least):
                doc = int(np.searchsorted(bounds, p.start, "right")) - 1
                if p.end > inside.get(line_of(doc, p.start), 0):
                    notices[doc].append(p)
            found = []
            for doc, passages in enumerate(notices):
                score, k = whole.get(doc, (0.0, 1))
                rows = [{"license": known.names[-k], "line": 0, "score": score}] if score else []
                for p in sorted(apart(passages), key=lambda p: p.start):
                    part = line_of(doc, p.start)
                    if p.k != -k or part in like:
                        rows.append({"license": known.names[p.k], "line": part - int(lines.bounds[doc]) + 1, "score": p.score})
                found.append(rows)
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(found, _FOUND)],
                                             names=[*block.rows.schema.names, "licenses"])

    kind = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("line", T.IntegerType()),
                                     T.StructField("score", T.DoubleType())]))
    return rest.mapInArrow(find, T.StructType([*rest.schema.fields, T.StructField("licenses", kind)]))


def licenses_query(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return find_licenses(docs).select(
        "doc_id", F.size("licenses").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("licenses"),
        F.array_max("licenses.score").alias("best_score"))
