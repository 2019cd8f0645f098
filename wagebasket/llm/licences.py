"""Licences of files: texts and notices matched to templates by TF-IDF, and passed on from the nearest folder above."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.staging import stage
from wagebasket.llm.words import slices

_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License "
        "as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.")
#: Usual notices and headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", "GNU GENERAL PUBLIC LICENSE Version 2", _GNU.format("General", "2")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE Version 3", _GNU.format("General", "3")),
    "LGPL-2.1": ("This library is licensed under the GNU Lesser General Public License, version 2.1.", _GNU.format("Lesser General", "2.1")),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3.", _GNU.format("Lesser General", "3")),
    "MPL-2.0": ("This file is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}
_TAGGED = ("Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
           *(f"{n}{end}" for n in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0") for end in ("", "-only", "-or-later")))
_WORD = re.compile("[a-z0-9]+(?:[.-][a-z0-9]+)*")
_LICENCE_FILE = "(?i)^(licen[cs]e|copying|notice)"


def usual_notices() -> list[tuple[str, str]]:
    """Notices, headers and SPDX tags, as (licence, text)."""
    tags = [(re.sub("-only$|-or-later$", "", t), f"SPDX-License-Identifier: {t}") for t in _TAGGED]
    return [(k, v) for k, texts in NOTICES.items() for v in texts] + tags


def full_texts() -> list[tuple[str, str]]:
    """Whole licences, as (licence, text)."""
    return [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


class Templates:
    """Templates as unit TF-IDF vectors of their terms: words, or pairs of neighbours.

    Pairs suit long texts: all English prose shares its words with them, but hardly any pairs.
    """

    def __init__(self, texts: list[tuple[str, str]], pairs: bool, least: float):
        self.pairs, self.least = pairs, least
        counts = [Counter(self.terms(_WORD.findall(text.lower()))) for _, text in texts]
        spread = Counter(t for c in counts for t in c)
        rare = lambda n: math.log((1 + len(texts)) / (1 + n)) + 1
        self.code = {t: i for i, t in enumerate(spread)}
        self.idf = np.array([*map(rare, spread.values()), rare(0)])
        self.known = []
        for (name, _), count in zip(texts, counts):
            weight = np.zeros(len(self.idf))
            weight[[self.code[t] for t in count]] = list(count.values())
            weight *= self.idf
            self.known.append((name, sum(count.values()), weight / np.linalg.norm(weight)))
        # Terms of which a passage must have one: a template's others, its shortest, weigh too little together.
        self.needed: set[str] = set()
        for (_, _, weight), count in zip(self.known, counts):
            order = sorted(count, key=lambda t: (len(t), t))
            mass = np.cumsum([weight[self.code[t]] ** 2 for t in order])
            self.needed.update(order[np.searchsorted(mass, least**2 - 1e-6):])

    def terms(self, words: list[str]) -> list[str]:
        return list(map(" ".join, zip(words, words[1:]))) if self.pairs else words

    def best(self, texts: list[list[str]]) -> dict[int, tuple[float, str]]:
        """Score and licence of each text's passage that is closest to a template of its length, from ``least`` on.

        Passages begin at every term, for long templates at every sixteenth of their length.
        """
        parts = [() if self.needed.isdisjoint(part := self.terms(words)) else part for words in texts]
        terms = [t for part in parts for t in part]
        size = np.array([len(part) for part in parts], np.int64)
        end = np.cumsum(size)
        text, last = np.repeat(np.arange(len(size)), size), np.repeat(end, size)
        place = np.arange(len(terms)) - np.repeat(end - size, size)
        other = len(self.code)
        ids = np.fromiter((self.code.get(t, other) for t in terms), np.int64, len(terms))
        x = self.idf[ids]
        squares = np.concatenate(([0.0], np.cumsum(x * x)))
        found: dict[int, tuple[float, str]] = {}
        for name, n, weight in self.known:
            dots = np.concatenate(([0.0], np.cumsum(x * weight[ids])))
            a = np.flatnonzero(place % max(1, n // 16) == 0)
            b = np.minimum(a + n, last[a])
            dot = dots[b] - dots[a]
            # Repeated terms only make a passage's vector longer, so this is the most that its score can be.
            most = dot / np.sqrt(squares[b] - squares[a])
            near = np.flatnonzero(most >= self.least - 1e-9)
            for i in near[np.argsort(-most[near], kind="stable")].tolist():
                k = int(text[a[i]])
                if k in found and most[i] < found[k][0] - 1e-9:
                    continue
                count = Counter(terms[a[i]:b[i]])
                norm = math.sqrt(sum((c * self.idf[self.code.get(t, other)]) ** 2 for t, c in count.items()))
                score = round(float(dot[i]) / norm, 9)
                if score >= self.least:
                    found[k] = max(found.get(k, (0.0, "")), (score, name))
        return found


def notices(files: DataFrame, least: float) -> DataFrame:
    """The best licence of each path with a passage at ``least`` as close to a template: path, licence, score.

    A whole licence text counts before the notices and headers that it may quote.
    """
    whole, short = Templates(full_texts(), True, least), Templates(usual_notices(), False, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = [_WORD.findall(t.as_py().lower()) for t in batch.column("text")]
            best = short.best(words) | whole.best(words)
            rows = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path").take(pa.array(rows, pa.int64())), pa.array([best[i][1] for i in rows], pa.string()),
                 pa.array([best[i][0] for i in rows], pa.float64())], ["path", "licence", "score"])

    scores = files.select("path", "text").mapInArrow(run, "path string, licence string, score double")
    return scores.groupBy("path").agg(F.max(F.struct("score", "licence")).alias("best")).select("path", "best.licence", "best.score")


def scan_licences(files: DataFrame, least: float = 0.8) -> DataFrame:
    """The licence of every file: that of its own text or notice, or that of a licence file in the nearest folder above.

    ``files`` has path (parts split by ``/``) and text. Returns path, licence, score, and origin: ``own``, the
    folder that the licence comes from, or null where there is none.

    A licence file is one whose name begins with licence, license, copying or notice; of several in a folder the
    closest match counts. Null texts have no notice, and null paths no folder and no licence. Rows with the same
    path get the same licence. Other columns are ignored, and an empty table gives an empty one.
    """
    files = files.select("path", "text")
    own = stage(notices(files.where("path is not null and text is not null"), least), "notices")
    folder = lambda c: F.regexp_replace(c, "/?[^/]*$", "")
    given = (own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(_LICENCE_FILE)).groupBy(folder("path").alias("above"))
             .agg(F.max(F.struct("score", "licence")).alias("best")))
    folders = files.where("path is not null").select(folder("path").alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(given, "above").groupBy("folder")
               .agg(F.max_by(F.struct("above", "best"), F.length("above")).alias("from")))
    return (files.select("path", folder("path").alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("licence", "from.best.licence").alias("licence"),
                    F.coalesce("score", "from.best.score").alias("score"),
                    F.when(F.col("licence").isNotNull(), "own").otherwise(F.col("from.above")).alias("origin")))
