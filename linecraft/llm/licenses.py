"""Licence scans: passages compared with licence texts and notices by Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
        "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = (("GPL", "2", "2.0"), ("GPL", "3", "3.0"), ("LGPL", "2.1", "2.1"), ("LGPL", "3", "3.0"), ("AGPL", "3", "3.0"))

#: Licence notices by SPDX identifier, in their usual wordings.
LICENSE_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-2.0-or-later", "This work is licensed under the GNU Lesser General Public License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"{short}-{spdx}", text.format(name=_GNU[short], short=short, version=version))
      for short, version, spdx in _GNU_VERSIONS for text in (
          "This work is licensed under the {name}, version {version}.",
          "This work is licensed under the {short} v{version}.",
          "This work is licensed under the {short}v{version}.",
          "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
          "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
          "This program is free software; you can redistribute it and/or modify it under the terms of the {name} version "
          "{version} as published by the Free Software Foundation.")),
    *((f"CC-{short}-{version}", text.format(name=name, short=short, version=version, port=port))
      for short, name in _CREATIVE_COMMONS.items() for version, port in (("4.0", "International"), ("3.0", "Unported")) for text in (
          "Licensed under CC {short} {version}.",
          "This work is licensed under a Creative Commons {name} {version} {port} License.")),
    *((f"CC-{short}-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
       f"conditions of this Creative Commons {name} 4.0 International Public License.") for short, name in _CREATIVE_COMMONS.items()),
)
LEAST_SIMILARITY = 0.8
#: Templates of up to so many bigrams are notices, in which a version number must be the same.
NOTICE_BIGRAMS = 60
_WORD = re.compile(r"[^\W_]+")
_DIGIT = re.compile(r"\d")


def license_templates() -> tuple[tuple[str, str], ...]:
    """(SPDX identifier, text) of all notices and of the full licence texts that come with the package."""
    texts = [f for f in resources.files("linecraft.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return LICENSE_NOTICES + tuple(sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in texts))


def word_bigrams(text: str) -> Counter:
    """Bigrams of the lower-cased words, with their counts; punctuation separates words."""
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


class TemplateIndex:
    """Finds the passages of a text that resemble a template, wherever they begin and end.

    With a and b bigrams, the Dice coefficient is at most 2 min(a, b) / (a + b). This
    bounds the length of a passage, and the bigrams it must share with the template:
    texts that share fewer are not searched.
    """

    def __init__(self, templates, least: float = LEAST_SIMILARITY):
        counted = [(name, bigrams) for name, text in templates if (bigrams := word_bigrams(text))]
        self.least = least
        self.names = [name for name, _ in counted]
        self.sizes = np.array([sum(bigrams.values()) for _, bigrams in counted], dtype=np.int64)
        self.fewest = np.ceil(self.sizes * least / (2 - least) - 1e-9)
        self.most = (self.sizes * (2 - least) / least + 1e-9).astype(np.int64)
        self.words = {w: n for n, w in enumerate(sorted({w for _, bigrams in counted for b in bigrams for w in b}), 1)}
        codes = [[self.words[a] * (len(self.words) + 1) + self.words[b] for a, b in bigrams] for _, bigrams in counted]
        self.codes = np.unique(np.array([c for row in codes for c in row], dtype=np.int64))
        self.counts = np.zeros((len(self.codes), len(counted)), dtype=np.int32)
        self.numbers = []
        for n, (_, bigrams) in enumerate(counted):
            at = np.searchsorted(self.codes, codes[n])
            self.counts[at, n] = list(bigrams.values())
            self.numbers.append([i for i, (a, b) in zip(at, bigrams) if self.sizes[n] <= NOTICE_BIGRAMS
                                 and _DIGIT.search(b) and not _DIGIT.search(a)])

    def passages(self, text: str) -> list[tuple[str, float, int]]:
        """(licence, Dice coefficient, line) of every passage found, in their order; lines count from 0.

        Of passages that overlap, the one with the most equal bigrams less the different
        ones stays, so that a full text wins over a notice within it. Ties go to the
        smaller template, then by name.
        """
        lowered = text.lower()
        words = _WORD.findall(lowered)
        ids = np.fromiter(map(self.words.get, words, repeat(0)), dtype=np.int64, count=len(words))
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        if not len(self.sizes) or len(at) < self.fewest.min():
            return []
        codes = ids[at] * (len(self.words) + 1) + ids[at + 1]
        bigrams = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[bigrams] == codes
        at, bigrams = at[known], bigrams[known]
        distinct, counts = np.unique(bigrams, return_counts=True)
        shared = np.minimum(self.counts[distinct], counts[:, None]).sum(axis=0)
        found = sorted(p for n in np.flatnonzero(shared >= self.fewest) for p in self._resembling(n, at, bigrams))
        taken, kept = np.zeros(len(words), dtype=bool), []
        for _, _, name, dice, start, end in found:
            if not taken[start:end].any():
                taken[start:end] = True
                kept.append((start, name, dice))
        return _with_lines(lowered, sorted(kept))

    def _resembling(self, n: int, at: np.ndarray, bigrams: np.ndarray) -> Iterator[tuple]:
        """The best passage from each word where one can begin: (rank, template size, licence, Dice, start, end).

        A bigram counts only as often as the template has it. A passage that could take
        in one more shared bigram to its left would be better with it, so none begins there.
        """
        size, most, limit = self.sizes[n], self.most[n], self.counts[bigrams, n]
        at, bigrams, limit = at[limit > 0], bigrams[limit > 0], limit[limit > 0]
        every = np.arange(len(at))
        order = np.argsort(bigrams, kind="stable")
        grouped, step = bigrams[order], limit[order]
        earlier, later = every - step, every + step
        full_since, full_at = np.full(len(at), -1), np.full(len(at), np.iinfo(np.int64).max)
        has = earlier >= np.searchsorted(grouped, grouped)
        full_since[order[has]] = order[earlier[has]]
        has = later < np.searchsorted(grouped, grouped, side="right")
        full_at[order[has]] = at[order[later[has]]]
        ends = np.searchsorted(at, at + most)
        begins = ends - every >= self.fewest[n]
        begins[1:] &= (at[1:] != at[:-1] + 1) | (full_at[:-1] <= at[:-1] + most)
        numbers = [np.flatnonzero(bigrams == b) for b in self.numbers[n]]
        for k in np.flatnonzero(begins):
            nexts = [places[i] if (i := np.searchsorted(places, k)) < len(places) else len(at) for places in numbers]
            first = max(nexts, default=k)
            if first >= ends[k]:
                continue
            equal = np.cumsum(full_since[k:ends[k]] < k)[first - k:]
            length = at[first:ends[k]] - at[k] + 1
            dice = 2 * equal / (size + length)
            best = dice.argmax()
            if dice[best] >= self.least:
                yield (int(size + length[best] - 4 * equal[best]), int(size), self.names[n], float(dice[best]),
                       int(at[k]), int(at[k] + length[best] + 1))


def _with_lines(text: str, found: list[tuple[int, str, float]]) -> list[tuple[str, float, int]]:
    """Replaces the number of each passage's first word by that of its line."""
    words, passed, line, place, out = _WORD.finditer(text), 0, 0, 0, []
    for start, name, dice in found:
        begin = next(islice(words, start - passed, None)).start()
        line += text.count("\n", place, begin)
        passed, place = start + 1, begin
        out.append((name, dice, line))
    return out


def find_licenses(text: Column, templates=None, least: float = LEAST_SIMILARITY) -> Column:
    """Array of struct(license, similarity, line) for whole texts, one for each passage that resembles a template.

    ``templates`` are pairs of licence and text, by default those of ``license_templates``.
    A passage may begin and end anywhere and run over many lines; ``line`` is the one it
    begins in, counted from 0. Null and empty texts have no licences.
    """
    templates = license_templates() if templates is None else templates

    @F.pandas_udf("array<struct<license: string, similarity: double, line: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TemplateIndex(templates, least)
        for texts in batches:
            yield pd.Series([[dict(zip(("license", "similarity", "line"), p)) for p in index.passages(text or "")]
                             for text in texts], dtype=object)

    return scan(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: (doc_id, licenses, similarity, lines); documents without one have empty lists."""
    documents = read_corpus_table(spark, data_dir, "documents")
    found = documents.select("doc_id", find_licenses(F.col("text")).alias("found"))
    return found.select("doc_id", F.array_sort(F.array_distinct("found.license")).alias("licenses"),
                        F.array_max("found.similarity").alias("similarity"), F.col("found.line").alias("lines"))
