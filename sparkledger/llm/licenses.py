"""Licence statements in documents, found by a trained paragraph classifier.

A logistic regression over the words and word pairs of known licence statements
names the family of a paragraph, ``unknown`` for a licence of no listed family,
or none. It is trained on statements built from the families' names and notices,
from those of other licences and from made-up names, cut and mixed with running
text, against paragraphs of the corpus. The least probability that counts is set on held-out
paragraphs, and a prediction must also agree with a template of its family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import chunks, mix, span_hashes, word_bounds

#: Families, with the names they go by and a sentence from their notice.
FAMILIES = {
    "MIT": (["MIT License", "MIT"], "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "Apache": (["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"], "you may not use this file except in compliance with the License"),
    "BSD": (["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause"],
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "GPL": (["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL v3", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later",
             "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"],
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "LGPL": (["GNU Lesser General Public License, version 3", "GNU Lesser General Public License, version 2.1", "LGPL-3.0", "LGPL-3.0-only",
              "LGPL-3.0-or-later", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"],
             "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License"),
    "MPL": (["Mozilla Public License, version 2.0", "MPL-2.0"], "This Source Code Form is subject to the terms of the Mozilla Public License"),
    "CC BY": (["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"], "Creative Commons Attribution License"),
    "CC BY-SA": (["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"], "Creative Commons Attribution-ShareAlike License"),
    "CC BY-NC": (["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
                 "Creative Commons Attribution-NonCommercial License"),
}
#: The family of statements of all other licences.
UNKNOWN = "unknown"
#: Names and notices of some other licences.
UNLISTED = (["ISC License", "ISC", "Eclipse Public License 2.0", "EPL-2.0", "CC0 1.0 Universal", "CC0-1.0", "Unlicense", "Boost Software License 1.0",
             "zlib License", "Artistic License 2.0", "European Union Public Licence 1.2", "proprietary license", "commercial license"],
            ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
             "This is free and unencumbered software released into the public domain",
             "This software is proprietary and confidential", "Unauthorized copying of this file is strictly prohibited"])
#: What made-up names of licences end with.
ENDINGS = ("License", "Licence", "Public License", "License, version 1.0", "Public License, version 2.0", "License 3.0", "International License")
STATEMENTS = ("Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "This work is licensed under the {}.",
              "This project is distributed under the terms of the {}.", "SPDX-License-Identifier: {}")
#: A word that no text without a licence has, whatever follows it.
TAG = "SPDX-License-Identifier"
#: Statements that speak of licences without granting one.
OTHERS = ("The driver lost the license after the accident.", "Version 2.0 of the program is free for any person.", "All rights reserved.",
          "You may not use this file.", "The terms of the work are public.", "A license is required to sell software of this version.",
          "This work is in the public library.", "The film was released under the title of the book.", "The doctor was licensed under the old law.",
          "The goods are distributed under the terms of the contract.", "The commons are free to any person in this city.")
#: Paragraphs of the corpus that the classifier is trained against, at most.
BACKGROUND = 2_000
#: Least share of a template's word pairs in a paragraph that confirms it.
AGREEMENT = 0.6
#: Share of accepted held-out paragraphs that must be right.
PRECISION = 0.99

_U = np.uint64


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word pairs of each text, without marks at the words' ends, and the texts they are in."""
    starts, ends, first = word_bounds(data, offsets)
    for _ in range(2):
        ends = ends - ((ends - starts > 1) & np.isin(data[ends - 1], np.frombuffer(b".,;:!?)\"'", np.uint8)))
    starts = starts + ((ends - starts > 1) & np.isin(data[starts], np.frombuffer(b"(\"'", np.uint8))) if len(starts) else starts
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words = span_hashes(data, starts, ends)
    with np.errstate(over="ignore"):
        pairs = mix(words[:-1] * _U(3) + words[1:])
    same = own[:-1] == own[1:]
    return np.r_[words, pairs[same]], np.r_[own, own[:-1][same]]


def _of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.unique(_features(data, np.array([0, len(data)]))[0])


class LicenceModel:
    """Weights per known word or pair and family (the first column: none, the last: unknown), and the templates."""

    def __init__(self, background: list[str], seed: int = 11, families: dict[str, tuple[list[str], str]] = FAMILIES):
        rng = np.random.default_rng(seed)
        self.names = ["", *families, UNKNOWN]
        other = len(families) + 1
        listed = [(k + 1, names, [notice]) for k, (names, notice) in enumerate(families.values())]
        templates = [(k, s) for k, names, notices in [*listed, (other, *UNLISTED)]
                     for s in [*notices, *(form.format(name) for name in names for form in STATEMENTS)]]
        forms = (*STATEMENTS, "This file is subject to the terms of the {}.")
        # a licence by any name is told by the words around the name
        self.templates = [(k, _of(s)) for k, s in templates] + [
            (other, _of(s)) for s in [TAG, *(form.format(end) for form in forms for end in ("License", "Licence"))]]
        self.tag = _of(TAG)
        self.known = np.unique(np.concatenate([x for _, x in self.templates]))
        filler = " ".join(background).split() or ["text"]
        rows = [(0, p) for p in background] + [(0, p) for p in OTHERS] * 20
        words = lambda: " ".join(filler[int(k)] for k in rng.integers(0, len(filler), int(rng.integers(1, 4))))
        made_up = [(other, s) for _ in range(15) for end in ENDINGS for s in [f"{TAG}: {words()}", *(form.format(f"{words()} {end}") for form in forms)]]
        for family, text in templates * 12 + made_up:
            words = text.split()
            if len(words) > 8:
                cut = int(rng.integers(0, 3))
                words = words[cut:]
            around = int(rng.integers(0, 12))
            at = int(rng.integers(0, len(filler)))
            rows.append((family, " ".join(filler[at:at + around] + words + filler[at + around:at + 2 * around])))
        x = np.zeros((len(rows), len(self.known) + 1), np.float32)
        x[:, -1] = 1
        for k, (_, text) in enumerate(rows):
            x[k, np.flatnonzero(np.isin(self.known, _of(text)))] = 1
        y = np.array([family for family, _ in rows])
        train = rng.random(len(rows)) < 0.8
        self.weights = np.zeros((x.shape[1], len(self.names)), np.float32)
        target, speed = np.eye(len(self.names), dtype=np.float32)[y[train]], np.zeros_like(self.weights)
        for _ in range(300):
            speed = 0.9 * speed - (x[train].T @ (self._softmax(x[train] @ self.weights) - target) / train.sum() + 1e-4 * self.weights)
            self.weights += 0.5 * speed
        held = self._softmax(x[~train] @ self.weights)
        best, chance = held[:, 1:].argmax(1) + 1, held[:, 1:].max(1)
        right = best == y[~train]
        self.least = next((t for t in np.arange(0.3, 1, 0.05) if right[chance >= t].mean() >= PRECISION), 0.95) if len(right) else 0.5

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def classify(self, found: np.ndarray) -> tuple[str, float, float] | None:
        """Family, probability and agreement with its best template, or None for no licence."""
        chances = self._softmax(self.weights[np.flatnonzero(np.isin(self.known, found))].sum(axis=0, keepdims=True) + self.weights[-1:])[0]
        best = int(chances[1:].argmax()) + 1
        if chances[best] < (max(self.least, 0.5) if self.names[best] == UNKNOWN else self.least):
            return None
        agreement = max(float(np.isin(t, found).mean()) for k, t in self.templates if k == best)
        return (self.names[best], float(chances[best]), agreement) if agreement >= AGREEMENT else None


def _scan(model: LicenceModel):
    maybe = np.zeros(1 << 20, bool)
    maybe[model.known & _U((1 << 20) - 1)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("id"), []
            for row, _, data, offsets in chunks(batch.column("text")):
                lines = np.unique(np.r_[offsets, np.flatnonzero(data == 10) + 1])
                hashes, own = _features(data, lines)
                near = np.flatnonzero(maybe[hashes & _U((1 << 20) - 1)])
                near = near[np.isin(hashes[near], model.known)]
                order = near[np.argsort(own[near], kind="stable")]
                for part in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
                    if (len(part) > 2 or np.isin(hashes[part], model.tag).any()) and (found := model.classify(hashes[part])):
                        start, end = lines[own[part[0]]], lines[own[part[0]] + 1]
                        doc = int(np.searchsorted(offsets, start, "right")) - 1
                        out.append((ids[row + doc].as_py(), int(np.searchsorted(lines, start) - np.searchsorted(lines, offsets[doc])),
                                    *found, data[start:end].tobytes().decode().strip()))
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (
                ids.type, pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()))], ["id", "paragraph", "family", "probability", "agreement", "text"])
    return run


def find_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  families: dict[str, tuple[list[str], str]] = FAMILIES) -> DataFrame:
    """Licence statements of every whole text: one row per paragraph (line) that holds one.

    Returns the id, ``paragraph`` (counted from 0), ``family`` (one of
    ``families``, or ``unknown`` for any other licence), ``probability``,
    ``agreement`` (share of the best template found) and the paragraph's text.
    Null and empty texts have none. The classifier is trained against at most
    ``BACKGROUND`` paragraphs, chosen by a hash; all documents are scanned.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    line = F.element_at(F.split("text", "\n"), 1)
    sample = (docs.where("text is not null").select(F.xxhash64("id").alias("key"), F.substring(line, 1, 2000).alias("line"))
              .where(~F.col("line").rlike("(?i)licen|copyright|creative commons|gnu")).orderBy("key", "line").limit(BACKGROUND))
    model = LicenceModel([r["line"] for r in sample.collect()], families=families)
    return docs.mapInArrow(_scan(model), f"id {dict(documents.dtypes)[id_col]}, paragraph long, family string, probability double, "
                                         "agreement double, text string").withColumnRenamed("id", id_col)
