"""Find licence notices in documents.

A logistic regression over hashed word unigrams and bigrams names the licence
family of every passage, or none.  It is trained on the notices below, whole and
in part, against passages of the corpus.  A family is reported only if the
passage is also close to one of the family's notices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.words import folded, hashed, mix, pieces, spans, text_bytes

# Usual short notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004",
        "Apache 2.0 license",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Released under the BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD licensed",
    ],
    "cc": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-ShareAlike License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "Released under the GNU Affero General Public License",
        "GNU General Public License Version 3, 29 June 2007",
        "GNU General Public License Version 2, June 1991",
        "Licensed under GPL version 2 or later",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License",
        "ISC licensed",
        "SPDX-License-Identifier: ISC",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "MIT licensed",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "Mozilla Public License 2.0",
    ],
    "public": [
        "This is free and unencumbered software released into the public domain",
        "CC0 1.0 Universal",
        "The author has dedicated this work to the public domain",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "SPDX-License-Identifier: CC0-1.0",
        "SPDX-License-Identifier: Unlicense",
    ],
    "reserved": ["All rights reserved", "Copyright. All rights reserved", "Unauthorized copying of this file is strictly prohibited"],
}
FAMILIES = [*NOTICES]
DIMENSIONS = 1 << 18
WINDOW = 48
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32


def scale(words):
    """What a passage's added weights are divided by; other words around a notice do not weaken it."""
    return np.sqrt(np.clip(words, 1, 8))


@dataclass
class LicenseModel:
    """Weights per hashed feature and family, none being the last, and the temperature that calibrates them."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def chances(self, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
        logits = (sums / scale(words)[:, None] + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def windows(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the half-overlapping windows over runs of ``size`` words."""
    count = np.where(size > WINDOW, -(-(size - WINDOW) // (WINDOW // 2)) + 1, size > 0)
    run = np.repeat(np.arange(len(size)), count)
    start = first[run] + (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)) * (WINDOW // 2)
    return start, np.minimum(start + WINDOW, first[run] + size[run])


class Passages:
    """The passages of several texts: their lines, then their paragraphs of several lines.

    Long ones are taken in half-overlapping windows of ``WINDOW`` words.  Lines without
    words end a paragraph.  The first ``lines`` passages are those of lines.
    """

    def __init__(self, texts: pa.Array):
        data, self.at = text_bytes(texts)
        plain = PLAIN.take(folded(data))
        feeds = np.flatnonzero(plain == 10)
        edges = np.unique(np.concatenate([self.at, feeds]))
        self.starts, self.ends, bounds = spans(plain, edges) if len(data) else (np.empty(0, int),) * 2 + (np.zeros(1, int),)
        hashes = hashed(plain, self.starts, self.ends)
        pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
        self.words = (hashes >> np.uint64(46)).astype(np.int64)
        self.pairs = (pairs >> np.uint64(46)).astype(np.int64)
        held = np.diff(bounds) > 0
        opens = held & (np.append(True, ~held[:-1]) | np.isin(edges[:-1], self.at))[: len(held)]
        several = np.diff(np.append(np.flatnonzero(opens[held]), held.sum())) > 1
        paragraphs = np.append(bounds[:-1][opens], len(hashes))
        firsts, lasts = zip(windows(bounds[:-1], np.diff(bounds)), windows(paragraphs[:-1][several], np.diff(paragraphs)[several]))
        self.lines = len(firsts[0])
        self.first, self.last = np.concatenate(firsts), np.concatenate(lasts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The added weights of each passage's words and pairs."""
        singles = np.zeros((len(self.words) + 1, weights.shape[1]))
        np.cumsum(weights[self.words], axis=0, out=singles[1:])
        doubles = np.zeros((len(self.pairs) + 1, weights.shape[1]))
        np.cumsum(weights[self.pairs], axis=0, out=doubles[1:])
        end = np.maximum(self.last - 1, self.first)
        return singles[self.last] - singles[self.first] + doubles[end] - doubles[self.first]


def fit(others: list[str], rounds: int = 300, rate: float = 2.0) -> LicenseModel:
    """Train on the notices, their halves and their wordings in passing, against ``others``."""
    texts, labels = [], []
    for family, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = notice.split()
            # Made-up surroundings: a notice often shares its line with other words.
            for text in (notice, f"{notice} and more", " ".join(words[: max(4, 2 * len(words) // 3)]), f"see file {notice} for details"):
                texts.append(text)
                labels.append(family)
    unlike = ["the driver has a license", "permission to enter was granted", "a licensed doctor", "general public transport, version 2", "all rights of way", "under the", "version 2.0 of the program", "released under pressure", "the eclipse was public", "free and open to the public", "universal rules", "a mit student", "any purpose with or without a fee", "source code and binary forms"]
    texts += unlike * 4 + others
    labels += [len(FAMILIES)] * (len(texts) - len(labels))
    rows = [np.concatenate([p.words, p.pairs]) for p in (Passages(pa.array([t.replace("\n", " ")])) for t in texts)]
    # Only what notices and their look-alikes say gets a weight.
    used = np.unique(np.concatenate(rows[: len(rows) - len(others)]))
    matrix = np.zeros((len(rows), len(used)))
    for i, row in enumerate(rows):
        known = row[np.isin(row, used)]
        np.add.at(matrix[i], np.searchsorted(used, known), 1 / scale((len(row) + 1) // 2))
    wanted = np.eye(len(FAMILIES) + 1)[labels]
    held = np.arange(len(rows)) % 5 == 0
    balance = np.where(np.array(labels) == len(FAMILIES), (~wanted[:, -1].astype(bool)).sum() / max(1, wanted[:, -1].sum()), 1.0)[:, None]
    weights, bias = np.zeros((len(used), len(FAMILIES) + 1)), np.zeros(len(FAMILIES) + 1)

    def chances(x, temperature=1.0):
        logits = (x @ weights + bias) / temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    seen, target, weight = matrix[~held], wanted[~held], balance[~held]
    for _ in range(rounds):
        slope = (target - chances(seen)) * weight / weight.sum()
        weights += rate * len(FAMILIES) * (seen.T @ slope) - 1e-4 * weights
        bias += rate * slope.sum(axis=0)
    loss = lambda t: -(balance[held] * wanted[held] * np.log(chances(matrix[held], t) + 1e-12)).sum()
    full = np.zeros((DIMENSIONS, len(FAMILIES) + 1), np.float32)
    full[used] = weights
    return LicenseModel(full, bias, min(np.geomspace(0.1, 3, 30), key=loss))


def train(documents: DataFrame, most_passages: int = 2000, passage_chars: int = 300) -> LicenseModel:
    """Train against passages of ``documents``: the first ``passage_chars`` of at most ``most_passages`` texts, one for each range of hashes.

    Texts with words used in notices may hold one and are left out of the training, not of the search.
    """
    said = F.lower(F.substring("text", 1, passage_chars))
    rows = documents.select(said.alias("said")).where("said is not null and not said rlike 'licen|copyright|rights|permi|redistrib|spdx|unauthori|public domain|waive'")
    hashed_text = F.xxhash64("said")
    picked = rows.groupBy(F.pmod(hashed_text, F.lit(most_passages))).agg(F.min_by("said", hashed_text).alias("said")).collect()
    # The order in which rows arrive must not change the model.
    return fit(sorted(row.said for row in picked))


TEMPLATES = [[set("".join(c.lower() if c.isalnum() else " " for c in n).split()) for n in notices] for notices in NOTICES.values()]


def _agreement(passage: str, family: int) -> float:
    """The largest share of a notice's words that the passage holds."""
    held = set("".join(c.lower() if c.isalnum() else " " for c in passage).split())
    return max(len(held & notice) / len(notice) for notice in TEMPLATES[family])


def find_licenses(documents: DataFrame, model: LicenseModel, chance: float = 0.5, agreement: float = 0.75) -> DataFrame:
    """Find the licence notices of every whole text.

    Takes ``doc_id`` and ``text``, other columns are ignored.  Returns one row per
    notice: ``doc_id, family, start`` (in characters), ``passage, probability,
    agreement`` (share of the closest notice's words that the passage holds).
    Overlapping windows of a long line may report the same notice twice.  A notice
    wrapped over several lines is reported with the closest window of its paragraph,
    unless one of the lines already tells the family.  Null and blank texts have no notices.
    """

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts, found = piece.column("text"), Passages(piece.column("text"))
                chances = model.chances(found.sums(model.weights), found.last - found.first)
                hits = []
                for i in np.flatnonzero(chances[:, :-1].max(axis=1, initial=0) >= chance):
                    family, start = int(chances[i, :-1].argmax()), found.starts[found.first[i]]
                    row = int(np.searchsorted(found.at, start, "right")) - 1
                    data = texts[row].as_py().encode()
                    passage = data[start - found.at[row] : found.ends[found.last[i] - 1] - found.at[row]].decode()
                    if (shared := _agreement(passage, family)) >= agreement:
                        before = len(data[: start - found.at[row]].decode())
                        hits.append((i, family, (piece.column("doc_id")[row].as_py(), FAMILIES[family], before, passage, float(chances[i, family]), shared)))
                out, told = [], np.zeros((len(FAMILIES), len(found.words)), bool)
                for i, family, hit in sorted(hits, key=lambda h: (h[0] >= found.lines, -h[2][-1], h[0])):
                    here = told[family, found.first[i] : found.last[i]]
                    if i < found.lines or not here.any():
                        out.append(hit)
                        here[:] = True
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.float64(), pa.float64()]
                columns = list(zip(*out)) or [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "family", "start", "passage", "probability", "agreement"])

    schema = "doc_id bigint, family string, start bigint, passage string, probability double, agreement double"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
