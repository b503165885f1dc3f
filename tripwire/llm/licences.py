"""Licence notices in documents, by a classifier of paragraphs.

A multinomial logistic regression over word pairs and single words scores every
paragraph for each licence family and for plain text. Paragraphs are lines, and
neighbouring lines over which a notice is wrapped. It is trained on variants of
known notices and on paragraphs of the corpus itself, without those that have
most of a notice. Held-out paragraphs calibrate how sure it must be. A prediction stands once the
paragraph also has most of the word pairs of one of the family's notices; a
paragraph that reads like a notice but matches no family is ``unknown``.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.text import BETWEEN_TERMS, text_blocks, words_of

#: Wordings of licence notices by SPDX id of the family.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the Apache License"),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.",),
    "BSD-3-Clause": ("Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License."),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
}
PLAIN, UNKNOWN = "", "unknown"
VARIANTS = 60  # of each notice
BACKGROUND_DOCUMENTS = 400  # whose paragraphs are examples of plain text, half of them held out
FALSE_ALARMS = 0.001
LEAST_MATCH = 0.7


def paragraphs(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms, paragraph of each term, text of each paragraph, number of its line there) of lines that have terms."""
    words = words_of(text, BETWEEN_TERMS)
    breaks = np.cumsum(words.data == 0x0A)
    line = np.append(0, breaks)[words.start]
    row = words.row
    new = np.ones(len(row), bool)
    new[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return words.hashes(lower=True), np.cumsum(new) - 1, row[first], line[first] - np.append(0, breaks)[words.bounds[row[first]]]


@dataclass
class Classifier:
    features: np.ndarray  # sorted hashes of words and word pairs of the notices
    weights: np.ndarray  # by feature, and one row more for the bias
    families: list[str]  # the first is plain text
    notices: list[tuple[int, np.ndarray]]  # family and the places of its word pairs in features
    sure: float = 0.5

    def found(self, terms: np.ndarray, paragraph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(paragraph, feature) once for each that a paragraph has."""
        same = np.flatnonzero(paragraph[1:] == paragraph[:-1]) if len(paragraph) else np.zeros(0, int)
        grams, where = np.append(terms, _pair(terms[same], terms[same + 1])), np.append(paragraph, paragraph[same])
        at = np.minimum(np.searchsorted(self.features, grams), len(self.features) - 1)
        hit = self.features[at] == grams
        key = np.unique(where[hit] * len(self.features) + at[hit])
        return key // len(self.features), key % len(self.features)

    def chances(self, which: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        score = np.tile(self.weights[-1], (n, 1))
        for family in range(len(self.families)):
            score[:, family] += np.bincount(which, self.weights[feature, family], minlength=n)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def match(self, own: np.ndarray, family: int) -> float:
        """The largest share of a notice's word pairs among a paragraph's features."""
        return max((float(np.isin(pairs, own).mean()) for f, pairs in self.notices if f == family), default=0.0)


def wrapped(terms: np.ndarray, paragraph: np.ndarray, row: np.ndarray, line: np.ndarray, features: np.ndarray, notices: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """(first, last) lines, as places in row and line, that have most of a notice's word pairs together and lie next to each other."""
    if len(terms) < 2:
        return []
    # Lines of one text without an empty line between them are a block; pairs may go over their ends.
    block = np.append(0, np.cumsum((row[1:] != row[:-1]) | (line[1:] != line[:-1] + 1)))[paragraph]
    pairs = _pair(terms[:-1], terms[1:])
    at = np.minimum(np.searchsorted(features, pairs), len(features) - 1)
    hit = np.flatnonzero((features[at] == pairs) & (block[1:] == block[:-1]))
    feature, found = at[hit], set()
    for _, own in notices:
        least = LEAST_MATCH * len(own)
        mine = np.isin(feature, own)
        in_block, kinds = block[hit[mine]], feature[mine]
        blocks, count = np.unique(np.unique(in_block * len(features) + kinds) // len(features), return_counts=True)
        enough = np.isin(in_block, blocks[count >= least])
        inside: deque[tuple[int, int]] = deque()
        seen: Counter[int] = Counter()
        before, end = -1, None  # end: until where the rest of a found notice may go
        for place, kind, of in [*zip(hit[mine][enough].tolist(), kinds[enough].tolist(), in_block[enough].tolist(), strict=True), (len(terms), -1, -1)]:
            if end is not None and (place > end or of != before):
                by_line = Counter(int(paragraph[x]) for x, _ in inside if paragraph[x] == paragraph[x + 1])
                line_of_most, most = by_line.most_common(1)[0] if by_line else (0, 0)
                found.add((line_of_most,) * 2 if most >= least else (int(paragraph[inside[0][0]]), int(paragraph[inside[-1][0] + 1])))
            if of != before or end is not None and place > end:
                inside.clear()
                seen.clear()
                before, end = of, None
            if end is not None and seen[kind]:
                continue
            inside.append((place, kind))
            seen[kind] += 1
            # A stretch begins as late as it can, and is no longer than twice the notice.
            while seen[inside[0][1]] > 1 or place - inside[0][0] > 2 * len(own):
                seen[inside.popleft()[1]] -= 1
            different = sum(n > 0 for n in seen.values())
            if end is None and different >= least:
                end = place + len(own) - different + 1
    return sorted(found)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a * np.uint64(0x9E3779B97F4A7C15) ^ b * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1)


def _without_notices(texts: list[str], features: np.ndarray, notices: list[tuple[int, np.ndarray]]) -> list[str]:
    """The lines of the texts, except those that have most of a notice, alone or with their neighbours."""
    if not texts:
        return []
    terms, where, row, line = paragraphs(pa.array(texts, pa.string()))
    own = {(int(row[i]), int(line[i])) for first, last in wrapped(terms, where, row, line, features, notices) for i in range(first, last + 1)}
    return [x for i, text in enumerate(texts) for j, x in enumerate(text.split("\n")) if x.strip() and (i, j) not in own]


def train(background: list[str], seed: int = 0, steps: int = 400) -> Classifier:
    """Fit on variants of the notices and on background texts; every second text calibrates instead."""
    rng = np.random.default_rng(seed)
    families = [PLAIN, *NOTICES]
    flat = [(families.index(f), x) for f, texts in NOTICES.items() for x in texts]
    terms, where, _, _ = paragraphs(pa.array([x for _, x in flat]))
    same = np.flatnonzero(where[1:] == where[:-1])
    pairs = _pair(terms[same], terms[same + 1])
    features = np.unique(np.append(terms, pairs))
    notices = [(f, np.unique(np.searchsorted(features, pairs[where[same] == i]))) for i, (f, _) in enumerate(flat)]
    model = Classifier(features, np.zeros((len(features) + 1, len(families))), families, notices)

    plain, held = (_without_notices(texts, features, notices) for texts in (background[::2], background[1::2]))
    examples = [(0, x) for x in plain]
    for family, notice in flat:
        words = notice.split()
        for i in range(VARIANTS):
            kept = [w for w in words if i == 0 or len(words) < 4 or rng.random() > 0.1]
            around = plain[rng.integers(len(plain))].split()[: rng.integers(0, 12)] if plain else []
            examples.append((family, " ".join([*around, *kept] if i % 2 else [*kept, *around])))
    label = np.array([f for f, _ in examples])
    terms, where, row, _ = paragraphs(pa.array([x.replace("\n", " ") for _, x in examples]))
    label = label[row]
    x = np.zeros((len(row), len(features) + 1), np.float32)
    x[model.found(terms, where)] = 1
    x[:, -1] = 1
    target = np.eye(len(families), dtype=np.float32)[label]
    # Plain text outnumbers the notices; both count the same.
    weight = np.where(label == 0, 0.5 / max((label == 0).sum(), 1), 0.5 / (label > 0).sum())[:, None].astype(np.float32)
    moment = np.zeros_like(model.weights)
    for _ in range(steps):
        score = x @ model.weights.astype(np.float32)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        slope = x.T @ (weight * (score / score.sum(axis=1, keepdims=True) - target)) + 1e-5 * model.weights
        moment = 0.9 * moment + slope
        model.weights -= moment

    if held:
        terms, where, row, _ = paragraphs(pa.array(held))
        which, feature = model.found(terms, where)
        notice = 1 - model.chances(which, feature, len(row))[:, 0]
        model.sure = max(0.5, float(np.quantile(notice, 1 - FALSE_ALARMS))) if len(notice) else 0.5
    return model


def find_licences(docs: DataFrame, background_documents: int = BACKGROUND_DOCUMENTS) -> DataFrame:
    """(doc_id, line, family, chance, match) of every licence notice in the documents (doc_id, text); lines count from 0.

    A notice that is wrapped over several lines is found once, at its first line.

    The classifier is fitted on ``background_documents`` documents, those with
    the smallest hash of id, and applied to every line of every document. Null
    and empty texts have no notice; repeated rows are found each for itself.
    """
    # Each partition offers its smallest hashes; texts are read only of the documents that are chosen.
    hashed = docs.where("text IS NOT NULL").withColumn("_hash", F.xxhash64("doc_id"))
    smallest = [r["_hash"] for r in hashed.select("_hash").orderBy("_hash").limit(background_documents).collect()]
    sample = hashed.where(F.col("_hash") <= max(smallest, default=0)).select("text").limit(background_documents)
    model = train([r["text"] for r in sample.collect()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            terms, where, row, line = paragraphs(block.column("text"))
            # Wrapped notices are paragraphs of their own, after the lines.
            spans = [x for x in wrapped(terms, where, row, line, model.features, model.notices) if x[0] < x[1]]
            lines_only = len(row)
            bounds = np.searchsorted(where, np.array(spans, np.int64).reshape(-1, 2) + [0, 1])
            terms = np.concatenate([terms, *(terms[a:b] for a, b in bounds)])
            where = np.concatenate([where, np.repeat(lines_only + np.arange(len(spans)), bounds[:, 1] - bounds[:, 0])])
            row, line = (np.append(x, x[[a for a, _ in spans]]) if spans else x for x in (row, line))
            which, feature = model.found(terms, where)
            chance = model.chances(which, feature, len(row))
            hits = np.flatnonzero(1 - chance[:, 0] >= model.sure)
            first, last = np.searchsorted(which, hits), np.searchsorted(which, hits, side="right")
            out: dict[int, tuple[int, int, str, float, float]] = {}
            until: dict[str, int] = {}  # by family the last line of its wrapped notices so far
            for i, a, b in zip(hits.tolist(), first, last, strict=True):
                family = 1 + int(np.argmax(chance[i, 1:]))
                match = model.match(feature[a:b], family)
                name = model.families[family] if match >= LEAST_MATCH else UNKNOWN
                found = int(row[i]), int(line[i]), name, float(chance[i, family]), match
                if i < lines_only:
                    out[i] = found
                elif name != UNKNOWN:
                    first, last = spans[i - lines_only]
                    for x in range(first, last + 1):
                        if x in out and out[x][2] in (UNKNOWN, name):
                            del out[x]
                    if until.get(name, -1) < first:
                        out[i] = found
                    until[name] = max(until.get(name, -1), last)
            rows, lines, names, chances, matches = zip(*sorted(out.values()), strict=True) if out else ((),) * 5
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id").take(pa.array(rows, pa.int64())), "line": pa.array(lines, pa.int64()), "family": pa.array(names, pa.string()),
                "chance": pa.array(chances, pa.float64()), "match": pa.array(matches, pa.float64()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, line long, family string, chance double, match double")
