"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with templates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.language import softmax
from brewlake.llm.shared import map_slices, read_table
from brewlake.llm.template_leaks import BREAKS, fold_case
from brewlake.llm.words import run_hashes, words_of

BUCKET_BITS = 16
#: Words of the windows that longer paragraphs are cut into. Each overlaps the next by half, so that every
#: template fills about half of a window at least.
WINDOWS = (8, 16, 32, 64)
#: Short notices of each licence family, as their texts or their publishers word them.
TEMPLATES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3", "Licensed under the AGPL version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        "distributed under the Apache Software License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License", "Released under the BSD License",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0", "Licensed under CC BY-NC-SA 4.0",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "This work is dedicated to the public domain under CC0 1.0", "Released under CC0 1.0 Universal",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GPL version 2 or later",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3", "Licensed under the LGPL version 2.1 or later",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0",
    ],
    "proprietary": ["All rights reserved", "All rights reserved. No part of this publication may be reproduced without prior written permission"],
}


@dataclass
class Grams:
    """Buckets of single words and word pairs: two for each word of some texts."""

    bucket: np.ndarray
    #: Where each paragraph (line with a word) begins among the words, and the end.
    start: np.ndarray
    #: Each word's text, and the byte range it has there.
    text: np.ndarray
    first_byte: np.ndarray
    last_byte: np.ndarray

    def held(self, a: int, b: int) -> set[int]:
        return set(self.bucket[2 * a : 2 * b].tolist())


def grams_of(texts: pa.Array) -> Grams:
    words = words_of(texts, fold_case, BREAKS)
    n = len(words.hash)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    begins = np.ones(n, bool)
    begins[1:] = breaks[words.start[1:]] > breaks[words.end[:-1]]
    begins[words.first[:-1][words.first[:-1] < n]] = True
    start = np.append(np.flatnonzero(begins), n)
    at = np.arange(n)
    own_end = np.repeat(start[1:], np.diff(start))
    pair = run_hashes(words.hash, at, np.minimum(at + 2, own_end))
    bucket = np.stack([words.hash, pair], axis=1).ravel() >> np.uint64(64 - BUCKET_BITS)
    offset = np.cumsum([0, *(len(x.as_buffer()) + 1 if x.is_valid else 1 for x in texts.cast(pa.large_binary()))])
    return Grams(bucket.astype(np.int64), start, words.text, words.start - offset[words.text], words.end - offset[words.text])


def pieces(start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every paragraph as a whole and in overlapping windows: first word, end, number of the paragraph."""
    n = np.diff(start)
    begin, end, whose = [start[:-1]], [start[1:]], [np.arange(len(n))]
    for size in WINDOWS:
        count = np.where(n > size, -(-(n - size) // (size // 2)) + 1, 0)
        of = np.repeat(np.arange(len(n)), count)
        k = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        begin.append(start[of] + np.minimum(k * (size // 2), n[of] - size))
        end.append(begin[-1] + size)
        whose.append(of)
    return np.concatenate(begin), np.concatenate(end), np.concatenate(whose)


@dataclass
class LicenceModel:
    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float
    templates: dict[str, list[set[int]]]

    def chances(self, bucket: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Probability of each family, and last of none, for each range of words."""
        if not len(begin):
            return np.zeros((0, len(self.families) + 1))
        total = np.zeros((len(bucket) // 2 + 1, len(self.families) + 1))
        np.cumsum(self.weights[bucket[::2]] + self.weights[bucket[1::2]], axis=0, out=total[1:])
        return softmax((total[end] - total[begin]) / np.sqrt(2 * (end - begin))[:, None] + self.bias)

    def likeness(self, family: str, grams: set[int]) -> float:
        """The largest share of a template of the family that the paragraph holds."""
        return max(len(t & grams) / len(t) for t in self.templates[family])


def _crops(text: str, rng: np.random.Generator, others: list[str], n: int) -> list[str]:
    """The template as it may stand in a paragraph: whole or in part, between words of other paragraphs."""
    words, found = text.split(), []
    for _ in range(n):
        keep = max(5, int(len(words) * rng.uniform(0.6, 1)))
        a = int(rng.integers(0, max(1, len(words) - keep + 1)))
        around = others[int(rng.integers(len(others)))].split() if others and rng.random() < 0.5 else []
        k = int(rng.integers(0, min(12, len(around)) + 1))
        found.append(" ".join([*around[: k // 2], *words[a : a + keep], *around[k // 2 : k]]))
    return found


def fit(others: list[str], copies: int = 60, rounds: int = 100, false_alarms: float = 0.0005) -> LicenceModel:
    """Logistic regression on word 1- and 2-grams: varied templates against paragraphs of the corpus.

    Paragraphs that hold most of a template are not used as counter-examples. A fifth of the others is
    held back: the least probability of any licence is what at most a share ``false_alarms`` of them exceeds,
    as a whole or in any window.
    """
    families, rng = sorted(TEMPLATES), np.random.default_rng(3)
    grams = lambda texts: [g.held(a, b) for g in [grams_of(pa.array(texts))] for a, b in zip(g.start[:-1], g.start[1:])]
    templates = {f: grams([t.replace("\n", " ") for t in TEMPLATES[f]]) for f in families}
    everything = [t for f in families for t in templates[f]]
    others = [o for o, g in zip(others, grams(others)) if max(len(t & g) / len(t) for t in everything) < 0.5] if others else []
    held, others = others[::5], [o for i, o in enumerate(others) if i % 5]
    texts, aim = list(others), [len(families)] * len(others)
    for k, family in enumerate(families):
        for template in TEMPLATES[family]:
            texts += (made := _crops(template, rng, others, copies))
            aim += [k] * len(made)
    made = grams_of(pa.array(texts))
    bucket, n = made.bucket, 2 * np.diff(made.start)
    owner, size, y = np.repeat(np.arange(len(texts)), n), np.sqrt(n), np.eye(len(families) + 1)[aim]
    share = 1 / np.maximum(y.sum(axis=0), 1)
    weight = (y @ share / (len(families) + 1))[:, None]
    model = LicenceModel(families, np.zeros((1 << BUCKET_BITS, len(families) + 1)), np.zeros(len(families) + 1), 0.5, templates)
    scale, scale_bias = np.full(model.weights.shape, 1e-8), np.full(len(families) + 1, 1e-8)
    for _ in range(rounds):
        error = weight * (model.chances(bucket, made.start[:-1], made.start[1:]) - y)
        slope = np.stack([np.bincount(bucket, (error[:, k] / size)[owner], 1 << BUCKET_BITS) for k in range(error.shape[1])], axis=1)
        scale += slope**2
        model.weights -= 0.1 * slope / np.sqrt(scale)
        scale_bias += error.sum(axis=0) ** 2
        model.bias -= 0.1 * error.sum(axis=0) / np.sqrt(scale_bias)
    if held:
        lines = grams_of(pa.array(held))
        begin, end, whose = pieces(lines.start)
        chance = np.zeros(len(held))
        np.maximum.at(chance, whose, 1 - model.chances(lines.bucket, begin, end)[:, -1])
        model.least = float(max(0.5, np.quantile(chance, 1 - false_alarms)))
    return model


def learn(docs: DataFrame, most_texts: int = 300) -> LicenceModel:
    """Fit with the paragraphs of about ``most_texts`` documents, drawn by a hash of the text, as counter-examples."""
    texts = docs.select("text").dropna()
    draw = F.pmod(F.xxhash64("text", F.lit("paragraphs")), F.lit(1_000_000)) / 1e6
    sample = texts.filter(draw < most_texts / max(1, texts.count())).distinct().toPandas()["text"]
    return fit(sorted({line for text in sample for line in text.split("\n") if any(c.isalnum() for c in line)}))


def find_licences(docs: DataFrame, model: LicenceModel, least_likeness: float = 0.6, some_likeness: float = 0.35) -> DataFrame:
    """Licence notices of each text: ``doc_id``, ``licence`` and ``notices``.

    Every paragraph is classified as a whole and in overlapping windows, so a notice is found within a long
    line too. A piece counts if the probability that it states a licence exceeds the calibrated least one.
    Its family is sure if it has at least half of this probability and the piece holds ``least_likeness`` of
    the word 1- and 2-grams of one of its templates. A piece that holds less, but ``some_likeness`` at least,
    has the family ``unknown``. Of pieces that overlap, the one most like a template counts. ``notices`` has
    the family, probability and byte range of each; ``licence`` is the most probable family, NULL if there is none.
    NULL and empty texts have no notices. Each row gives one row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(part: pa.RecordBatch) -> pa.Table:
        m, grams = shared.value, grams_of(part["text"])
        begin, end, whose = pieces(grams.start)
        chance = m.chances(grams.bucket, begin, end)[:, :-1]
        probable: dict[int, list[tuple]] = {}
        any_licence = chance.sum(axis=1)
        for i in np.flatnonzero(any_licence > m.least):
            family, a, b = m.families[int(chance[i].argmax())], int(begin[i]), int(end[i])
            likeness = m.likeness(family, grams.held(a, b))
            if likeness < some_likeness:
                continue
            sure = bool(likeness >= least_likeness and 2 * chance[i].max() >= any_licence[i])
            probable.setdefault(int(whose[i]), []).append((sure, likeness if sure else 0, float(chance[i].max()), a, b, family))
        found: list[list[dict]] = [[] for _ in range(part.num_rows)]
        for line in sorted(probable):
            taken: list[tuple] = []
            for piece in sorted(probable[line], reverse=True):
                if not taken or piece[0] and all(piece[4] <= t[3] or piece[3] >= t[4] for t in taken):
                    taken.append(piece)
            for sure, _, p, a, b, family in sorted(taken, key=lambda t: t[3]):
                found[grams.text[a]].append({
                    "family": family if sure else "unknown", "probability": p,
                    "start": int(grams.first_byte[a]), "end": int(grams.last_byte[b - 1]),
                })
        best = [max(x, key=lambda n: (n["family"] != "unknown", n["probability"]))["family"] if x else None for x in found]
        kind = pa.list_(pa.struct([("family", pa.string()), ("probability", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": part["doc_id"], "licence": pa.array(best, pa.string()), "notices": pa.array(found, kind)})

    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"), judge,
        "doc_id long, licence string, notices array<struct<family string, probability double, start long, end long>>",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence family of every document that states one, with the notices found."""
    docs = read_table(spark, folder, "documents")
    return find_licences(docs, learn(docs))
