"""Licence notices in documents.

A logistic regression over word n-grams names the licence family of every
sentence that speaks of rights.  It is trained from the notices below, spoiled
in random ways, against ordinary sentences of the corpus.  The probability
under which a prediction counts as an unknown licence is set on notices held
out from training.  A prediction stands only if the sentence also holds most
of the words of one of the family's notices, in order, or one of its short names,
as in headings and SPDX tags.
"""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read

# Public notices by which each family is usually named.
NOTICES = {
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License version 2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3"],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, version 2"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 2.1"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3"],
    "BSD": ["Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Dedicated to the public domain under CC0 1.0.", "Released under the CC0 1.0 Universal public domain dedication."],
}
# Titles of the licence texts, and identifiers as in "SPDX-License-Identifier: MIT" or "under GPLv3".
TITLES = {
    "MIT": ["MIT License"], "Apache-2.0": ["Apache License Version 2.0"],
    "GPL-3.0": ["GNU General Public License Version 3"], "GPL-2.0": ["GNU General Public License Version 2"],
    "LGPL": ["GNU Lesser General Public License Version 2.1", "GNU Lesser General Public License Version 3"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3"], "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"], "CC-BY": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International"], "CC0": ["CC0 1.0 Universal"],
}
IDENTIFIERS = {
    "MIT": ["MIT"], "Apache-2.0": ["Apache-2.0", "Apache 2.0"],
    "GPL-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPLv3", "GPL v3"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPLv2", "GPL v2"],
    "LGPL": ["LGPL", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPLv3"],
    "AGPL-3.0": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3"],
    "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause"], "MPL-2.0": ["MPL-2.0", "MPL 2.0"],
    "CC-BY": ["CC-BY", "CC-BY-4.0", "CC BY 4.0"], "CC-BY-SA": ["CC-BY-SA", "CC-BY-SA-4.0", "CC BY-SA"],
    "CC-BY-NC": ["CC-BY-NC", "CC-BY-NC-4.0", "CC BY-NC"], "CC0": ["CC0", "CC0-1.0"],
}
BEFORE_NAMES = ("SPDX-License-Identifier:", "License:", "Licence:", "licensed under", "licensed under the", "available under",
                "under the")


def short_notices(family: str) -> list[str]:
    """Titles, and identifiers behind the words that make them a notice."""
    return TITLES[family] + [f"{words} {name}" for name in IDENTIFIERS[family] for words in BEFORE_NAMES]


FAMILIES = (*NOTICES, "none")
RIGHTS = re.compile(r"licen[cs]|copyright|©|permission is|redistribut|public domain|creative commons|\bCC[ -]?(?:BY|0)\b|\b[AL]?GPL",
                    re.IGNORECASE)
# Wording by which a notice of an unknown licence differs from prose that only mentions one.
GRANT = re.compile(r"(?:licen[cs]ed|released|distributed|available|published) under|terms of|permission is|licen[cs]e(?:-identifier)?:"
                   r"|redistribut|public licen[cs]e|dedicated to", re.IGNORECASE)
PARAGRAPHS = re.compile(r"\n\s*\n")
LINES = re.compile(r"\n|[.!?](?=\s)")
# A full stop, unless a number follows as in "v. 2.0", or a line that begins a notice of its own.
SENTENCES = re.compile(r"[.!?](?=\s+[^\d\s])|\n(?=\W*(?:Licen[cs]ed|Released|Dedicated|This|Permission|Redistribution|Copyright)\b)")
SAMPLE = 2000  # ordinary sentences that training may take from the corpus
SPOILED = 40  # spoiled copies of each notice


def grams(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


class LicenceModel:
    """Multinomial logistic regression over the n-grams of the training sentences."""

    def __init__(self, ordinary: list[str], seed: int = 7, steps: int = 300, rate: float = 2.0):
        random = Random(seed)
        fillers = [w for text in ordinary for w in text.split()] or ["text"]
        rows = [(text, "none") for text in ordinary]
        for family, notices in NOTICES.items():
            for notice in notices:
                for _ in range(SPOILED):
                    words = [w for w in notice.split() if random.random() > 0.05]
                    rows.append((" ".join([*random.choices(fillers, k=random.randrange(4)), *words,
                                           *random.choices(fillers, k=random.randrange(4))]), family))
            for notice in short_notices(family):
                for _ in range(SPOILED // 8):
                    rows.append((" ".join([*random.choices(fillers, k=random.randrange(3)), notice,
                                           *random.choices(fillers, k=random.randrange(3))]), family))
        # Single words of notices do not make one.
        loose = sorted({w for notices in (*TITLES.values(), BEFORE_NAMES) for n in notices for w in n.split()})
        for _ in range(10 * SPOILED):
            words = [w for _ in range(3) for w in (random.choice(loose), *random.choices(fillers, k=3))]
            rows.append((" ".join(words), "none"))
        random.shuffle(rows)
        held, kept = rows[::5], [r for i, r in enumerate(rows) if i % 5]
        notice_grams = set().union(*(grams(n) for f in NOTICES for n in NOTICES[f] + short_notices(f)))
        self.places = {g: i for i, g in enumerate(sorted(notice_grams))}
        self.weights = np.zeros((len(self.places) + 1, len(FAMILIES)))
        x, y = self._matrix([t for t, _ in kept]), np.eye(len(FAMILIES))[[FAMILIES.index(f) for _, f in kept]]
        for _ in range(steps):
            self.weights -= rate * (x.T @ (self._softmax(x @ self.weights) - y) / len(x) + 1e-5 * self.weights)
        truth = np.array([FAMILIES.index(f) for _, f in held])
        sure = self._softmax(self._matrix([t for t, _ in held]) @ self.weights)
        right = sure[np.arange(len(held)), truth][(sure.argmax(1) == truth) & (truth < len(NOTICES))]
        self.threshold = float(min(0.9, np.quantile(right, 0.01))) if len(right) else 0.5

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def _matrix(self, texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.places) + 1))
        x[:, -1] = 1
        for row, text in enumerate(texts):
            x[row, [self.places[g] for g in grams(text) if g in self.places]] = 1
        return x

    def predict(self, text: str) -> tuple[str, float]:
        """Family and probability; "unknown" for a notice of no known family, "none" for ordinary prose."""
        sure = self._softmax(self._matrix([text]) @ self.weights)[0]
        family, probability = FAMILIES[sure.argmax()], float(sure.max())
        if family != "none" and (probability < self.threshold or not confirmed(text, family)):
            family = "unknown" if GRANT.search(text) else "none"
        return family, probability


def confirmed(text: str, family: str, share: float = 0.7) -> bool:
    """Whether the text holds most n-grams of one of the family's notices or titles, or all of a short notice."""
    held = grams(text)
    return (any(len(held & wanted) >= share * len(wanted) for wanted in map(grams, NOTICES[family] + TITLES[family]))
            or any(wanted <= held for wanted in map(grams, short_notices(family))))


def pieces(text: str, begin: int, end: int, ends: re.Pattern) -> list[tuple[int, int]]:
    """Bounds of the parts between ``ends`` that speak of rights."""
    stops = [*(m.end() for m in ends.finditer(text, begin, end)), end]
    parts = [(b - len(text[a:b].lstrip()), b) for a, b in zip([begin, *stops], stops)]
    return [(a, b) for a, b in parts if RIGHTS.search(text, a, b)]


def find_notices(text: str, model: LicenceModel) -> list[tuple[int, int, str, float]]:
    """Bounds, family and probability of each notice.

    Sentences may run over several lines.  One that names no family is judged
    line by line, as lists of notices have no full stops, and a paragraph
    whose sentences name none is judged as a whole.
    """
    def judged(bounds: list[tuple[int, int]]) -> list[tuple[int, int, str, float]]:
        return [x for a, b in bounds if (x := (a, b, *model.predict(text[a:b])))[2] != "none"]

    found = []
    for begin, end in pieces(text, 0, len(text), PARAGRAPHS) if RIGHTS.search(text) else []:
        own = []
        for a, b in pieces(text, begin, end, SENTENCES):
            whole, lines = judged([(a, b)]), judged(pieces(text, a, b, LINES))
            if whole and whole[0][2] != "unknown":
                lines = [x for x in lines if x[2] == whole[0][2]]
            own += lines or whole
        if all(x[2] == "unknown" for x in own):
            own = [x for x in judged([(begin, end)]) if x[2] != "unknown"] or own
        found += own
    return found


def licence_notices(text: str | Column, model: LicenceModel) -> Column:
    """Array of the notices in a text: bounds in code points, family and probability."""
    fields = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                           T.StructField("family", T.StringType()), T.StructField("probability", T.DoubleType())])
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("family", pa.string()),
                                ("probability", pa.float64())]))

    @F.arrow_udf(T.ArrayType(fields))
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            rows.append([dict(zip(("start", "end", "family", "probability"), x)) for x in find_notices(t or "", model)])
        return pa.array(rows, arrow)

    return find(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Every document with its licence notices and the families they name.

    A document without notices, or without text, has an empty list and no
    family.  Ordinary sentences for training come from the first sentences
    of at most ``SAMPLE`` documents; the model is a few hundred numbers.
    """
    first = F.expr("substring(split(text, '[.\n]', 2)[0], 1, 300)").alias("text")
    ordinary = [r["text"] for r in docs.select(first).where("text <> ''").limit(SAMPLE).collect()]
    model = LicenceModel([t for t in ordinary if not RIGHTS.search(t)])
    found = docs.select("doc_id", licence_notices("text", model).alias("notices"))
    return found.select("doc_id", F.expr("array_join(array_sort(array_distinct(notices.family)), ',')").alias("families"),
                        F.size("notices").cast("long").alias("n_notices"), "notices")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that documents name."""
    return scan_licences(read(spark, folder, "documents"))
