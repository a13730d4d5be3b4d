"""Ranked phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from shoplake.llm import phrases


def ranked_by_plain_counting(rows: list[tuple[str | None, str | None]], support: int, top: int) -> list[tuple]:
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= support}
    inside = Counter()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inside[lang, words[i:i + n]] = max(a, inside[lang, words[i:i + n]])
    found = {}
    for (lang, words), a in frequent.items():
        if 100 * inside[lang, words] < 80 * a:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
            found.setdefault(lang, []).append((2_000_000 * a // (left + right), a, " ".join(words), left, right))
    return [(lang, rank, phrase, a, left, right, total[lang], score) for lang, some in sorted(found.items())
            for rank, (score, a, phrase, left, right) in
            enumerate(sorted(some, key=lambda f: (-f[0], -f[1], f[2].encode()))[:top], 1)]


def test_ranked_phrases_equal_plain_counting(spark):
    random.seed(7)
    # Made-up texts: common and rare words, stretches that many texts share, and odd spacing and marks.
    words = ["the", "of", "new", "York", "city", "É", "ÉCOLE", "a", "x\xa0y", "\x00", *(f"word{i}" for i in range(40))]
    shared = [" ".join(random.choices(words, k=60)) for _ in range(4)]
    rows = []
    for _ in range(500):
        text = "".join(random.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " - "]) +
                       random.choices(words, weights=[9] * 10 + [1] * 40)[0] for _ in range(random.randint(0, 150)))
        rows.append((random.choice(["en", "de", None, "und", ""]), text + random.choice([" ", ". "]) + random.choice(shared)))
    rows += [("en", None), ("fr", ""), ("fr", " \n"), ("en", "again " * 20_000), ("de", "x" * 200_000), ("it", "one. two")]
    docs = spark.createDataFrame([(*r, 1, "c") for r in rows], "lang string, text string, count int, phrase string")
    for support, top in ((5, 2000), (30, 25)):
        found = phrases.collocations(docs.repartition(5), support, top)
        expected = ranked_by_plain_counting(rows, support, top)
        assert len(expected) > 40
        assert sorted(map(tuple, found.collect())) == expected


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_copies_give_the_same_chunks_and_every_word_is_in_one(spark):
    random.seed(8)
    passage = " ".join(f"w{random.randrange(500)}" for _ in range(400)).encode()
    alone = phrases.chunks(passage)
    moved = phrases.chunks(b"some other words before " + passage)
    assert len(alone) > 5 and set(alone[1:]) <= set(moved)
    assert b"".join(c.partition(b"\t")[0] for c in alone) == passage
