"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

from shoplake.llm import repetition


def runs_by_every_period(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts() -> list[str | None]:
    """Made-up texts of few words, some of which repeat a stretch to their end."""
    random.seed(6)
    texts = []
    for _ in range(400):
        words = random.choices("abcde"[:random.choice([1, 2, 3, 5])], k=random.choice([1, 5, 12, 13, 30, 90]))
        if random.random() < 0.4:
            start = random.randrange(len(words))
            period = 1 + random.randrange(len(words))
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(random.choice([" ", "\n", " \t "]).join(words))
    return [*texts, None, "", "  ", "é\xa0é " * 40, "a " * 50_000, "x" * 100_000]


def test_runs_and_collapsed_texts_equal_a_search_of_every_period(spark):
    texts = _texts()
    docs = spark.createDataFrame([(None if i % 50 == 7 else i // 2, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int").repartition(3)
    expected = []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_every_period(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        expected.append((None if i % 50 == 7 else i // 2, runs, collapsed))
    found = repetition.repeated_runs(docs)
    key = str
    assert sorted([(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()], key=key) == sorted(expected, key=key)

    digests = []
    for doc, runs, collapsed in expected:
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        digests.append((doc, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
                        *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, collapsed))))
    assert sorted(map(tuple, repetition.run_digests(found).collect()), key=key) == sorted(digests, key=key)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repetition.run_digests(repetition.repeated_runs(docs)).collect() == []
