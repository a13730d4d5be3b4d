"""Whole documents in few sequences: exact round trip of tokens, and the fewest sequences by trying all ways."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import bins

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_by_trying_all(sizes: list[int], length: int) -> int:
    best = len(sizes)

    def place(i: int, used: list[int]) -> None:
        nonlocal best
        if len(used) >= best:
            return
        if i == len(sizes):
            best = len(used)
            return
        for s in range(len(used)):
            if used[s] + sizes[i] <= length:
                place(i + 1, [*used[:s], used[s] + sizes[i], *used[s + 1:]])
        place(i + 1, [*used, sizes[i]])

    place(0, [])
    return best


def test_search_finds_the_fewest_sequences_where_best_fit_does_not():
    random.seed(3)
    gained = 0
    for _ in range(300):
        length = random.choice([20, 50, 100])
        sizes = [random.randint(length // 8, length // 2 + 3) for _ in range(random.randint(1, 10))]
        packed = bins.fewest_sequences(sizes, length)
        assert sorted(s for sequence in packed for s in sequence) == sorted(sizes)
        assert max(map(sum, packed)) <= length
        assert len(packed) == fewest_by_trying_all(sizes, length)
        gained += len(bins.best_fit_decreasing(sizes, length)) - len(packed)
    assert gained > 0


def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences_without_gaps(spark):
    random.seed(4)
    words = ["the", "The", "it's,", "IT'S", "naïve", "é", "12", "a.b", "<|endoftext|>", "<|endoftext|>.", "...", "ß"]
    # Made-up texts: ordinary, odd, empty, missing, repeated and very long ones.
    texts = [" ".join(random.choices(words, k=random.randint(1, 300))) for _ in range(60)]
    texts += ["", None, " \n\t", "same", "same", "x" * 300_000, " " * 1_000_000, "long text. " * 6000]
    ids = [*range(len(texts) - 3), None, None, 7]
    docs = spark.createDataFrame([(t, i, "x", 1) for t, i in zip(texts, ids)],
                                 "text string, doc_id long, ids string, start int").repartition(3)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = defaultdict(int)
    for text, doc in zip(texts, ids):
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, bins.END], "<u4")
        for at in range(0, len(tokens), bins.LENGTH):
            part = tokens[at:at + bins.LENGTH]
            expected[doc, at // bins.LENGTH, at, len(part), zlib.crc32(part.tobytes())] += 1
    rows, found, sequences = bins.pack_whole(docs, TOKENIZER).collect(), defaultdict(int), defaultdict(list)
    for r in rows:
        found[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        assert zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == expected
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= bins.LENGTH
    assert len(sequences) == -(-sum(r.length for r in rows) // bins.LENGTH)


@pytest.mark.parametrize("texts", [[], [None]])
def test_tables_without_text(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.length for r in bins.pack_whole(docs, TOKENIZER).collect()] == [1] * len(texts)
