"""Evaluation passages hidden in training documents, also reworded ones.

Benchmark passages are weighted by TF-IDF and mapped into a latent space by a
randomised singular value decomposition whose products are summed over the
partitions of the benchmark table.  Overlapping windows of every document are
mapped into the same space, and a window whose cosine with a passage is high
enough becomes a candidate.  A candidate counts when the passage's words
appear there in order (longest common subsequence), or when fewer do but its
rarest words, which carry the answer, are present.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import lower_words, raw, read

WINDOW, STEP = 64, 32  # words
RANK, EXTRA = 256, 16  # latent dimensions, and additional random ones for accuracy
ITEMS = RANK  # passages per model, so that each keeps its full vector; more passages make more models
COSINE = 0.3
VERBATIM, REWORDED, ANSWER = 0.8, 0.5, 0.7  # shares of a passage's words, and of its rarest third
SHORT = 5  # passages of fewer words are too common to be told apart inside other text
PUNCTUATION = b".,;:!?\"'()[]"


def terms(text: bytes) -> list[bytes]:
    """Lower-case words without punctuation around them."""
    return [w for w in (w.strip(PUNCTUATION) for w in lower_words(text)) if w]


def common_length(masks: dict[int, int], size: int, region: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each word of the passage."""
    row = full = (1 << size) - 1
    for word in region:
        if hit := row & masks.get(word, 0):
            row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


class PassageIndex:
    """Latent vectors of benchmark passages, and what checking a candidate needs."""

    def __init__(self, items: list[tuple[int, bytes]], holders: dict[bytes, int], documents: int, products):
        words = [terms(t) for _, t in items]
        self.items, self.texts = [i for i, _ in items], frozenset(items)
        self.places = {w: n for n, w in enumerate(sorted(set().union(*words)))}
        self.passages = [[self.places[w] for w in ws] for ws in words]
        self.weight = np.array([np.log((documents + 1) / (holders.get(w, 0) + 1)) + 0.01 for w in self.places], np.float32)
        basis = products(self)
        self.terms = np.ascontiguousarray(self.weight[:, None] * basis, np.float32)
        vectors = np.array([self.terms[p].sum(0) for p in self.passages], np.float32)
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        self.masks, self.answers = [], []
        for passage in self.passages:
            masks: dict[int, int] = {}
            for bit, word in enumerate(passage):
                masks[word] = masks.get(word, 0) | 1 << bit
            self.masks.append(masks)
            rare = sorted(masks, key=lambda w: -self.weight[w])
            self.answers.append(frozenset(rare[:-(-len(rare) // 3)]))
        # Whatever counts as a leak has some of the passage's rarest words, so other windows need no search.
        answers = frozenset().union(*self.answers)
        self.telling = frozenset(w for w, place in self.places.items() if place in answers)
        # At least this many: a verbatim leak may lack a fifth of the passage's words, in the worst case all rare ones.
        self.least = min((max(1, len(a) - int((1 - VERBATIM) * len(p) + 1e-9)) for a, p in zip(self.answers, self.passages)), default=1)
        self.tells = np.isin(np.arange(len(self.places)), list(answers))

    def matrix(self, texts: list[bytes]) -> np.ndarray:
        """TF-IDF rows of unit length."""
        rows = np.zeros((len(texts), len(self.places)))
        for row, text in zip(rows, texts):
            np.add.at(row, [self.places[w] for w in terms(text)], 1)
            row *= self.weight
            row /= max(np.linalg.norm(row), 1e-9)
        return rows

    def search(self, words: list[bytes]) -> list[tuple[int, float, float]]:
        """(passage, cosine, share of its words in order) of each passage that a text with these terms holds."""
        if self.telling.isdisjoint(words):
            return []
        ids = np.array([self.places.get(w, -1) for w in words], np.int64)
        known = np.flatnonzero(ids >= 0)
        starts = np.arange(0, max(1, len(ids) - STEP), STEP)
        begin, end = np.searchsorted(known, starts), np.searchsorted(known, starts + WINDOW)
        told = np.concatenate([[0], np.cumsum(self.tells[ids[known]])])
        chosen = np.flatnonzero(told[end] - told[begin] >= self.least)
        found: dict[int, tuple[float, float]] = {}
        for part in batched(chosen.tolist(), 256):
            windows = np.array([self.terms[ids[known[begin[w]:end[w]]]].sum(0) for w in part])
            cosine = windows @ self.vectors.T / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
            for row, item in zip(*np.nonzero(cosine >= COSINE)):
                size = len(self.passages[item])
                at = int(starts[part[row]])
                region = ids[max(0, at - size):at + WINDOW + size].tolist()
                share = common_length(self.masks[item], size, region) / size
                answer = self.answers[item]
                if share >= VERBATIM or share >= REWORDED and len(answer.intersection(region)) >= ANSWER * len(answer):
                    best = found.get(item, (0.0, 0.0))
                    found[item] = (max(best[0], float(cosine[row, item])), max(best[1], share))
        return [(self.items[i], *scores) for i, scores in sorted(found.items())]


def _holders(docs: DataFrame, words: set[bytes]) -> tuple[dict[bytes, int], int]:
    """How many documents hold each benchmark word, and how many documents there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = dict.fromkeys(words, 0), 0
        for batch in batches:
            for text in raw(batch.column(0)):
                total += 1
                for word in words.intersection(terms(text)):
                    held[word] += 1
        held[b""] = total
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                         ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in counts.collect()}
    return found, found.pop(b"", 0)


def _basis(benchmark: DataFrame):
    """Leading right singular vectors of the passages' TF-IDF matrix, by random projection."""
    def products(index: PassageIndex) -> np.ndarray:
        width = min(RANK, len(index.items)) + EXTRA
        probe = np.random.default_rng(0).standard_normal((len(index.places), width))

        def multiplied(right: np.ndarray) -> np.ndarray:
            """The matrix's transpose times the matrix times ``right``, summed over partitions."""
            def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = np.zeros(right.shape)
                for batch in batches:
                    own = [t for i, t in zip(batch.column(0).to_pylist(), raw(batch.column(1))) if (i, t) in index.texts]
                    for some in batched(own, 256):
                        rows = index.matrix(list(some))
                        total += rows.T @ (rows @ right)
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

            sums = benchmark.select("item_id", "text").mapInArrow(part, "total binary").toLocalIterator()
            return sum((np.frombuffer(r["total"]).reshape(right.shape) for r in sums), np.zeros(right.shape))

        basis, _ = np.linalg.qr(multiplied(probe))
        values, vectors = np.linalg.eigh(basis.T @ multiplied(basis))
        return basis @ vectors[:, np.argsort(-values)[:width - EXTRA]]
    return products


class ShortPassages:
    """Passages of fewer than ``SHORT`` words; only a document that says nothing else holds one."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        self.items: dict[tuple[bytes, ...], list[int | None]] = {}
        for item, text in items:
            self.items.setdefault(tuple(terms(text)), []).append(item)

    def search(self, words: list[bytes]) -> list[tuple[int | None, float, float]]:
        return [(i, 1.0, 1.0) for i in self.items.get(tuple(words), ())] if len(words) < SHORT else []


def passage_indexes(docs: DataFrame, benchmark: DataFrame) -> list[PassageIndex | ShortPassages]:
    """Models of all benchmark passages, at most ``ITEMS`` in each.

    Passages without words are left out; those without an id are searched
    like all others and reported with a null id.
    """
    items = [(r["item_id"], t) for r in benchmark.select("item_id", "text").toLocalIterator()
             if terms(t := (r["text"] or "").encode())]
    short = [i for i in items if len(terms(i[1])) < SHORT]
    items = [i for i in items if len(terms(i[1])) >= SHORT]
    if not items:
        return [ShortPassages(short)]
    holders, documents = _holders(docs, set().union(*(terms(t) for _, t in items)))
    return [ShortPassages(short),
            *(PassageIndex(list(part), holders, documents, _basis(benchmark)) for part in batched(items, ITEMS))]


def leaks(text: str | Column, indexes: list[PassageIndex | ShortPassages]) -> Column:
    """Array of the benchmark passages in a text; empty for a null text."""
    names = ("item_id", "cosine", "share_in_order")
    kind = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), *(T.StructField(n, T.DoubleType()) for n in names[1:])]))
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in names[1:])]))

    @F.arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, x)) for index in indexes for x in index.search(words)]
                         for words in map(terms, raw(texts))], arrow)

    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark passage found in it; clean documents have none."""
    found = docs.select("doc_id", F.explode(leaks("text", passage_indexes(docs, benchmark))).alias("leak"))
    return found.select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return docs.where(F.size(leaks("text", passage_indexes(docs, benchmark))) == 0)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, verbatim or reworded."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
