"""A hidden Markov language model that scores documents.

The hidden states see word classes: each frequent word is a class, and the
others are classed by their ending.  A word's probability is that of its class
in the current state times its share of the class, from counts over all
training documents.  The states are trained by Baum-Welch, whose expected
counts are summed over the partitions in every round.  The scaled forward
recursion then gives the exact probability of each whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import lower_words, raw, read, stored, word_hashes

STATES, ROUNDS = 8, 12
OWN_CLASS = 4096  # most frequent words that are a class of their own
SENT = 65_536  # most frequent words whose counts every task gets; the others' counts are joined
ENDINGS = 1024  # classes of the remaining words
STRETCH = 128  # words of a training sequence
SMOOTH = 0.1
END = b""  # token after the last word


def tokens(text: bytes) -> list[bytes]:
    return [*lower_words(text), END]


@lru_cache(1 << 16)
def _class_of(letters: bytes) -> int:
    return xxhash.xxh3_64_intdigest(letters) % ENDINGS


def ending(word: bytes) -> int:
    return _class_of(word[-3:])


def held_out(doc: str = "doc_id") -> Column:
    """A tenth of the documents, by their id; one without an id is held out."""
    return F.crc32(F.coalesce(F.col(doc).cast("string"), F.lit(""))) % 10 == 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(word_hashes(words).view(np.int64)), pa.array(map(ending, words), pa.int64()),
             pa.array(counts.values(), pa.int64())], ["word", "ending", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in raw(batch.column(0)):
            counts.update(tokens(text))
        if len(counts) > 500_000:
            yield rows(counts)
            counts = Counter()
    yield rows(counts)


def most_frequent(counts: DataFrame, size: int) -> list[Row]:
    """The ``size`` most frequent words in order, ties by hash.

    How many words there are of each rough frequency, then of each frequency
    and then of each range of hashes tells where the list ends, so hardly more
    than the list itself leaves the tasks, however many they are.
    """
    inside, edge, missing = F.lit(False), F.lit(True), size
    for place in (-F.floor(16 * F.log2("n")), -F.col("n"), F.shiftright("word", 48)):
        steps = sorted(counts.where(edge).groupBy(place.cast("bigint").alias("place")).count().collect())
        last = steps[-1]["place"] if steps else 0
        for value, words in steps:
            if words >= missing:
                last = value
                break
            missing -= words if value != last else 0
        inside, edge = inside | (edge & (place < last)), edge & (place == last)
    return sorted(counts.where(inside | edge).collect(), key=lambda r: (-r["n"], r["word"]))[:size]


class Vocabulary:
    """Counts of the most frequent words and the size of every class of endings."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
        self.tokens, self.words = total[0] or 0, total[1]
        top = most_frequent(counts, SENT)
        sizes = np.zeros((ENDINGS, 2))
        for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
            sizes[r["ending"]] = r["n"], r["words"]
        for r in top[:OWN_CLASS]:
            sizes[r["ending"]] -= r["n"], 1
        order = np.argsort([np.int64(r["word"]).view(np.uint64) for r in top]) if top else np.zeros(0, int)
        self.hashes = np.array([r["word"] for r in top], np.int64).view(np.uint64)[order]
        self.rank = order
        self.log_count = np.log10(np.array([r["n"] for r in top], float)[order] + SMOOTH)
        self.log_size = np.log10(sizes[:, 0] + SMOOTH * (sizes[:, 1] + 1))

    def encode(self, text: bytes) -> tuple:
        """Classes of a text's tokens, sums over its frequent words, and the words whose counts are to be joined."""
        words = tokens(text)
        hashes = word_hashes(words)
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(words), bool)
        classes = np.full(len(words), OWN_CLASS)
        classes[known] = self.rank[place[known]]
        own = classes < OWN_CLASS
        ends = np.fromiter(map(_class_of, [w[-3:] for w in compress(words, (~own).tolist())]), np.int64)
        classes[~own] = OWN_CLASS + ends
        frequent = self.log_count[place[known]].sum()
        within = -self.log_size[ends].sum() - self.log_count[place[own]].sum()
        return len(words), int(known.sum()), float(frequent), float(within), classes.astype(np.uint16).tobytes(), hashes[~known].view(np.int64)


ENCODED = ("row bigint, doc_id bigint, held_out boolean, n_tokens bigint, frequent bigint, log_frequent double, "
           "log_within double, classes binary, rare array<bigint>")


def _encode(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int64())]
    for batch in batches:
        done = list(zip(*map(vocabulary.encode, raw(batch.column(2)))))
        columns = [pa.array(np.arange(row, row + len(batch))), batch.column(0), batch.column(1),
                   *(pa.array(c, t) for c, t in zip(done, types))]
        row += len(batch)
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ENCODED.split(", ")])


class StateModel:
    """Start, transition and emission probabilities of the hidden states."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = (x.astype(np.float32) for x in (start, moves, emits))

    @classmethod
    def fresh(cls) -> StateModel:
        """States that tend to stay and differ at random."""
        random = np.random.default_rng(1)
        emits = random.uniform(0.5, 1.5, (OWN_CLASS + ENDINGS, STATES))
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1)),
                   emits / emits.sum(0))

    @classmethod
    def fitted(cls, counts: np.ndarray) -> StateModel:
        """Maximum likelihood from expected counts, lightly smoothed."""
        start, moves, emits = counts[0] + 0.1, counts[1:STATES + 1] + 0.1, counts[STATES + 1:] + 0.01
        return cls(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each class sequence, by the scaled forward recursion, longest texts first."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        begins = np.cumsum(sizes) - sizes
        total = np.zeros(len(texts))
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts with a token at each step
        state = np.tile(self.start, (len(texts), 1))
        for step, n in enumerate(active):
            state = (state[:n] if step == 0 else state[:n] @ self.moves) * self.emits[flat[begins[:n] + step]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state /= scale[:, None]
        found = np.empty(len(texts))
        found[order] = total
        return found

    def expected_counts(self, obs: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of equally long sequences, one per row: starts, moves, then emissions."""
        length, n = obs.shape[1], len(obs)
        steps = np.ascontiguousarray(obs.T)
        seen = self.emits[steps]
        forward, scale = np.empty((length, n, STATES), np.float32), np.empty((length, n, 1), np.float32)
        for t in range(length):
            step = (self.start if t == 0 else forward[t - 1] @ self.moves) * seen[t]
            sums = step
            while sums.shape[1] > 1:  # neighbours pair by pair, much faster than a sum over so short an axis
                sums = sums[:, ::2] + sums[:, 1::2]
            scale[t] = sums
            np.divide(step, scale[t], out=forward[t])
        moves, backward = np.zeros((STATES, STATES)), np.ones((n, STATES), np.float32)
        for t in range(length - 1, 0, -1):
            ahead = seen[t] * backward / scale[t]
            forward[t] *= backward
            moves += forward[t - 1].T @ ahead
            backward = ahead @ self.moves.T
        forward[0] *= backward
        by_state, classes = forward.reshape(-1, STATES).T.astype(float, order="C"), steps.ravel().astype(np.int64)
        emits = [np.bincount(classes, weights, len(self.emits)) for weights in by_state]
        return np.concatenate([forward[0].sum(0, dtype=float)[None], moves * self.moves, np.array(emits).T])


def _expect(model: StateModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 + STATES + OWN_CLASS + ENDINGS, STATES))
    for batch in batches:
        rest: list[np.ndarray] = []
        for text in batch.column(0).to_pylist():
            classes = np.frombuffer(text, np.uint16)
            whole = len(classes) // STRETCH * STRETCH
            rest += [*classes[:whole].reshape(-1, STRETCH), classes[whole:]]
        by_size: dict[int, list[np.ndarray]] = {}
        for part in rest:
            by_size.setdefault(len(part), []).append(part)
        for size, parts in by_size.items():
            for at in range(0, len(parts) if size else 0, 4096):
                total += model.expected_counts(np.array(parts[at:at + 4096]))
    group = TaskContext.get().partitionId() // 64
    yield pa.RecordBatch.from_arrays([pa.array([group], pa.int64()), pa.array([total.tobytes()])], ["group", "counts"])


def _add(tables: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c) for c in tables.column("counts").to_pylist())
    return pa.table({"group": tables.column("group")[:1], "counts": pa.array([total.tobytes()])})


def train(texts: DataFrame) -> StateModel:
    """Fit the hidden states to the class sequences of all rows; every round reads each of them."""
    model = StateModel.fresh()
    for _ in range(ROUNDS):
        parts = (texts.select("classes").mapInArrow(partial(_expect, model), "group bigint, counts binary")
                 .groupBy("group").applyInArrow(_add, "group bigint, counts binary"))
        counts = sum(np.frombuffer(r["counts"]) for r in parts.toLocalIterator())
        if np.isscalar(counts):
            break
        model = StateModel.fitted(counts.reshape(-1, STATES))
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document with its log10 probability, and that of a model of single words for comparison.

    One row per row of ``docs``.  A null text is empty and has only the
    closing token.  Documents in the held-out tenth are scored but not learnt.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), "text")
    counts = stored(docs.where("NOT held_out").select("text").mapInArrow(_count, "word bigint, ending bigint, n bigint")
                    .groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = Vocabulary(counts)
    encoded = stored(docs.mapInArrow(partial(_encode, vocabulary), ENCODED), "encoded")
    model = train(encoded.where("NOT held_out"))

    @F.arrow_udf(T.DoubleType())
    def likelihood(classes: pa.Array) -> pa.Array:
        texts = [np.frombuffer(c, np.uint16) for c in classes.to_pylist()]
        return pa.array(model.log_likelihoods(texts) if texts else [], pa.float64())

    rare = (encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
            .join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.expr(f"times * log10(coalesce(n, 0) + {SMOOTH})")).alias("log_rare"),
                                F.sum(F.expr("if(n IS NULL, 0, times)")).alias("known")))
    log_total = float(np.log10(vocabulary.tokens + SMOOTH * (vocabulary.words + 1)))
    logs = F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0))
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "frequent", "log_frequent", "log_within",
                            likelihood("classes").alias("states"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("states") + logs + F.col("log_within")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a language model of the corpus."""
    return score_documents(read(spark, folder, "documents"))
