"""Runs of repeated words: stretches of a text that keep repeating the same few words.

All texts of a batch are searched together.  Their suffixes are sorted by
doubling the length compared, which also gives every stretch of 1, 2, 4 and so
on words a number that only equal stretches share.  Two neighbouring groups of
suffixes that share exactly p words are then tested: where a suffix of the
smaller group lies p words before or behind one of the other, the text repeats
p words there and ends to do so right behind.  Each such square is moved left as
far as the repetition goes, and squares that cover the same stretch are one run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import raw

SHORTEST = 12  # words of a run, which also repeats at least once in full
BATCH_BYTES = 4_000_000  # text searched together; a longer one is searched alone
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _repeating(codes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which texts hold some half of a shortest run twice; only they can have runs."""
    half = SHORTEST // 2
    if len(codes) <= half:
        return np.zeros(0, text_of.dtype)
    mixed = text_of[:1 - half].astype(np.uint64)
    for i in range(half):
        mixed = (mixed ^ codes[i:len(codes) - half + 1 + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    again = order[1:][mixed[order[1:]] == mixed[order[:-1]]]
    return np.unique(text_of[again])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _stretches(codes: np.ndarray, text_of: np.ndarray) -> list[np.ndarray]:
    """Numbers of the stretches of 1, 2, 4... words from each place, in sorted order, until all differ.

    A stretch that ends with its text differs from all others.  Each array
    has one more place, behind the last word, that equals nothing.
    """
    ranks = [_numbered((text_of.astype(np.int64) << 32) | codes)]
    while ranks[-1].max() + 1 < len(codes):
        step, last = 1 << (len(ranks) - 1), ranks[-1]
        behind = np.zeros_like(last)
        behind[:-step] = np.where(text_of[step:] == text_of[:-step], last[step:] + 1, 0)
        ranks.append(_numbered((last << 32) | behind))
    return [np.append(r, -1) for r in ranks]


def _reach(values: np.ndarray, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
    """How many values in a row are at least ``least``, from ``start`` on in the direction of ``step``."""
    lows, size = [values], 1
    while 2 * size < len(values):
        lows.append(np.minimum(lows[-1][:-size], lows[-1][size:]))
        size *= 2
    length = np.zeros_like(start)
    for level in range(len(lows) - 1, -1, -1):
        size = 1 << level
        first = start + length if step > 0 else start - length - size + 1
        inside = (first >= 0) & (first < len(lows[level]))
        length += size * (inside & (lows[level][np.where(inside, first, 0)] >= least))
    return length


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words two places share, counted from them on (step 1) or before them (step -1)."""
    shared = np.zeros_like(a)
    for level in range(len(ranks) - 1, -1, -1):
        size = 1 << level
        first, second = (a + shared, b + shared) if step > 0 else (a - shared - size, b - shared - size)
        inside = (first >= 0) & (second >= 0)
        numbers = ranks[level]
        shared += size * (inside & (numbers[np.where(inside, first, -1)] == numbers[np.where(inside, second, -1)]))
    return shared


def find_runs(codes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in texts laid end to end.

    ``codes`` numbers the words, ``text_of`` names the text of each in
    rising order.  Runs come by start, then end.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < SHORTEST:
        return none, none, none
    ranks = _stretches(codes, text_of)
    place = ranks[-1][:-1]  # of each suffix in sorted order
    suffixes = np.argsort(place)
    shared = np.append(0, _common(ranks, suffixes[:-1], suffixes[1:], 1))  # with the suffix sorted before
    border = np.flatnonzero(shared)
    period = shared[border]
    # Suffixes around a border that share as many words: its own group before it, the next one behind it.
    before = 1 + _reach(shared, border - 1, period, -1)
    behind = 1 + _reach(shared, border + 1, period + 1, 1)
    smaller = np.minimum(before, behind)
    left = before <= behind
    row = np.repeat(np.arange(len(border)), smaller)
    member = np.arange(len(row)) - np.repeat(np.cumsum(smaller) - smaller, smaller)
    suffix = suffixes[np.where(left, border - before, border)[row] + member]
    low = np.where(left, border, border - before)[row]
    high = np.where(left, border + behind, border)[row]
    squares = []
    for other, first in ((suffix + period[row], suffix), (suffix - period[row], suffix - period[row])):
        inside = (other >= 0) & (other < len(codes))
        at = place[np.where(inside, other, 0)]
        hit = inside & (at >= low) & (at < high)
        squares.append((first[hit], period[row][hit]))
    first, size = (np.concatenate(c) for c in zip(*squares))
    start, end = first - _common(ranks, first, first + size, -1), first + 2 * size
    long = end - start >= SHORTEST
    start, end, size = start[long], end[long], size[long]
    order = np.lexsort((size, end, start))
    start, end, size = start[order], end[order], size[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    return start[new], end[new], size[new]


def _search(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """Runs of each text, given as words, and the text without its repetitions."""
    number = defaultdict(count().__next__)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
    text_of = np.repeat(np.arange(len(texts)), lengths)
    some = np.isin(text_of, _repeating(codes, text_of))
    places = np.flatnonzero(some)
    start, end, period = find_runs(codes[some], text_of[some])
    runs, dropped = [[] for _ in texts], np.zeros(len(codes) + 1, np.int64)
    if len(start):
        start, end = places[start], places[end - 1] + 1
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, end, -1)
        owner = text_of[start]
        begin = (np.cumsum(lengths) - lengths)[owner]
        for text, *run in zip(*(c.tolist() for c in (owner, start - begin, end - start, period))):
            runs[text].append(dict(zip(("start", "length", "period"), run)))
    kept, at, collapsed = np.cumsum(dropped) == 0, 0, []
    for words, found in zip(texts, runs):
        if found:
            words_kept = [words[i] for i in np.flatnonzero(kept[at:at + len(words)]).tolist()]
        collapsed.append(b" ".join(words_kept if found else words))
        at += len(words)
    return runs, collapsed


def _portions(texts: Iterator[bytes]) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in portions of limited size."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > BATCH_BYTES:
            yield portion
            portion, size = [], 0
        portion.append(text.split())
        size += len(text)
    if portion:
        yield portion


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    for batch in batches:
        ids, at = batch.column(0), 0
        for portion in _portions(iter(raw(batch.column(1)))):
            runs, collapsed = _search(portion)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(at, len(portion)), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])
            at += len(portion)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs and its text with every repetition but the first left out.

    A run is a longest stretch of at least twelve words in which the same
    ``period`` words come again and again, at least twice in full; its words
    are numbered from 0 and its smallest period counts.  Runs come by start,
    then period.  The collapsed text has one space between words.  A null or
    empty text has no runs and collapses to an empty text.  Every row is
    answered on its own, repeated ones and those without id too; other columns
    are ignored.  Memory grows with the longest text.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_search_batches, f"doc_id {key}, {RUNS}")


def run_digests(found: DataFrame) -> DataFrame:
    """One fixed-width row per document of ``repeated_runs``: how many runs, the longest one, and digests of all.

    Among equally long runs the first counts.  Documents without runs have
    nulls for the longest; the digests are never null.
    """
    longest = F.reduce("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda best, run: F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
