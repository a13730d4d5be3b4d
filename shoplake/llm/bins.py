"""Whole documents packed into as few training sequences as possible.

Only documents longer than a sequence are cut.  Pieces are dealt to random
groups, each large enough that the one part-filled sequence it may end with
hardly counts.  Within a group, best-fit decreasing gives a first solution.  If
it needs more sequences than the tokens alone would, a depth-first search
completes one sequence after the other around the largest piece left, tries the
fullest completions first and gives up a branch once its padding could no
longer save a sequence.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import raw, read

LENGTH = 4096
END = 1  # closes every document
GROUP_CHARS = 48_000_000  # text of an average group, some three thousand sequences
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level models know each byte as a letter: printable ones as themselves, the others from 256 on.
PRINTABLE = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
BYTE_LETTERS = [chr(b if b in PRINTABLE else 256 + sum(o not in PRINTABLE for o in range(b))) for b in range(256)]
MARKS = frozenset((b",", b".", b";", b":", b"!", b"?"))
CACHED_WORDS, CACHED_LENGTH = 300_000, 64
PIECE = "group int, doc_id bigint, piece int, ids binary"
PACKED = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
          "offset bigint, ids binary")


class WordTokens(dict):
    """Token ids, as little-endian 32-bit numbers, of each word between white space.

    Only for tokenizers that ignore case and drop white space, so that no
    token spans two words.  A mark behind a word is a token of its own there.
    Words are kept in two generations, so that frequent ones stay and rare
    ones make room.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word[-1:] in MARKS and word[-2:-1].isalnum():
                ids = self[word[:-1]] + self[word[-1:]]
            elif word.isalpha() and not word.islower():
                ids = self[word.lower()]
            elif PLAIN.fullmatch(text := word.decode()):
                # A word of such letters is only put in lower case and never cut, so the model alone will do.
                spelled = "".join(map(BYTE_LETTERS.__getitem__, text.lower().encode()))
                ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
            else:
                ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


@cache
def word_tokens(path: str) -> WordTokens:
    """The words met so far by this process."""
    return WordTokens(path)


class Stock:
    """Pieces not yet placed, by size; bit s of ``present`` is set while one of size s is left."""

    def __init__(self, sizes: list[int]):
        self.left: dict[int, int] = defaultdict(int)
        self.present = 0
        for size in sizes:
            self.put(size)

    def put(self, size: int) -> None:
        self.left[size] += 1
        self.present |= 1 << size

    def take(self, size: int) -> None:
        self.left[size] -= 1
        if not self.left[size]:
            self.present ^= 1 << size

    def largest(self, most: int) -> int:
        """The largest size left that is at most ``most``; -1 if there is none."""
        return (self.present & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Sizes per sequence, each piece going where it leaves the least room, largest first."""
    packed: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for size in sorted(sizes, reverse=True):
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = length, len(packed)
            packed.append([])
        packed[number].append(size)
        if room > size:
            by_room[room - size].append(number)
            rooms |= 1 << room - size
    return packed


def completions(stock: Stock, room: int, tries: int = 64) -> list[tuple[int, list[int]]]:
    """Ways to fill ``room`` from the stock, each with the padding it leaves, the fullest first.

    A filling is left out if exchanging one of its pieces for a larger one
    would still fit, as the other filling is at least as good.  The search
    ends at a filling without padding, or after ``tries`` steps.
    """
    found, chosen, most = [], [], room
    for _ in range(tries):
        while (size := stock.largest(min(most, room))) > 0:
            stock.take(size)
            chosen.append(size)
            room, most = room - size, size
        if all(stock.largest(size + room) <= size for size in {0, *chosen}):
            found.append((room, list(chosen)))
        if not room or not chosen:
            break
        most = chosen.pop()
        stock.put(most)
        room, most = room + most, most - 1
    for size in chosen:
        stock.put(size)
    return sorted(found, key=lambda f: (f[0], len(f[1])))


def fewest_sequences(sizes: list[int], length: int = LENGTH, effort: int = 8) -> list[list[int]]:
    """Sizes per sequence, in as few sequences as the search finds.

    ``effort`` bounds its steps, per sequence of the best-fit solution; what
    it has found by then is whole in any case.
    """
    best, total = best_fit_decreasing(sizes, length), sum(sizes)
    stock, packed, padding, branches = Stock(sizes), [], 0, []
    for _ in range(effort * len(best)):
        spare = (len(best) - 1) * length - total
        if spare < 0:
            break
        if len(branches) == len(packed):
            if not stock.present:
                best = [list(s) for _, s in packed]
                continue
            first = stock.largest(length)
            stock.take(first)
            branches.append((first, iter(completions(stock, length - first))))
        first, options = branches[-1]
        waste, filling = next(options, (length, []))
        if padding + waste <= spare:
            for size in filling:
                stock.take(size)
            packed.append((waste, [first, *filling]))
            padding += waste
            continue
        stock.put(first)
        branches.pop()
        if not packed:
            break
        waste, filling = packed.pop()
        padding -= waste
        for size in filling[1:]:
            stock.put(size)
    return best


def _tokenise(path: str, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokens(path), np.array([END], "<u4").tobytes()
        # Groups are drawn from the task's number, so a repeated task deals its pieces alike.
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for part in range(0, len(batch), 512):
                docs, texts = batch.slice(part, 512).columns
                rows = []
                for doc, text in zip(docs.to_pylist(), raw(texts)):
                    ids = b"".join([*map(words.__getitem__, text.split()), end])
                    rows += [(doc, at // (4 * LENGTH), ids[at:at + 4 * LENGTH]) for at in range(0, len(ids), 4 * LENGTH)]
                columns = [pa.array(random.integers(groups, size=len(rows)), pa.int32()),
                           *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary())))]
                yield pa.RecordBatch.from_arrays(columns, ["group", "doc_id", "piece", "ids"])
    return run


def _pack_group(pieces: pa.Table) -> pa.Table:
    group, docs, numbers, ids = (c.to_pylist() for c in pieces.columns)
    by_size = defaultdict(list)
    for i in sorted(range(len(docs)), key=lambda i: (docs[i] is None, docs[i], numbers[i], ids[i])):
        by_size[len(ids[i]) // 4].append(i)
    rows = []
    for sequence, sizes in enumerate(fewest_sequences([len(i) // 4 for i in ids])):
        offset = 0
        for size in sizes:
            i = by_size[size].pop()
            rows.append((docs[i], numbers[i], numbers[i] * LENGTH, size, zlib.crc32(ids[i]),
                         (group[0] << 32) + sequence, offset, ids[i]))
            offset += size
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    names, kinds = zip(*map(str.split, PACKED.split(", ")))
    return pa.table([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], names)


def pack_whole(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document in one piece, or cut only at multiples of a sequence's length, with its place in a sequence.

    All rows of ``docs`` are packed, repeated ones and those without id too; a
    null text is empty and has only the closing token.  An empty table gives
    no pieces.  Other columns are ignored.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = docs.select("doc_id", "text").mapInArrow(_tokenise(tokenizer_file, chars // GROUP_CHARS + 1), PIECE)
    return pieces.groupBy("group").applyInArrow(_pack_group, PACKED)


def packed_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences as possible, one row per piece; TOKENIZER_DIR names the tokenizer's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole(read(spark, folder, "documents"), path).drop("ids")
