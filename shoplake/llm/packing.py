"""Documents packed into training sequences of fixed length.

Documents become tokens and are cut into pieces no longer than a sequence.
Pieces are dealt to random groups, and each group is packed on its own by
first-fit decreasing; a tournament tree over the free space of the sequences
finds the first one with room in logarithmic time.  The emptiest sequences are
then cut to fill the gaps that are left, and the last one of a group is cut
into powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from .common import read

LENGTH = 2048
END = 1  # closes every document
# How the tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_CHARS = 8_000_000  # text of an average group
PIECE = "group bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"
PACKED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


@cache
def tokenizer(path: str) -> Encoding:
    """A byte-pair tokenizer from its file of ranks, with the special tokens of the JSON file beside it."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    special = {t["content"]: t["id"] for t in json.loads(Path(path).with_suffix(".json").read_bytes())["added_tokens"]}
    return Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def slower_tokenizer(path: str) -> Tokenizer:
    """The JSON file's own tokenizer: the same ids from any text, at a quarter of the speed."""
    return Tokenizer.from_file(str(Path(path).with_suffix(".json")))


def token_ids(path: str, text: str) -> list[int]:
    """A text's tokens.  The fast tokenizer refuses very long white space, which the other one takes."""
    try:
        return tokenizer(path).encode(text, allowed_special="all")
    except ValueError:
        return slower_tokenizer(path).encode(text, add_special_tokens=False).ids


class FreeSpace:
    """A tournament tree whose leaves are the free tokens of sequences 0, 1, 2 and so on."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.tree = [length] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Reserve ``size`` tokens in the first sequence with room; its number and the place there."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < size)
        free = self.tree[node]
        self.tree[node] = free - size
        leaf = node - self.leaves
        while node > 1:
            node //= 2
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])
        return leaf, free


def first_fit_decreasing(sizes: list[int], length: int = LENGTH) -> list[list[int]]:
    """Items of each sequence, every item going to the first sequence with room, largest first."""
    space, packed = FreeSpace(len(sizes), length), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        place, _ = space.take(sizes[item])
        if place == len(packed):
            packed.append([])
        packed[place].append(item)
    return packed


def fill_gaps(packed: list[list[int]], sizes: list[int], length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, begin, end), with the emptiest ones cut up to fill the others.

    What remains of the last one is cut at powers of two, the largest first.
    """
    filled = [[(i, 0, sizes[i]) for i in items] for items in packed]
    used = [sum(sizes[i] for i in items) for items in packed]
    order = sorted(range(len(filled)), key=lambda s: -used[s])
    gap, last = 0, len(order) - 1
    while gap < last:
        target, source = order[gap], order[last]
        if used[target] == length:
            gap += 1
        elif not filled[source]:
            last -= 1
        else:
            item, begin, end = filled[source].pop()
            taken = min(end - begin, length - used[target])
            filled[target].append((item, begin, begin + taken))
            used[target] += taken
            used[source] -= taken
            if begin + taken < end:
                filled[source].append((item, begin + taken, end))
    full = [s for s in filled if s]
    if full and (rest := sum(b - a for _, a, b in filled[order[last]])) and rest < length:
        tail = filled[order[last]]
        full.remove(tail)
        while rest:
            size, part = 1 << (rest.bit_length() - 1), []
            rest -= size
            while size:
                item, begin, end = tail.pop()
                taken = min(end - begin, size)
                part.append((item, begin, begin + taken))
                size -= taken
                if begin + taken < end:
                    tail.append((item, begin + taken, end))
            full.append(part)
    return full


def _tokenise(path: str, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Groups are drawn from the task's number, so a repeated task deals its pieces alike.
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for part in range(0, len(batch), 256):
                docs, texts = (c.to_pylist() for c in batch.slice(part, 256).columns)
                rows = []
                for doc, text in zip(docs, texts):
                    ids = np.array([*token_ids(path, text or ""), END], "<u4")
                    rows += [(doc, at, len(ids), ids[at:at + LENGTH].tobytes()) for at in range(0, len(ids), LENGTH)]
                columns = [pa.array(random.integers(groups, size=len(rows)), pa.int64()),
                           *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))]
                yield pa.RecordBatch.from_arrays(columns, ["group", "doc_id", "start", "doc_tokens", "ids"])
    return run


def _pack_group(pieces: pa.Table) -> pa.Table:
    group, docs, starts, totals, ids = (c.to_pylist() for c in pieces.columns)
    order = sorted(range(len(docs)), key=lambda i: (docs[i] is None, docs[i], starts[i], ids[i]))
    sizes = [len(ids[i]) // 4 for i in order]
    rows = []
    for number, parts in enumerate(fill_gaps(first_fit_decreasing(sizes), sizes)):
        offset = 0
        for item, begin, end in parts:
            i = order[item]
            cut = ids[i][4 * begin:4 * end]
            rows.append((docs[i], starts[i] + begin, end - begin, zlib.crc32(cut), totals[i], (group[0] << 32) + number, offset, cut))
            offset += end - begin
    return pa.table([pa.array(c, pa.binary() if i == 7 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    [c.split()[0] for c in PACKED.split(", ")])


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all documents with their sequence, their place in it and their tokens.

    Every row of ``docs`` is packed, repeated ones too; a null text is empty
    and has only the closing token.  An empty table gives no pieces.  A long
    document is spread over groups piece by piece, so groups stay small.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = docs.select("doc_id", "text").mapInArrow(_tokenise(tokenizer_file, chars // GROUP_CHARS + 1), PIECE)
    return pieces.groupBy("group").applyInArrow(_pack_group, PACKED)


def tokenizer_file() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return pack(read(spark, folder, "documents"), tokenizer_file()).drop("ids")
