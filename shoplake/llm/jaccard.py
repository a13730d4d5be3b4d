"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when they share at least 75 % of their distinct five-word
shingles.  The join runs in steps that each leave less to do:

1. Every document's shingles are hashed and dealt by hash range, which tells
   how many of them any other document has.  A linked document shares at
   least 75 % of its own, so all others are settled here.
2. The rest are ordered by how rare their shingles are.  Linked documents
   share one of their rarest 25 %; chains of such shared shingles bound groups
   that no link leaves.
3. Each group is a prefix tree of its sets, common shingles first.  A set is
   compared by walking the tree: overlaps counted on a shared path are used
   again below it, and what cannot reach 75 % with its remaining length is
   skipped.  Sets that are already connected need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import connected_components
from .common import raw, read, shingle_set, stored

RANGE_CHARS = 12_000_000  # text whose shingles fill an average hash range
BLOCK = 3000  # sets of a group that one task compares with each other
BATCH = 8192  # documents described together

DOCS = "doc_id array<bigint>, n_shingles array<bigint>, set_id array<bigint>, text_hash array<bigint>"
PARTS = f"range bigint, batch bigint, hashes binary, owners binary, {DOCS}"
COUNTED = f"batch bigint, owners binary, {DOCS}"
SETTLED = "doc_id bigint, n_shingles bigint, set_id bigint, text_hash bigint, n_shared bigint"


def signed(values) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _arrow(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    names, types = zip(*(c.split() for c in columns.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)],
                                      list(names))


def _deal(ranges: int):
    """Shingle hashes of each batch, cut by hash range; one more row describes the batch's documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                texts = raw(part.column(1))
                sets = [shingle_set(t) for t in texts]
                sizes = [len(s) for s in sets]
                number += 1
                about = (part.column(0).to_pylist(), sizes, signed([set_id(s) for s in sets]),
                         signed([xxhash.xxh64_intdigest(t, seed=42) for t in texts]))
                yield _arrow([(number % ranges, number, None, None, *about)], PARTS)
                hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
                place = (hashes >> np.uint64(32)) % np.uint64(ranges)
                order = np.argsort(place, kind="stable")
                ends = np.searchsorted(place[order], np.arange(ranges + 1))
                for r in np.flatnonzero(np.diff(ends)):
                    chosen = order[ends[r]:ends[r + 1]]
                    yield _arrow([(r, number, hashes[chosen].astype(np.uint32).tobytes(), owners[chosen].tobytes(),
                                   None, None, None, None)], PARTS)
    return run


def _find_shared(parts: pa.Table) -> pa.Table:
    """Owners of the hashes that more than one document of a range has."""
    rows = parts.drop_columns("range").to_pylist()
    found = [tuple(r[c.split()[0]] for c in COUNTED.split(", ")) for r in rows if r["hashes"] is None]
    dealt = [r for r in rows if r["hashes"] is not None]
    if dealt:
        hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint32) for r in dealt])
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.zeros(len(hashes), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        at = 0
        for r in dealt:
            owners = np.frombuffer(r["owners"], np.uint16)
            found.append((r["batch"], owners[shared[at:at + len(owners)]].tobytes(), None, None, None, None))
            at += len(owners)
    return pa.Table.from_batches([_arrow(found, COUNTED)])


def _count_shared(parts: pa.Table) -> pa.Table:
    about, owners = None, []
    for row in parts.to_pylist():
        if row["owners"] is None:
            about = row
        else:
            owners.append(np.frombuffer(row["owners"], np.uint16))
    columns = [about[c] for c in ("doc_id", "n_shingles", "set_id", "text_hash")]
    shared = np.bincount(np.concatenate([*owners, np.zeros(0, np.uint16)]), minlength=len(columns[0]))
    return pa.Table.from_batches([_arrow(list(zip(*columns, shared)), SETTLED)])


def describe(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles, an id of its shingle set, and how many shingles others share."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_deal(chars // RANGE_CHARS + 1), PARTS)
    return parts.groupBy("range").applyInArrow(_find_shared, COUNTED).groupBy("batch").applyInArrow(_count_shared, SETTLED)


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingles(texts: pa.Array) -> pa.Array:
    return pa.array([signed(shingle_set(t)) for t in raw(texts)], pa.list_(pa.int64()))


def needed(a: int, b: int) -> int:
    """Shingles that sets of these sizes must share to be 75 % alike: 100 * shared >= 75 * union."""
    return -(-3 * (a + b) // 7)


def link_sets(sets: list[np.ndarray]) -> list[int]:
    """For each set, the first set of its connected component, by walks over a prefix tree.

    ``sets`` hold places in a common order.  Sorted one after the other they
    are the leaves of a prefix tree from left to right; how much two
    neighbours have in common at their start is the depth at which they part.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
    leaves = [sets[i] for i in order]
    parting = [0]
    for left, right in zip(leaves, leaves[1:]):
        size = min(len(left), len(right))
        differ = np.flatnonzero(left[:size] != right[:size])
        parting.append(int(differ[0]) if len(differ) else size)
    root = np.arange(len(leaves))
    held = np.zeros(1 + max((int(s.max()) for s in leaves if len(s)), default=0), np.int32)
    for x, own in enumerate(leaves):
        held[own] = 1
        overlap, depth = np.zeros(1, np.int32), 0  # shared shingles down to each depth of the current path
        for y in range(x + 1, len(leaves)):
            depth = min(depth, parting[y])
            if root[y] == root[x]:
                continue
            size, goal, common = len(leaves[y]), needed(len(own), len(leaves[y])), overlap[depth]
            if common + min(size - depth, len(own) - common) < goal:
                continue
            overlap = np.concatenate([overlap[:depth + 1], common + np.cumsum(held[leaves[y][depth:]])])
            depth = size
            if overlap[-1] >= goal:
                root[root == root[y]] = root[x]
        held[own] = 0
    first: dict[int, int] = {}
    found = [0] * len(sets)
    for place, i in enumerate(order):
        found[i] = first.setdefault(int(root[place]), i)
    return found


def _link_group(group: pa.Table) -> pa.Table:
    ids = group.column("set_id").to_pylist()
    lists = group.column("ordered").combine_chunks()
    values, ends = lists.flatten().to_numpy(), np.cumsum([0, *map(len, lists)])
    _, first, places = np.unique(values, return_index=True, return_inverse=True)
    counts = np.bincount(places)
    rank = np.empty(len(counts), np.int64)
    rank[np.lexsort((first, -counts))] = np.arange(len(counts))  # most common in the group first
    sets = [np.sort(rank[places[a:b]]) for a, b in zip(ends, ends[1:])]
    links = [(ids[i], ids[r]) for i, r in enumerate(link_sets(sets)) if i != r]
    return pa.Table.from_batches([_arrow(links, "src bigint, dst bigint")])


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a column that rows share only if both their id and their text are equal."""
    text_hash = F.col("text_hash") if "text_hash" in docs.columns else F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.withColumn("key", F.xxhash64("doc_id", text_hash))


def link_documents(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Set ids (src) with the smallest set id (dst) that a chain of links joins them to."""
    likely = (with_key(described.where("n_shingles > 0 AND 4 * n_shared >= 3 * n_shingles"))
              .groupBy("set_id").agg(F.min("key").alias("key")))
    sets = stored(with_key(docs.select("doc_id", "text")).join(likely, "key").select("set_id", shingles("text").alias("shingles")), "shingles")
    single = sets.select("set_id", F.explode("shingles").alias("shingle"))
    rare_first = F.sort_array(F.collect_set(F.struct("holders", "shingle")))
    ordered = stored(single.join(single.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")), "shingle")
                     .groupBy("set_id").agg(rare_first.alias("ordered")), "ordered-shingles")
    size = F.size("ordered")
    prefix = (ordered.select("set_id", F.explode(F.slice("ordered", F.lit(1), size - F.ceil(size * 0.75).cast("int") + 1)).alias("s"))
              .where("s.holders > 1").select("set_id", F.col("s.shingle").alias("shingle")))
    hubs = prefix.groupBy("shingle").agg(F.min("set_id").alias("dst"))
    near = prefix.join(hubs, "shingle").where("set_id <> dst").select(F.col("set_id").alias("src"), "dst")
    groups = connected_components(near)
    groups = stored(groups.union(groups.select("dst", "dst").distinct()).toDF("set_id", "group"), "shingle-groups")
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    # A large group is cut into blocks, and every two blocks meet in one task.
    meets = (groups.join(blocks, "group").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("set_id", "group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    links = (ordered.select("set_id", F.col("ordered.shingle").alias("ordered")).join(meets, "set_id")
             .groupBy("group", "a", "b").applyInArrow(_link_group, "src bigint, dst bigint"))
    return connected_components(links)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its number of shingles and the smallest doc_id that links lead to.

    One row per row of ``docs``.  Texts with equal shingles are one node of
    the graph, however many there are.  A document without words, or with a
    null text, has no shingles and stays alone.
    """
    described = stored(describe(docs), "described")
    links = link_documents(docs, described).toDF("set_id", "root")
    joined = (described.where("n_shingles > 0").join(links, "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = described.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "root": F.lit(None)})
    columns = ["doc_id", "n_shingles", "component_id", "text_hash", "root"]
    return joined.join(smallest, "root").select(columns).union(alone.select(columns))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, the one with the smallest doc_id."""
    # A document without words is a group of its own.
    firsts = (with_key(duplicate_groups(docs)).groupBy("root", F.expr("if(root IS NULL, key, NULL)"))
              .agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key")).select("key"))
    keyed = with_key(docs.select(F.struct("*").alias("doc"), "doc_id", "text")).select("doc", "key")
    return keyed.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return duplicate_groups(read(spark, folder, "documents")).drop("text_hash", "root")
