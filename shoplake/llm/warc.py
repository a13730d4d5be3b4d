"""Web archives: writing pages as WARC records and reading them back in parallel.

Large archives are read in splits, so a task that starts in the middle of a file
cannot tell a record from the same magic words inside a payload.  Every task
therefore reports each place that looks like a record, with the offset at
which its declared length says the next one starts.  Pointer jumping from the
start of each file doubles the distance it covers in every round; what it
never reaches lies inside a payload and is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .common import read, stored

MAGIC, BLANK = "WARC/1.0\r\n", "\r\n\r\n"
SHARED_FROM = 1000  # payload bytes from which an equal payload is stored once
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELD = re.compile(rb"^([A-Za-z-]+): *(.*?)\r?$", re.MULTILINE)
CHUNK = ("path string, split bigint, at bigint, size bigint, next_at bigint, complete boolean, page_id bigint, "
         "record_type string, refers_to bigint, payload_bytes bigint, payload_digest string")


def write_warc(pages: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write each page as one record into archives below ``folder``.

    A compressed archive takes far less space and is read by one task; with
    ``compression="none"`` a large archive is read in splits.

    Of pages with equal payloads of at least ``SHARED_FROM`` bytes, only the
    one with the largest page_id stores it; the others are revisit records
    that keep its length and digest.  A null page is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                         html.alias("html"), F.octet_length(html).alias("n"), F.sha1(html).alias("digest"))
    shared = (pages.where(F.col("n") >= SHARED_FROM).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    pages = pages.join(shared.drop("copies"), "digest", "left")
    revisit = (F.col("n") >= SHARED_FROM) & F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n", F.lit(BLANK))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit(MAGIC), F.when(revisit, F.concat(F.lit("WARC-Type: revisit\r\nWARC-Refers-To: <urn:x-page:"), "holder",
                                               F.lit(f">\r\nWARC-Profile: {PROFILE}\r\n")))
        .otherwise(F.lit("WARC-Type: response\r\n")),
        F.lit("WARC-Record-ID: <urn:x-page:"), number, F.lit(">\r\nWARC-Target-URI: "), "url",
        F.lit(f"\r\nWARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(BLANK), block)
    pages.select(record).write.option("lineSep", BLANK).text(folder, compression=compression)


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Archive bytes cut at the magic words, with the split that each piece was read in."""
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("split")))


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str, int, int]]:
    """Each piece with its distance from the first piece of its split."""
    place, at = None, 0
    for batch in batches:
        for value, path, split in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, split) != place:
                place, at = (path, split), 0
            yield value, path, split, at
            at += len(value) + len(MAGIC)


def _describe(value: bytes) -> tuple:
    """What a piece says of itself if the magic before it starts a record."""
    head, blank, body = value.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in FIELD.findall(head)}
    length = fields.get(b"content-length", b"")
    if not blank or not length.isdigit():
        return (None, False, None, None, None, None, None)
    length = int(length)
    http, _, payload = body[:length].partition(b"\r\n\r\n")
    number = {k: re.search(rb"-?\d+(?=>)", fields.get(k, b"")) for k in (b"warc-record-id", b"warc-refers-to")}
    page, refers = (int(m[0]) if m else None for m in number.values())
    kind, digest = fields.get(b"warc-type", b"").decode("latin-1"), fields.get(b"warc-payload-digest", b"").decode("latin-1")
    if kind == "revisit":
        stated = re.search(rb"(?i)^content-length: *(\d+)", http, re.MULTILINE)
        size, digest = int(stated[1]) if stated else None, digest.rpartition(":")[2]
    else:
        size, digest = len(payload), sha1(payload).hexdigest()
    return (len(head) + 8 + length, len(body) >= length, page, kind, refers, size, digest)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), *[pa.int64()] * 4, pa.bool_(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = [c.split()[0] for c in CHUNK.split(", ")]
    rows = []
    for value, path, split, at in _positions(batches):
        rows.append((path, split, at, len(value), *_describe(value)))
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _in_file(pieces: DataFrame) -> DataFrame:
    """Distances within a split turned into offsets in the file."""
    splits = pieces.groupBy("path", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("length"))
    before = F.coalesce(F.expr("sum(length) OVER (PARTITION BY path ORDER BY split "
                               "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"), F.lit(0))
    return (pieces.join(splits.select("path", "split", before.alias("base")), ["path", "split"])
            .withColumn("start", F.col("base") + F.col("at")).withColumn("next", F.col("start") + F.col("next_at") + len(MAGIC)))


def reachable(links: DataFrame) -> DataFrame:
    """The (path, start) that following ``next`` from each file's first record reaches, by pointer jumping.

    In every round, what a reached record points to becomes reached, and all
    pointers are replaced by the pointer of their target.
    """
    first = links.groupBy("path").agg(F.min("start").alias("first"))
    links = stored(links.join(first, "path").select("path", "start", "next", (F.col("start") == F.col("first")).alias("met")),
                   "warc-links")
    known, now = 0, -1
    while now != known:
        known = now
        targets = links.select("path", F.col("start").alias("next"), F.col("next").alias("after"))
        ahead = links.where("met").select("path", F.col("next").alias("start"), F.lit(True).alias("ahead")).distinct()
        links = stored(links.join(targets, ["path", "next"], "left").join(ahead, ["path", "start"], "left")
                       .select("path", "start", F.col("after").alias("next"),
                               (F.col("met") | F.coalesce("ahead", F.lit(False))).alias("met")), "warc-links")
        now = links.where("met").count()
    return links.where("met").select("path", "start")


def payloads(spark: SparkSession, folder: str, pieces: DataFrame) -> DataFrame:
    """Content blocks put together from ``pieces``, which names the pieces (path, split, at) of each record (start)."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, path, split, at in _positions(batches):
            yield pa.RecordBatch.from_pylist([{"path": path, "split": split, "at": at, "value": value}])

    bodies = _chunks(spark, folder).mapInArrow(places, "path string, split bigint, at bigint, value binary")
    whole = F.array_sort(F.collect_list(F.struct("place", "value")))["value"]
    return (bodies.join(pieces, ["path", "split", "at"]).groupBy("path", "start").agg(whole.alias("parts")))


@F.arrow_udf(T.StructType([T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType())]))
def _rejoined(parts: pa.Array) -> pa.Array:
    rows = [_describe(MAGIC.encode().join(p))[-2:] for p in parts.to_pylist()]
    return pa.array([{"payload_bytes": n, "payload_digest": d} for n, d in rows],
                    pa.struct([("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives below ``folder``: page, type, target of a revisit, payload length and digest.

    Magic words inside a payload are no records; such a payload is put
    together again from its pieces before it is measured.
    """
    pieces = stored(_in_file(stored(_chunks(spark, folder).mapInArrow(_candidates, CHUNK), "warc-pieces")), "warc-places")
    links = pieces.where("next IS NOT NULL")
    records = stored(links.join(reachable(links), ["path", "start"], "left_semi"), "warc-records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    broken = records.where("NOT complete").select("path", "start", "next", *columns)
    if broken.isEmpty():
        return records.select(columns)
    inside = (pieces.alias("p").join(broken.select("path", F.col("start").alias("owner"), "next").alias("b"), "path")
              .where("p.start >= owner AND p.start < b.next")
              .select("path", "split", "at", F.col("owner").alias("start"), F.col("p.start").alias("place")))
    whole = payloads(spark, folder, inside).select("path", "start", _rejoined("parts").alias("whole"))
    mended = broken.join(whole, ["path", "start"]).select("page_id", "whole.payload_bytes", "whole.payload_digest",
                                                          "record_type", "refers_to")
    return records.where("complete").select(columns).unionByName(mended)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record describes it, after a round trip through WARC files."""
    archive = f"{work_dir(spark, 'warc')}/archive"
    write_warc(read(spark, folder, "pages"), archive)
    return read_warc(spark, archive)
