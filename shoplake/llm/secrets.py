"""Secret scanning with a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams:
every clause lists alternatives, and a text can only match if each clause has
an alternative whose trigrams all occur in it.  Every block of documents gets
an inverted index from those trigrams to its documents; the postings are
united and intersected as the query says, and only the surviving candidates
are searched with the expression.  A rule without mandatory trigrams scans
every text.
"""

from __future__ import annotations

import re
from functools import cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import LOWER, raw, read

# Kind: (expression, group whose length is judged, characters it needs at least).
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    "slack": (r"xox[abeoprs]-[A-Za-z0-9-]{10,}", 0, 0),
    "google": (r"AIza[A-Za-z0-9_-]{35}", 0, 0),
    "stripe": (r"[rs]k_live_[A-Za-z0-9]{24,}", 0, 0),
    "jwt": (r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 0),
}
BASE_KINDS = ("assign", "access", "hex")
ALTERNATIVES = 64  # more strings than this at one place count as "anything"

Query = list[frozenset[frozenset[bytes]]]


def _trigrams(text: str) -> frozenset[bytes]:
    data = text.encode().translate(LOWER)
    return frozenset(data[i:i + 3] for i in range(len(data) - 2))


def _strings(node: tuple) -> set[str] | None:
    """All strings a node of a parsed expression can match, or None if there are too many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.MAX_REPEAT and value[1] <= 3:
        once = _sequence(value[2])
        if once is None:
            return None
        found, longest = {""} if value[0] == 0 else set(), {""}
        for times in range(1, value[1] + 1):
            longest = {a + b for a in longest for b in once}
            found |= longest if times >= value[0] else set()
        return found
    return None


def _sequence(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        options = _strings(node)
        if options is None or len(found) * len(options) > ALTERNATIVES:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> Query:
    """Clauses that every text matching ``pattern`` meets; empty if nothing is mandatory.

    Letters are compared in lower case, which only lets more candidates pass.
    """
    clauses, open_strings = [], {""}
    for node in [*_parser.parse(pattern), None]:
        options = _strings(node) if node else None
        if options and len(open_strings) * len(options) <= ALTERNATIVES:
            open_strings = {a + b for a in open_strings for b in options}
            continue
        alternatives = frozenset(map(_trigrams, open_strings))
        if all(alternatives):
            clauses.append(alternatives)
        open_strings = options if options and len(options) <= ALTERNATIVES else {""}
    return clauses


@cache
def _plan() -> tuple[np.ndarray, list[bytes], dict[str, tuple[re.Pattern, int, int, Query]]]:
    """Table from a trigram's 24-bit code to its number from 1 on, the trigrams, and the compiled rules."""
    rules = {kind: (re.compile(p, re.ASCII), group, least, trigram_query(p)) for kind, (p, group, least) in RULES.items()}
    grams = sorted({g for *_, query in rules.values() for clause in query for option in clause for g in option})
    table = np.zeros(1 << 24, np.uint8 if len(grams) < 256 else np.uint16)
    for number, gram in enumerate(grams, 1):
        table[int.from_bytes(gram)] = number
    return table, grams, rules


def postings(texts: list[bytes], table: np.ndarray, grams: list[bytes]) -> dict[bytes, np.ndarray]:
    """Inverted index of a block: which documents hold each trigram."""
    held = {gram: np.zeros(len(texts), bool) for gram in grams}
    for number, text in enumerate(texts):
        data = np.frombuffer(text.translate(LOWER), np.uint8)
        if len(data) >= 3:
            wide = data.astype(np.uint32)
            found = table[wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]]
            for gram in np.unique(found[found > 0]):
                held[grams[gram - 1]][number] = True
    return held


def candidates(query: Query, index: dict[bytes, np.ndarray], size: int) -> np.ndarray:
    """Documents of a block that meet every clause of a trigram query."""
    kept = np.ones(size, bool)
    for clause in query:
        kept &= np.any([np.all([index[gram] for gram in option], axis=0) for option in clause], axis=0)
    return np.flatnonzero(kept)


def find_secrets(texts: list[bytes]) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of every secret in each text, in code points."""
    table, grams, rules = _plan()
    index = postings(texts, table, grams)
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for kind, (pattern, group, least, query) in rules.items():
        for number in candidates(query, index, len(texts)):
            for match in pattern.finditer(texts[number].decode()):
                if len(match[group]) >= least:
                    found[number].append((*match.span(), kind))
    order = list(RULES)
    return [sorted(spans, key=lambda s: (s[0], order.index(s[2]))) for spans in found]


FOUND = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                  T.StructField("kind", T.StringType())]))


@F.arrow_udf(FOUND)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Spans of all secrets in each text, by start and then kind; a null or clean text has none."""
    fields = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
    rows = [[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in find_secrets(raw(texts))]
    return pa.array(rows, pa.list_(pa.struct(fields)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every document with its secrets: counts per basic kind, a digest and the list of spans."""
    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    found = docs.select("doc_id", secret_spans("text").alias("found"))
    basic = "filter(found, s -> s.kind IN ('assign', 'access', 'hex'))"
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(basic), 256).alias("base_sha256"), joined("found").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials left in documents."""
    return scan_secrets(read(spark, folder, "documents"))
