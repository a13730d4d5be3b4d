"""Phrases whose words belong together, ranked per language.

Texts are parsed into chunks that end where their own letters say so, so that
copied passages give the same chunks wherever they stand.  Each chunk also
carries the few words behind it: a phrase that crosses its end is then counted
in the chunk that holds the phrase's first word, and only there.  Chunks are
counted first, and phrases within each distinct chunk, once, by its count.

Most sequences of words are rare.  A first pass over the chunks counts words and
pairs by hash alone and marks the frequent ones in a table of fixed size; the
second pass only spells out phrases whose pairs are all marked.  The table may
let rare phrases through, and the exact counts drop them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import raw, read, stored, word_hashes

WORDS = 4  # of the longest phrase
SUPPORT = 30  # occurrences of a phrase
TOP = 2000  # phrases of each language
CHUNK = 32  # one in so many word endings closes a chunk
MARKS = 1 << 27  # bits of the table of frequent words and pairs
PORTION = 1_500_000  # words counted together

# A-Z to a-z, marks that part phrases to new lines, tabs to spaces.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\v\f\r\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")
BEHIND = re.compile(rb"(?: *[^ \n]+){0,%d}" % (WORDS - 1))
LINE, BEHIND_MARK, CHUNK_MARK = b"\n", b"\t", b"\r"  # none is part of a folded text's words


def chunks(text: bytes) -> list[bytes]:
    """A folded text in chunks, each with the words behind it after a tab.

    A chunk ends at a space if a hash of the four bytes before it says so.
    """
    data = np.frombuffer(text, np.uint8)
    space = np.flatnonzero(data[4:] == 32) + 4
    ending = np.zeros(len(space), np.uint32)
    for i in range(1, 5):
        ending = (ending ^ data[space - i]) * np.uint32(0x9E3779B1)
        ending ^= ending >> np.uint32(15)
    cuts = [0, *space[ending % CHUNK == 0].tolist(), len(text)]
    return [text[a:b] + BEHIND_MARK + BEHIND.match(text, b).group() for a, b in zip(cuts, cuts[1:])]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 1024):
            langs, texts = batch.slice(part, 1024).columns
            found = Counter((lang, chunk) for lang, text in zip(langs.to_pylist(), raw(texts))
                            for chunk in chunks(text.translate(FOLD)))
            lang, chunk = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(chunk, pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64())], ["lang", "chunk", "count"])


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, a place where it occurs and the sum of its weights."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    return order[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


class Portion:
    """Words of some chunks end to end, with marks between lines.

    ``codes`` numbers the words and is 0 at a mark; ``own`` is set for words
    that a chunk counts itself.
    """

    def __init__(self, langs: list[str], texts: list[bytes], counts: list[int]):
        marks, joined = (LINE, BEHIND_MARK, CHUNK_MARK), CHUNK_MARK.join(texts)
        for mark in marks:
            joined = joined.replace(mark, b" " + mark + b" ")
        # The marks and the empty word between two spaces come first, so their numbers are known.
        words = pc.split_pattern(pa.array([b" ".join([*marks, b"", joined])], pa.large_binary()), " ").flatten().dictionary_encode()
        self.names = words.dictionary
        codes = words.indices.to_numpy().astype(np.int64)[len(marks) + 1:]
        codes = codes[codes != len(marks)]
        chunk = np.cumsum(codes == 2)
        # A chunk has one mark before the words behind it, which part no phrase.
        behind = np.cumsum(codes == 1) > chunk
        kept = codes != 1
        self.codes = np.where(codes > 2, codes, 0)[kept]
        self.own = (~behind & (codes > 2))[kept]
        self.langs = sorted(set(langs))
        number = {lang: i for i, lang in enumerate(self.langs)}
        self.lang = np.array([number[lang] for lang in langs])[chunk[kept]]
        self.count = np.array(counts, np.int64)[chunk[kept]]

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word with its language, and one of each pair by its first word."""
        word = word_hashes(self.names.to_pylist())[self.codes] ^ word_hashes([x.encode() for x in self.langs])[self.lang]
        word = word * np.uint64(0x9E3779B97F4A7C15)
        word ^= word >> np.uint64(32)
        pair = (word[:-1] * np.uint64(3) + word[1:]) * np.uint64(0xD6E8FEB86659FD93)
        return word, np.append(pair ^ (pair >> np.uint64(32)), np.uint64(0))[:len(word)]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """The dictionary's rows in portions of limited size."""
    rows, size = ([], [], []), 0
    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), raw(batch.column(1)), batch.column(2).to_pylist()):
            for column, value in zip(rows, row):
                column.append(value)
            size += row[1].count(b" ") + 1
            if size >= PORTION:
                yield Portion(*rows)
                rows, size = ([], [], []), 0
    if rows[0]:
        yield Portion(*rows)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for portion in _portions(batches):
        word, pair = portion.hashes()
        paired = portion.own & np.append(portion.codes[1:] > 0, False)
        for keys, some in ((word, portion.own), (pair, paired)):
            place, count = _sums(keys[some], portion.count[some])
            yield pa.RecordBatch.from_arrays([pa.array(keys[some][place].view(np.int64)), pa.array(count)], ["key", "count"])


def frequent_marks(dictionary: DataFrame, support: int) -> np.ndarray:
    """Bits set for the hash of every word and pair that is frequent, as 64-bit numbers; 16 MB at any size of the data."""
    place = F.col("key").bitwiseAND(F.lit(MARKS - 1))
    rows = (dictionary.mapInArrow(_hashed, "key bigint, count bigint").groupBy("key").agg(F.sum("count").alias("count"))
            .where(F.col("count") >= support)
            .groupBy(F.shiftright(place, 6).cast("int").alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return marks


def _spelled(marks: Broadcast):
    def marked(keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(MARKS - 1)
        return (marks.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            codes, own, lang, count = portion.codes, portion.own, portion.lang, portion.count
            langs = pa.array(portion.langs, pa.string())
            place, total = _sums(lang[own], count[own])
            found = [(langs.take(pa.array(lang[own][place])), pa.array([""] * len(place)), total)]
            word, pair = portion.hashes()
            # Places from which the next words make a phrase that may be frequent, and a number for each such phrase.
            frequent = (codes > 0) & marked(word)
            linked = frequent & np.append(frequent[1:], False) & marked(pair)
            starts, number = np.flatnonzero(frequent), codes
            for length in range(1, WORDS + 1):
                if length > 1:
                    starts = starts[linked[starts + length - 2]]
                    longer = np.zeros_like(codes)
                    longer[starts] = np.unique((number[starts] << 32) | codes[starts + length - 1], return_inverse=True)[1]
                    number = longer
                counted = starts[own[starts]]
                place, total = _sums(number[counted] * len(langs) + lang[counted], count[counted])
                first = counted[place]
                words = [portion.names.take(pa.array(codes[first + i])) for i in range(length)]
                phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))
                found.append((langs.take(pa.array(lang[first])), phrases.cast(pa.binary()).cast(pa.string()), total))
            for langs_found, phrases, total in found:
                yield pa.RecordBatch.from_arrays([langs_found, phrases, pa.array(total)], ["lang", "phrase", "count"])
    return run


def phrase_counts(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """Occurrences of every word and phrase found at least ``support`` times in a language: lang, phrase, count.

    The empty phrase stands for all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    dictionary = stored(texts.mapInArrow(_parse, "lang string, chunk string, count bigint")
                        .groupBy("lang", "chunk").agg(F.sum("count").alias("count")), "phrase-chunks")
    marks = docs.sparkSession.sparkContext.broadcast(frequent_marks(dictionary, support))
    return (dictionary.mapInArrow(_spelled(marks), "lang string, phrase string, count bigint")
            .groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= support) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than apart.

    A phrase of two to four words within a line or between marks scores by
    its weakest cut: twice its count over the sum of its two parts' counts,
    in millionths.  A phrase that mostly occurs inside one longer phrase is left out.  A null
    language is ``und``; null and empty texts hold nothing; repeated rows
    count as often as they occur.  An empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, support), "phrase-counts")
    phrases = (counts.where(F.instr("phrase", " ") > 0)
               .select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words")))

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    scored = (cuts.withColumn("score", F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div "
                                              "(cast(l as decimal(19)) + cast(r as decimal(19)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = (phrases.select("lang", "a", "words", F.explode(F.expr(
        "filter(flatten(transform(sequence(2, size(words)), n -> transform(sequence(1, size(words) - n + 1), "
        "i -> struct(i, n)))), x -> x.n < size(words))")).alias("at"))
        .groupBy("lang", part(F.col("at.i"), F.col("at.n")).alias("phrase")).agg(F.max("a").alias("longer")))
    free = scored.join(inner, ["lang", "phrase"], "left").where(
        F.expr("longer IS NULL OR cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * 80"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return (free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(total, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents, ranked per language."""
    return collocations(read(spark, folder, "documents"))
