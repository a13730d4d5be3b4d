"""Quality filtering by weak supervision.

Simple rules each vote to reject a document, vote to keep it, or abstain.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule votes which way on good and on bad documents, without labels.  The
posterior probability of being good then decides, so one mistaken rule does
not throw a document away.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import raw, read, stored

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capital_words", "n_stop_words")
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(w.encode() for w in (
    "the of and to in is that it for was on are as with be by this from or an "
    "der die das und in zu den ist von mit des auf für im dem nicht ein eine als auch "
    "le la les de des et en un une du est que dans pour qui par pas sur au "
    "el los las y del se por con para una su al lo no como más").split())
# Rule: (measured share, reject from this share on, keep up to this share); in between it abstains.
SHARE_RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.2, 0.05),
    "repetition": ("n_repeat_words / greatest(n_words, 1)", 0.3, 0.1),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.3, 0.0),
    "capitals": ("n_capital_words / greatest(n_words, 1)", 0.5, 0.1),
    "few_stop_words": ("1 - n_stop_words / greatest(n_words, 1)", 0.98, 0.9),
    "long_words": ("word_chars / greatest(n_words, 1) / 20", 0.75, 0.6),
}
REJECT, ABSTAIN, KEEP = 0, 1, 2


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Number of words inside a ``window``-word sequence that the text has at least twice."""
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(set(grams)) == len(grams):
        return 0
    counts, covered = Counter(grams), np.zeros(len(words), bool)
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            covered[i:i + window] = True
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values named in ``STATISTICS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), sum(text.count(s.encode()) for s in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(map(bytes.isupper, words)), sum(map(STOP_WORDS.__contains__, words)))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in STATISTICS]))
def statistics(texts: pa.Array) -> pa.Array:
    columns = zip(*map(text_statistics, raw(texts)))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns]
                                      or [pa.array([], pa.int64())] * len(STATISTICS), STATISTICS)


def votes(stats: str = "stats") -> Column:
    """Each rule's vote (reject, abstain or keep) on a column of ``statistics``."""
    def vote(share: str, reject: float, keep: float) -> Column:
        value = F.expr(re.sub(r"(n_\w+|word_chars)", rf"{stats}.\1", share))
        return F.when(value >= reject, REJECT).when(value <= keep, KEEP).otherwise(ABSTAIN)

    return F.array(*(vote(*rule) for rule in SHARE_RULES.values()))


def base_failed(stats: str = "stats") -> Column:
    """Too short, or more than half of the words repeated: rejected whatever the rules say."""
    return F.expr(f"{stats}.n_words < 50 OR 100 * {stats}.n_repeat_words > 50 * {stats}.n_words")


def fit_rules(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> tuple[float, np.ndarray]:
    """Prior log-odds of a good document and each rule's log-odds per vote, by EM.

    ``patterns`` counts the documents of each vote pattern; there are at most
    three to the number of rules.  Starts from "any rejection is bad" and
    smooths every estimate by one document of each kind.  A rejection never
    counts in favour and a vote to keep never against, so a rule that says
    nothing ends near zero instead of turning round.
    """
    if not patterns:
        return 0.0, np.zeros((len(SHARE_RULES), 3))
    seen = np.array(list(patterns), int)
    weight = np.array(list(patterns.values()), float)
    good = np.where((seen == REJECT).any(1), 0.1, 0.9)
    for _ in range(rounds):
        odds = np.zeros((seen.shape[1], 3))
        for rule, vote in product(range(seen.shape[1]), range(3)):
            cast = seen[:, rule] == vote
            odds[rule, vote] = (np.log(((good * weight)[cast].sum() + 1) / ((good * weight).sum() + 3))
                                - np.log((((1 - good) * weight)[cast].sum() + 1) / (((1 - good) * weight).sum() + 3)))
        odds[:, REJECT] = np.minimum(odds[:, REJECT], 0)
        odds[:, KEEP] = np.maximum(odds[:, KEEP], 0)
        odds[:, ABSTAIN] = 0
        prior = np.log((good * weight).sum() + 1) - np.log(((1 - good) * weight).sum() + 1)
        total = prior + odds[np.arange(seen.shape[1]), seen].sum(1)
        updated = 1 / (1 + np.exp(-total.clip(-50, 50)))
        if np.abs(updated - good).max() < 1e-9:
            break
        good = updated
    return float(prior), odds


def good_probability(prior: float, odds: np.ndarray, ballot: str = "votes") -> Column:
    """Posterior probability that a document with these votes is good."""
    total = F.lit(prior)
    for rule, weights in enumerate(odds.tolist()):
        total += F.get(F.array(*map(F.lit, weights)), F.get(ballot, F.lit(rule)))
    return 1 / (1 + F.exp(-total))


def fit_on(judged: DataFrame) -> tuple[float, np.ndarray]:
    """Rule weights from all documents that pass the base test."""
    counts = judged.where(~base_failed()).groupBy(votes().alias("votes")).count()
    return fit_rules({tuple(r["votes"]): r["count"] for r in counts.collect()})


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics, posterior quality and verdict of every document.

    One row per row of ``docs``; a null text counts as having no words and
    fails the base test.  An empty table gives an empty result.
    """
    judged = stored(docs.select("doc_id", statistics("text").alias("stats")), "quality")
    prior, odds = fit_on(judged)
    return (judged.withColumn("votes", votes()).withColumn("good", good_probability(prior, odds))
            .select("doc_id", "stats.*", base_failed().alias("base_failed"), "votes", F.col("good").alias("quality_probability"),
                    (~base_failed() & (F.col("good") >= threshold)).alias("kept")))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose verdict is to keep them, with all their columns.

    The statistics are computed again for the filter, which costs less than
    moving the texts to join them with a verdict.
    """
    prior, odds = fit_on(stored(docs.select(statistics("text").alias("stats")), "quality"))
    whole = docs.select(F.struct("*").alias("doc"), statistics("text").alias("stats")).withColumn("votes", votes())
    return whole.where(~base_failed() & (good_probability(prior, odds) >= threshold)).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document, by rules whose accuracy is learnt from their agreement."""
    return judge_quality(read(spark, folder, "documents"))
