"""Generated odd inputs: the time parser and the JSON-document check agree with plain Python."""

from __future__ import annotations

import json
from datetime import timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import rawref
from shoplake.functions.documents import json_document
from shoplake.functions.time import parse_event_time
from shoplake.session import configure

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

digits = st.text("0123456789", min_size=1, max_size=5)
two = st.integers(0, 99).map(lambda v: f"{v:02d}")
time_part = st.one_of(
    st.just(""),
    st.builds(lambda sep, h, m, s, frac: f"{sep}{h}:{m}:{s}{frac}",
              st.sampled_from(["T", " ", "t", "  "]), two, two, two,
              st.one_of(st.just(""), st.builds(lambda d: "." + d, st.text("0123456789", min_size=0, max_size=11)))),
)
zone = st.one_of(st.just(""), st.just("Z"), st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from("+-"), two, two),
                 st.just("+0700"), st.just("z"))
spelling = st.one_of(
    st.builds(lambda pad1, y, mo, d, t, z, pad2: f"{pad1}{y}-{mo}-{d}{t}{z}{pad2}",
              st.sampled_from(["", " ", "\t", "\n "]), st.integers(0, 9999).map(lambda v: f"{v:04d}"), two, two,
              time_part, zone, st.sampled_from(["", " ", "\r\n"])),
    digits, st.text(max_size=12),
)


@SETTINGS
@given(texts=st.lists(spelling, min_size=1, max_size=40))
def test_time_parser_matches_rule(spark, texts):
    configure(spark)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect():
        got = None if r.ts is None else r.ts.replace(tzinfo=timezone.utc)
        assert got == rawref.parse_time(r.t), repr(r.t)


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=8)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)),
    max_leaves=8)
mutation = st.sampled_from(["none", "truncate", "junk", "bracket", "double", "pad"])


def _mutate(text: str, how: str) -> str:
    return {"none": text, "truncate": text[: max(len(text) - 1, 0)], "junk": text + " x",
            "bracket": text + "]", "double": text + text, "pad": " \n" + text + "\t "}[how]


@SETTINGS
@given(docs=st.lists(st.tuples(json_values, mutation), min_size=1, max_size=30))
def test_json_document_matches_strict_parser(spark, docs):
    configure(spark)
    texts = [_mutate(json.dumps(v), how) for v, how in docs]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", json_document(F.col("t")).isNotNull().alias("ok")).collect():
        assert r.ok == rawref.parse_doc(r.t)[0], repr(r.t)
