"""Raw-layer jobs against plain-Python statements of their rules."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timezone

import pytest
from pyspark.sql import functions as F

import rawref
from shoplake import queries as Q


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=timezone.utc)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_read_bronze_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = Counter(rawref.read_bronze(rawref.rows(folder, "bronze_objects")))
    actual = Counter(tuple(r) for r in Q.read_bronze(spark, folder).collect())
    assert actual == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_validate_contract_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {r["request_id"]: rawref.outcome(r["content_type"], r["body"])
                for r in rawref.rows(folder, "collect_requests")}
    actual = {r.request_id: r.outcome for r in Q.validate_contract(spark, folder).collect()}
    assert actual == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ingest_report_totals(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = Counter(rawref.outcome(r["content_type"], r["body"]) for r in rawref.rows(folder, "collect_requests"))
    actual = {r.outcome: r.n_requests for r in Q.ingest_report(spark, folder).collect()}
    assert actual == dict(expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_parse_event_time_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = Q.parse_event_time(spark, folder).collect()
    assert len(rows) == len(rawref.read_bronze(rawref.rows(folder, "bronze_objects")))
    for r in rows:
        assert _utc(r.event_timestamp) == rawref.parse_time(r.timestamp), r


def test_parse_event_time_spellings(spark):
    from shoplake.functions.time import parse_event_time
    texts = ["2026-03-01T10:00:00", " 2026-03-01 10:00:00Z ", "2026-03-01T17:00:00+07:00",
             "2026-03-01T05:30:00-04:30", "2026-03-01", "2026-03-01T10:00:00.123456789", "2026-02-30T10:00:00",
             "1704103200", "03/01/2026 10:00:00", "invalid_date", "now", "N/A", "", None, "2026-03-01T24:00:00",
             "\t2026-03-01T10:00:00.5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: _utc(r.ts) for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == rawref.parse_time(t), t
    assert got["2026-03-01T17:00:00+07:00"] == got["2026-03-01T10:00:00"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bronze_to_silver_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = rawref.cleaned_keys(rawref.rows(folder, "bronze_objects"))
    out = Q.bronze_to_silver(spark, folder).collect()
    keys = [(r.user_id, r.event_type, r.item_id, _utc(r.event_timestamp)) for r in out]
    assert len(keys) == len(set(keys)) == len(expected)
    assert set(keys) == expected
    assert len({r.processing_timestamp for r in out}) == 1


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bronze_quality_report_laws(spark, request, which):
    folder = request.getfixturevalue(which)
    report = Q.bronze_quality_report(spark, folder).collect()
    for r in report:
        assert r.n_rows == r.n_null_user + r.n_bad_time + r.n_kept
    assert sum(r.n_kept - r.n_repeat for r in report) == len(rawref.cleaned_keys(rawref.rows(folder, "bronze_objects")))
    assert sum(r.n_objects for r in report) == len(rawref.rows(folder, "bronze_objects"))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quarantine_accounts_for_dropped_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    objects = rawref.rows(folder, "bronze_objects")
    read = rawref.read_bronze(objects)
    kept = [r for r in read if r[1] is not None and rawref.parse_time(r[4]) is not None]
    reasons = Counter(r.reason for r in Q.quarantine_bronze(spark, folder).collect())
    assert len(read) == len(kept) + sum(n for k, n in reasons.items() if k != "empty")
    blank = sum(1 for o in objects if o["content"] is None or o["content"].strip(" \t\n\r") == ""
                or (rawref.parse_doc(o["content"])[0] and isinstance(rawref.parse_doc(o["content"])[1], list)
                    and not any(isinstance(e, dict) for e in rawref.parse_doc(o["content"])[1])))
    assert reasons.get("empty", 0) == blank


def test_time_format_profile(spark, sf01):
    read = rawref.read_bronze(rawref.rows(sf01, "bronze_objects"))
    expected = {}
    for r in read:
        shape = None if r[4] is None else re.sub("[0-9]", "9", r[4])
        n, p, ex = expected.get(shape, (0, 0, None))
        ex = r[4] if ex is None or (r[4] is not None and r[4].encode() < ex.encode()) else ex
        expected[shape] = (n + 1, p + (rawref.parse_time(r[4]) is not None), ex)
    actual = {r.shape: (r.n_rows, r.n_parsed, r.example) for r in Q.time_format_profile(spark, sf01).collect()}
    assert actual == expected


def test_late_arrivals(spark, sf01):
    objects = {o["object_name"]: o for o in rawref.rows(sf01, "bronze_objects")}
    expected = 0
    for name, u, e, i, t in rawref.read_bronze(list(objects.values())):
        ts = rawref.parse_time(t)
        if u is not None and ts is not None:
            if (objects[name]["written_at"] - ts).total_seconds() > 3600:
                expected += 1
    rows = Q.late_arrivals(spark, sf01).collect()
    assert len(rows) == expected
    assert all(r.delay_seconds > 3600 for r in rows)


def test_collect_events_lands_each_accepted_request_once(spark, sf01):
    requests = rawref.rows(sf01, "collect_requests")
    accepted = {r["request_id"] for r in requests if rawref.outcome(r["content_type"], r["body"]) == "accepted"}
    out = Q.collect_events(spark, sf01).collect()
    assert {r.request_id for r in out} == accepted and len(out) == len(accepted)
    names = [r.object_name for r in out]
    assert len(set(names)) == len(names)
    assert all(re.fullmatch(r"event_\d{8}_\d{6}_[0-9a-f]{8}\.json", n) for n in names)
    by_id = {r["request_id"]: r for r in requests}
    for r in out[:500]:
        doc = rawref.parse_doc(by_id[r.request_id]["body"])[1]
        assert (r.user_id, r.event_type, r.item_id, r.timestamp) == tuple(doc[f] for f in rawref.FIELDS)


def test_landing_again_lands_nothing_and_reads_back(spark, sf01, tmp_path):
    from shoplake.plans.layers import land_requests
    from shoplake.sources.bronze import read_bronze
    from shoplake.sources.tables import read_table
    raw = str(tmp_path / "raw")
    requests = read_table(spark, sf01, "collect_requests")
    first = land_requests(requests, raw).collect()
    again = land_requests(requests, raw).collect()
    assert len(first) > 0 and again == []
    back = {(r.object_name, r.user_id, r.event_type, r.item_id, r.timestamp)
            for r in read_bronze(spark.read.parquet(raw)).collect()}
    assert back == {(r.object_name, r.user_id, r.event_type, r.item_id, r.timestamp) for r in first}


def test_landing_needs_a_raw_location(spark, sf01):
    from shoplake.plans.layers import land_requests
    from shoplake.sources.tables import read_table
    with pytest.raises(ValueError):
        land_requests(read_table(spark, sf01, "collect_requests"), "")


def test_a_filter_does_not_read_a_field_again(spark, sf01):
    from shoplake.sources.bronze import read_bronze
    from shoplake.sources.tables import read_table
    events = read_bronze(read_table(spark, sf01, "bronze_objects")).where("user_id IS NOT NULL")
    assert events._jdf.queryExecution().optimizedPlan().toString().count("$.user_id") == 1
