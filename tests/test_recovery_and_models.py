"""Reconciling, recovering and restoring layers, the submitted programs, and models on planted behaviour."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
import rawref

from shoplake import queries as Q
from shoplake.plans import layers as L
from shoplake.session import configure
from shoplake.sources.bronze import read_bronze
from shoplake.sources.tables import read_table

EVENTS = "user_id string, event_type string, item_id string, event_timestamp timestamp"


def accepted(folder):
    """(request, event) of each accepted request."""
    for r in rawref.rows(folder, "collect_requests"):
        if rawref.outcome(r["content_type"], r["body"]) == "accepted":
            yield r, tuple(rawref.parse_doc(r["body"])[1][f] for f in rawref.FIELDS)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_requests_landed_reconcile_equals_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    sent, objects = list(accepted(folder)), rawref.rows(folder, "landed_objects")
    held = defaultdict(set)
    for name, *event in rawref.read_bronze(objects):
        held[name].add(tuple(event))
    landed, known = set().union(*held.values()), {e for _, e in sent}
    want = {("not_landed", r["request_id"]) for r, e in sent if e not in landed}
    want |= {("unexplained", o["object_name"]) for o in objects if not held[o["object_name"]] or held[o["object_name"]] - known}
    rows = Q.requests_landed_reconcile(spark, folder).collect()
    assert {(r.problem, r.id) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_event_load_delay_equals_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    landed, loaded = {}, {}
    for o in rawref.rows(folder, "landed_objects"):
        for key in rawref.cleaned_keys([o]):
            landed[key] = min(landed.get(key, o["written_at"]), o["written_at"])
    for r in rawref.rows(folder, "loaded_events"):
        key = (r["user_id"], r["event_type"], r["item_id"], r["event_timestamp"])
        loaded[key] = min(loaded.get(key, r["processing_timestamp"]), r["processing_timestamp"])
    days = defaultdict(list)
    for key, at in landed.items():
        days[at.date()].append((loaded[key] - at).total_seconds() if key in loaded else None)
    rows = {r.write_date: r for r in Q.event_load_delay(spark, folder).collect()}
    assert set(rows) == set(days)
    for day, delays in days.items():
        known = [d for d in delays if d is not None]
        assert (rows[day].n_events, rows[day].n_loaded) == (len(delays), len(known))
        assert rows[day].max_delay_seconds == (pytest.approx(max(known)) if known else None)
        assert rows[day].avg_delay_seconds == (pytest.approx(sum(known) / len(known)) if known else None)


@pytest.fixture
def stores(spark, sf01, tmp_path):
    configure(spark)
    layers = L.Layers(*(str(tmp_path / n) for n in ("raw", "silver", "gold")))
    read_table(spark, sf01, "landed_objects").selectExpr("*", "CAST(NULL AS string) AS request_id").write.parquet(layers.raw)
    read_table(spark, sf01, "loaded_events").write.parquet(layers.silver)
    return layers


def test_recovery_adds_what_is_missing_once(spark, sf01, stores, monkeypatch):
    requests, at = read_table(spark, sf01, "collect_requests"), datetime(2026, 4, 1, tzinfo=UTC)
    with monkeypatch.context() as broken:
        broken.setattr(L, "bronze_to_silver", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            L.recover_lost_requests(spark, requests, stores, at)
    found = {tuple(r)[:4] for r in L.recover_lost_requests(spark, requests, stores, at).collect()}
    events = {(u, e, i, rawref.parse_time(t)) for _, (u, e, i, t) in accepted(sf01)}
    events |= rawref.cleaned_keys(rawref.rows(sf01, "landed_objects"))
    old = {(r["user_id"], r["event_type"], r["item_id"], r["event_timestamp"]) for r in rawref.rows(sf01, "loaded_events")}
    assert found == {(*k[:3], k[3].replace(tzinfo=None)) for k in events - old if k[3] is not None}
    assert L.recover_lost_requests(spark, requests, stores).isEmpty()


def test_restoring_silver_keeps_the_removed_rows(spark, sf01, stores, tmp_path):
    cut, removed = datetime(2026, 3, 10, tzinfo=UTC), str(tmp_path / "removed")
    rows = rawref.rows(sf01, "loaded_events")
    stay = sum(r["processing_timestamp"] < cut for r in rows)
    for _ in range(2):
        gold = L.restore_silver(spark, stores, cut, removed)
        assert gold.selectExpr("sum(event_count)").first()[0] == stay == L.current_silver(spark, stores).count()
    versions = list(Path(removed).iterdir())
    assert len(versions) == 1 and spark.read.parquet(str(versions[0])).count() == len(rows) - stay


def test_programs_take_their_locations_from_the_environment(spark, sf01, stores):
    """Each runs as a script of its own; the summary counts the old rows and the cleaned ones."""
    root = str(Path(__file__).resolve().parents[1])
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    env |= {"PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}

    def run(program, **locations):
        return subprocess.run([sys.executable, f"{root}/shoplake/jobs/{program}.py"], env=env | locations,
                              capture_output=True, text=True)

    failed = run("clean", BRONZE_BUCKET=stores.raw)
    assert failed.returncode and "SILVER_BUCKET" in failed.stderr
    for program, places in (("clean", {"BRONZE_BUCKET": stores.raw}), ("summarize", {"GOLD_BUCKET": stores.gold})):
        done = run(program, SILVER_BUCKET=stores.silver, **places)
        assert done.returncode == 0, done.stderr[-2000:]
    total = L.current_gold(spark, stores).selectExpr("sum(event_count)").first()[0]
    assert total == len(rawref.rows(sf01, "loaded_events")) + len(rawref.cleaned_keys(rawref.rows(sf01, "landed_objects")))


def test_values_that_are_not_strings_keep_their_json_text(spark):
    """The contents are made up for this test."""
    configure(spark)
    contents = [('{"user_id": 1.0, "event_type": {"b":1,"a":2}, "item_id": true, "timestamp": null}',),
                ('[{"user_id": "x"}, 3, {"user_id": 7, "item_id": [2.5,"y"], "user_id": 8}]',)]
    rows = read_bronze(spark.createDataFrame(contents, "content string"), keep=()).collect()
    assert sorted(map(tuple, rows)) == [("1.0", '{"b":1,"a":2}', "true", None), ("8", None, '[2.5,"y"]', None),
                                        ("x", None, None, None)]
