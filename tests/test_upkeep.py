"""Packing the raw store, erasing users and replaying quarantined rows, against plain Python over the same rows."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
import rawref

from shoplake.operators.quality import schema_drift_report
from shoplake.plans import layers as L
from shoplake.plans import upkeep
from shoplake.schema import EVENT_KEY, SILVER_COLUMNS
from shoplake.session import configure
from shoplake.sources.raw import current_objects, replaced_files
from shoplake.sources.tables import read_table

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
OBJECT = ("object_name", "written_at", "content_type", "content")
RAW = "object_name string, written_at timestamp, content_type string, content string, request_id string"


@pytest.fixture()
def lake(spark, tmp_path):
    configure(spark)
    return L.Layers(raw=str(tmp_path / "raw"), silver=str(tmp_path / "silver"), gold=str(tmp_path / "gold"))


def _land(spark, lake, contents: dict[str, str], at: datetime = NOON) -> None:
    rows = [(name, at, None, content, None) for name, content in contents.items()]
    spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(lake.raw)


def _stage(spark, lake, folder: str) -> None:
    objects = read_table(spark, folder, "bronze_objects").selectExpr("*", "CAST(NULL AS string) AS request_id")
    objects.repartition(3).write.parquet(lake.raw)
    read_table(spark, folder, "silver_events").write.parquet(lake.silver)


def _counts(df, columns=None) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_packing_keeps_every_character_and_packs_once(spark, lake):
    # Made-up objects: broken, empty, escaped and repeated ones.
    odd = {"a": ' {"user_id":"u",\r\n"timestamp":"2026-03-01"}\t', "b": "", "c": "{broken é ", "d": "\\u0041  "}
    _land(spark, lake, odd)
    _land(spark, lake, {"a": odd["a"]})
    before = _counts(L.table_scan(spark, lake.raw), OBJECT)
    packed = upkeep.pack_raw_objects(spark, lake)
    assert _counts(packed, OBJECT) == before
    again = upkeep.pack_raw_objects(spark, lake)
    assert again.inputFiles() == packed.inputFiles()
    _land(spark, lake, {"e": '{"user_id":"v","timestamp":"2026-03-02"}'}, datetime(2026, 3, 2, 1, tzinfo=timezone.utc))
    assert _counts(current_objects(spark, lake.raw), OBJECT).total() == 6
    more = upkeep.pack_raw_objects(spark, lake)
    assert set(packed.inputFiles()) < set(more.inputFiles())
    assert [r.object_name for r in more.where("write_date = DATE'2026-03-02'").collect()] == ["e"]
    assert _counts(L.table_scan(spark, lake.raw), OBJECT).total() == 6  # landed files stay


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cleaning_packed_objects_gives_the_same_events(spark, lake, folder, request):
    folder = request.getfixturevalue(folder)
    _stage(spark, lake, folder)
    upkeep.pack_raw_objects(spark, lake)
    assert _counts(current_objects(spark, lake.raw), OBJECT) == _counts(read_table(spark, folder, "bronze_objects"), OBJECT)
    got = L.bronze_to_silver(spark, lake)
    assert _counts(got, EVENT_KEY) == _counts(L.clean_raw(read_table(spark, folder, "bronze_objects")), EVENT_KEY)


def _names(content: str, user: str) -> bool:
    return f'"{user}"' in content or any(r[1] == user for r in rawref.read_bronze([{"object_name": "", "content": content}]))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_erasing_users_of_the_exported_tables(spark, lake, folder, request):
    folder, users = request.getfixturevalue(folder), ("user_7", "user_11", "nobody")
    _stage(spark, lake, folder)
    objects, silver = rawref.rows(folder, "bronze_objects"), rawref.rows(folder, "silver_events")
    expected = {(u, sum(_names(o["content"] or "", u) for o in objects), sum(s["user_id"] == u for s in silver),
                 len({s["event_type"] for s in silver if s["user_id"] == u})) for u in users}
    assert set(map(tuple, upkeep.erase_users(spark, lake, users).collect())) == expected
    others = {k for k in rawref.cleaned_keys(objects) if k[0] not in users}
    rebuilt = {(r[0], r[1], r[2], r[3].replace(tzinfo=timezone.utc)) for r in
               L.clean_raw(current_objects(spark, lake.raw)).select(*EVENT_KEY).collect()}
    assert rebuilt == others
    kept = read_table(spark, folder, "silver_events").where("user_id IS NULL OR user_id NOT IN ('user_7', 'user_11')")
    assert _counts(L.current_silver(spark, lake), SILVER_COLUMNS) == _counts(kept, SILVER_COLUMNS)
    assert L.current_gold(spark, lake).where("user_id IN ('user_7', 'user_11')").isEmpty()
    assert set(map(tuple, upkeep.erase_users(spark, lake, users).collect())) == {(u, 0, 0, 0) for u in users}


def test_erasing_cuts_shared_objects_and_rewrites_only_touched_files(spark, lake):
    # Made-up objects that name user_7 in every way an object can.
    day = '"timestamp":"2026-03-01"'
    _land(spark, lake, {"clean": f'{{"user_id":"user_70",{day}}}'})
    _land(spark, lake, {
        "shared": f'[{{"user_id":"user_7",{day}}}, {{"user_id":"b", "n": 1.50, {day}}}, {{"friend":"user_7","user_id":"c",{day}}}]',
        "escaped": f'{{"user_id":"user\\u005f7",{day}}}', "broken": '{"user_id":"user_7"', "number": f'{{"user_id": 12,{day}}}',
        "other": f'{{"user_id":"User_7",{day}}}'})
    L.clean_arrived(spark, lake)
    upkeep_report = upkeep.erase_users(spark, lake, ["user_7", "12"]).collect()
    assert set(map(tuple, upkeep_report)) == {("user_7", 3, 1, 1), ("12", 1, 1, 1)}
    left = {r.object_name: r.content for r in current_objects(spark, lake.raw).collect()}
    assert set(left) == {"clean", "shared", "other"}
    assert [e["user_id"] for e in json.loads(left["shared"])] == ["b"]
    assert len(replaced_files(spark, lake.raw)) == 1
    assert L.clean_arrived(spark, lake).isEmpty()
    L.rebuild_from_bronze(spark, lake)
    assert {r.user_id for r in L.current_silver(spark, lake).collect()} == {"user_70", "b", "User_7"}


def _cured(doc: dict):
    """The event key that a faulty record gives once its known faults are put right, or None."""
    user, text = rawref.value_text(doc.get("user_id")), rawref.value_text(doc.get("timestamp"))
    time = rawref.parse_time(text)
    if user is not None and time is not None:
        return None
    user = user if user is not None else rawref.value_text(doc.get("userId"))
    text = (text or "").strip(" \t\n\r\x0b\x0c")
    if time is None and re.fullmatch("[0-9]{10}", text):
        time = datetime.fromtimestamp(int(text), timezone.utc)
    elif time is None:
        try:
            assert re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", text)
            time = datetime.strptime(text, "%m/%d/%Y %H:%M:%S").replace(tzinfo=timezone.utc)
        except (AssertionError, ValueError):
            return None
    return None if user is None else (user, *(rawref.value_text(doc.get(f)) for f in ("event_type", "item_id")), time)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replaying_appends_cured_events_once(spark, lake, tmp_path, folder, request):
    folder = request.getfixturevalue(folder)
    _stage(spark, lake, folder)
    objects = rawref.rows(folder, "bronze_objects")
    docs = [d for ok, doc in (rawref.parse_doc(o["content"]) for o in objects) if ok
            for d in (doc if isinstance(doc, list) else [doc]) if isinstance(d, dict)]
    held = {tuple(s[k] for k in EVENT_KEY) for s in rawref.rows(folder, "silver_events")} | rawref.cleaned_keys(objects)
    expected = {key for d in docs if (key := _cured(d))} - held
    got = upkeep.replay_quarantine(spark, lake, str(tmp_path / "quarantine")).collect()
    assert len(got) == len(expected) and {r.processing_timestamp for r in got} != {None}
    assert {(r[0], r[1], r[2], r[3].replace(tzinfo=timezone.utc)) for r in got} == expected
    assert upkeep.replay_quarantine(spark, lake, str(tmp_path / "quarantine")).isEmpty()


def test_rows_without_a_cure_stay_in_quarantine(spark, lake, tmp_path):
    # Made-up records, each with a fault of its own.
    _land(spark, lake, {"a": '{"userId":5,"timestamp":" 1772366400 "}', "b": '{"user_id":"b","timestamp":"02/30/2026 10:00:00"}',
                        "c": '{"timestamp":"2026-03-01"}', "d": '{"user_id":"d","timestamp":"03/01/2026 12:00:00"}', "e": "{"})
    got = upkeep.replay_quarantine(spark, lake, str(tmp_path / "quarantine"))
    assert {(r.user_id, r.event_timestamp.replace(tzinfo=timezone.utc)) for r in got.collect()} == {("5", NOON), ("d", NOON)}
    left = L.table_scan(spark, L.latest_version(spark, str(tmp_path / "quarantine")))
    assert {(r.object_name, r.reason) for r in left.collect()} == {("b", "bad_time"), ("c", "no_user"), ("e", "unreadable")}


def test_change_feed_hands_on_every_change_once(spark, lake, tmp_path, monkeypatch):
    # Made-up events; user c is only in the old silver.
    feed = str(tmp_path / "feed")
    _land(spark, lake, {"a": '{"user_id":"a","event_type":"x","timestamp":"2026-03-01"}', "b": '{"user_id":"b","timestamp":"2026-03-01"}'})
    old = [("a", "x", None, NOON, NOON), ("a", "x", "i", NOON, NOON), ("b", None, None, NOON, NOON), ("c", None, None, NOON, NOON)]
    spark.createDataFrame(old, "user_id string, event_type string, item_id string, event_timestamp timestamp, "
                          "processing_timestamp timestamp").write.parquet(lake.silver)
    with monkeypatch.context() as stopped:
        stopped.setattr(upkeep, "changed_counts", lambda old, new: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.rebuild_with_changes(spark, lake, feed)
    _land(spark, lake, {"d": '{"user_id":"d","event_type":"x","timestamp":"2026-03-01"}'})
    got = upkeep.rebuild_with_changes(spark, lake, feed)
    assert set(map(tuple, got.collect())) == {("a", "x", "update", 2, 1), ("c", None, "delete", 1, None), ("d", "x", "insert", None, 1)}
    assert upkeep.rebuild_with_changes(spark, lake, feed).isEmpty()


KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_fields_that_producers_send(spark, folder, request):
    folder, expected = request.getfixturevalue(folder), {}
    for o in rawref.rows(folder, "bronze_objects"):
        ok, doc = rawref.parse_doc(o["content"])
        for record in (doc if isinstance(doc, list) else [doc]) if ok else []:
            if isinstance(record, dict):
                kinds = dict.fromkeys(rawref.FIELDS, "absent") | {k: KINDS[type(v)] for k, v in record.items()}
                for member in kinds.items():
                    expected.setdefault(member, []).append(o["written_at"])
    got = {(r.field, r.json_type): (r.declared, r.n_records, r.first_written_at, r.last_written_at) for r in
           schema_drift_report(read_table(spark, folder, "bronze_objects")).collect()}
    times = {k: [t.replace(tzinfo=None) for t in v if t] for k, v in expected.items()}
    assert got == {k: (k[0] in rawref.FIELDS, len(v), min(times[k], default=None), max(times[k], default=None))
                   for k, v in expected.items()}
