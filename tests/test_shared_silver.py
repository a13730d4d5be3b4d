"""One silver for streamed runs, batch runs and rewrites, one after another and side by side."""

from __future__ import annotations
from datetime import datetime, timedelta, timezone

import pytest

from shoplake.plans import layers as L
from shoplake.session import configure
from shoplake.sources.tables import read_table

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
RAW = "object_name string, written_at timestamp, content_type string, content string, request_id string"


def _objects(spark, *hours: int):
    """Made-up objects, each with one event of its own hour and one that all share."""
    return spark.createDataFrame(
        [(f"o{h}", NOON, "application/json",
          f'[{{"user_id":"a","event_type":"purchase","timestamp":"{NOON + timedelta(hours=h):%Y-%m-%dT%H:%M:%S}"}},'
          '{"user_id":"b","timestamp":"2026-03-01"}]', None) for h in hours], RAW).coalesce(1)


def _hours(spark, layers) -> list[int]:
    """Hours of user a's events in silver; user b's shared event must be there once."""
    rows = L.current_silver(spark, layers).collect()
    assert sum(r.user_id == "b" for r in rows) == 1
    return sorted(round((r.event_timestamp.replace(tzinfo=timezone.utc) - NOON).total_seconds() / 3600)
                  for r in rows if r.user_id == "a")


@pytest.fixture()
def lake(spark, tmp_path):
    configure(spark)
    return L.Layers(raw=str(tmp_path / "raw"), silver=str(tmp_path / "silver"), gold=str(tmp_path / "gold"))


def test_rows_appended_during_a_rewrite_stay(spark, lake):
    _objects(spark, 1, 1, 2).write.parquet(lake.raw)
    L.bronze_to_silver(spark, lake)
    L.bronze_to_silver(spark, lake)

    def change(silver):
        L.append_run(L.clean_raw(_objects(spark, 2, 3)), lake, known=L.F.lit(True))
        return L.compact_silver(silver)

    L.rewrite_silver(spark, lake, change)
    assert _hours(spark, lake) == [1, 2, 3]


def test_an_append_that_ends_after_a_rewrite_counts_and_repeats_nothing(spark, lake, monkeypatch):
    _objects(spark, 1, 2).write.parquet(lake.raw)
    L.bronze_to_silver(spark, lake)
    write, during = L.write_folder, [lambda: L.rewrite_silver(spark, lake, L.compact_silver),
                                     lambda: L.append_run(L.clean_raw(_objects(spark, 3)), lake, known=L.F.lit(True))]

    def slow_write(*args, **kwargs):
        folders = write(*args, **kwargs)
        if during:
            during.pop()()
        return folders

    monkeypatch.setattr(L, "write_folder", slow_write)
    L.append_run(L.clean_raw(_objects(spark, 2, 3, 4)), lake, known=L.F.lit(True))
    assert not during and _hours(spark, lake) == [1, 2, 3, 4]


def test_readers_by_name_follow_every_run(spark, lake, tmp_path):
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS t_shared LOCATION '{tmp_path}/ns'")
    L.replace_silver(L.clean_raw(_objects(spark)), lake, "t_shared.silver")
    assert spark.table("t_shared.silver").count() == 0
    for hour in (1, 2):
        L.append_run(L.clean_raw(_objects(spark, hour)), lake, known=L.F.lit(True))
        assert spark.table("t_shared.silver").count() == hour + 1
