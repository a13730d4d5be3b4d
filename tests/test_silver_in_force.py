"""Rewrites, stops and retries: every job sees the same silver, and no event is lost or counted twice."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shoplake.operators.quality import SilverConstraintError
from shoplake.plans import layers as L
from shoplake.session import configure
from shoplake.sources.catalog import register_external
from shoplake.sources.tables import latest_version

NOON = datetime(2026, 3, 1, 12)
RAW = "object_name string, written_at timestamp, content_type string, content string, request_id string"
REQUESTS = "request_id string, received_at timestamp, replica string, content_type string, body string"


def _event(user: str, hour: int) -> str:
    # Made-up event for the test.
    return f'{{"user_id":"{user}","event_type":"purchase","item_id":"i","timestamp":"2026-03-01T{hour:02d}:00:00Z"}}'


@pytest.fixture()
def lake(spark, tmp_path):
    configure(spark)
    layers = L.Layers(raw=str(tmp_path / "raw"), silver=str(tmp_path / "silver"), gold=str(tmp_path / "gold"))
    objects = [(f"o{h}", NOON + timedelta(minutes=h), "application/json", _event(u, h), None)
               for h, u in enumerate(["a", "a", "b"])]
    spark.createDataFrame(objects, RAW).write.parquet(layers.raw)
    return layers


def _gold(spark, layers) -> dict:
    return {r.user_id: r.event_count for r in spark.read.parquet(L.silver_to_gold(spark, layers)).collect()}


def test_jobs_after_a_rebuild_or_compaction_read_the_new_silver(spark, lake):
    L.bronze_to_silver(spark, lake)
    L.bronze_to_silver(spark, lake)
    assert _gold(spark, lake) == {"a": 4, "b": 2}
    L.replace_silver(L.compact_silver(L.current_silver(spark, lake)), lake)
    assert _gold(spark, lake) == {"a": 2, "b": 1}
    assert L.bronze_to_silver(spark, lake, only_new=True).count() == 0
    assert L.bronze_to_silver(spark, lake).count() == 3
    assert _gold(spark, lake) == {"a": 4, "b": 2}
    rebuilt = {r.user_id: r.event_count for r in L.rebuild_from_bronze(spark, lake).collect()}
    assert rebuilt == _gold(spark, lake) == {"a": 2, "b": 1}


def test_silver_without_rows_yet(spark, lake):
    nothing = spark.read.parquet(lake.raw).limit(0)
    assert L.bronze_to_silver(spark, lake, objects=nothing).count() == 0
    assert _gold(spark, lake) == {}
    assert L.bronze_to_silver(spark, lake, only_new=True).count() == 3


@pytest.mark.parametrize("step", ["land_requests", "bronze_to_silver", "silver_to_gold", "publish_summary"])
@pytest.mark.parametrize("retries", [0, 1])
def test_a_run_that_stops_after_a_step_goes_on_as_one_run(spark, lake, tmp_path, monkeypatch, step, retries):
    requests = spark.createDataFrame([("r1", NOON, "x", "application/json", _event("c", 5))], REQUESTS)
    L.bronze_to_silver(spark, lake)
    whole, failed = getattr(L, step), []

    def stops_once(*args, **kwargs):
        result = whole(*args, **kwargs)
        if not failed:
            failed.append(step)
            raise OSError("stopped")
        return result

    monkeypatch.setattr(L, step, stops_once)
    at = datetime(2026, 3, 2)

    def run():
        return L.refresh(spark, requests, lake, safe=False, retries=retries, at=at,
                         namespace_location=str(tmp_path / "ns"))

    if not retries:
        with pytest.raises(OSError):
            run()
    assert {r.user_id: r.event_count for r in run().collect()} == {"a": 4, "b": 2, "c": 1}
    assert failed == [step]


def test_a_merge_that_stopped_after_the_append_is_finished(spark, lake, tmp_path):
    base, at = str(tmp_path / "summary"), datetime(2026, 3, 2)
    objects = spark.read.parquet(lake.raw)
    L.bronze_to_silver(spark, lake, objects=objects.where("object_name = 'o0'"))
    L.replace_table(L.daily_summary(L.current_silver(spark, lake)), base)
    L.bronze_to_silver(spark, lake, only_new=True, at=at)
    merged = L.upsert_daily_summary(spark, lake, base, at=at)
    assert {r.user_id: r.n_events for r in merged.collect()} == {"a": 2, "b": 1}


def test_a_run_whose_rows_break_a_promise_leaves_gold_alone(spark, lake, tmp_path, monkeypatch):
    clean = L.clean_raw
    monkeypatch.setattr(L, "clean_raw", lambda *a: clean(*a).withColumn("user_id", F.lit(None).cast("string")))
    with pytest.raises(SilverConstraintError):
        L.refresh(spark, spark.createDataFrame([], REQUESTS), lake, namespace_location=str(tmp_path / "ns"))
    assert latest_version(spark, lake.gold) is None


def test_a_partition_folder_gets_few_files(spark, tmp_path):
    configure(spark)
    rows = spark.range(0, 4000, 1, 16).select(F.lit("a").alias("user_id"), (F.col("id") % 3).alias("day"))
    path = L.replace_table(rows, str(tmp_path / "t"), partition_by=("day",))
    assert len(spark.read.parquet(path).inputFiles()) == 3


def test_rebinding_follows_changed_columns(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS t_columns LOCATION '{tmp_path}/ns'")
    for i, (sql, columns) in enumerate([("1 AS x", ["x"]), ("2 AS x, 'b' AS y", ["x", "y"]), ("'c' AS y", ["y"])]):
        spark.sql(f"SELECT {sql}").write.parquet(str(tmp_path / str(i)))
        register_external(spark, "t_columns.t", str(tmp_path / str(i)))
        assert spark.table("t_columns.t").columns == columns
        assert spark.table("t_columns.t").collect() == spark.read.parquet(str(tmp_path / str(i))).collect()


def test_a_delta_version_counts_once_it_is_committed(spark, tmp_path):
    log = tmp_path / "v1" / "_delta_log"
    log.mkdir(parents=True)
    assert latest_version(spark, str(tmp_path)) is None
    (log / "00000000000000000000.json").write_text("{}")
    assert latest_version(spark, str(tmp_path)).endswith("/v1")
