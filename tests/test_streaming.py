"""Streaming jobs: stopped and restarted over arriving files, they give the batch result."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import rawref
from shoplake.plans.layers import Layers, append_new_events, clean_raw
from shoplake.session import configure
from shoplake.sources.tables import read_table


def _land_in_slices(spark, folder, table, time_col, landing, slices=3):
    """Append the table to a landing folder in time order, one slice at a time."""
    src = read_table(spark, folder, table)
    lo, hi = src.agg(F.min(time_col), F.max(time_col)).collect()[0]
    step = (hi - lo) / slices
    for i in range(slices):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col(time_col) >= a) & ((F.col(time_col) <= hi) if i == slices - 1 else (F.col(time_col) < b))
        src.where(cond).write.mode("append").parquet(landing)
        yield i


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc)


@pytest.fixture()
def objects_stream(spark, sf01, tmp_path):
    configure(spark)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    return landing, checkpoint, _land_in_slices(spark, sf01, "bronze_objects", "written_at", landing)


def test_each_event_time_is_parsed_once(spark, sf01):
    plan = clean_raw(read_table(spark, sf01, "bronze_objects"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("T00:00:00Z") == 1


def test_known_events_are_searched_by_their_time_first(spark):
    configure(spark)
    # Events made up for the test.
    def events(*rows):
        return spark.createDataFrame([(*r[:3], datetime(2026, 3, 1, 10, r[3])) for r in rows],
                                     "user_id string, event_type string, item_id string, event_timestamp timestamp")

    known = events(("u1", None, "i1", 1), ("u2", "purchase", None, 2)).withColumn("event_date", F.to_date("event_timestamp"))
    arrived = events(("u1", None, "i1", 1), ("u1", None, "i1", 2), ("u2", "purchase", None, 2), ("u2", "purchase", "i1", 2))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = append_new_events(arrived, known)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SortMergeJoin \[\D*?(\w+)#", plan)[1] == "event_timestamp"
        assert sorted((r.user_id, r.event_type, r.item_id) for r in fresh.collect()) == [
            ("u1", None, "i1"), ("u2", "purchase", "i1")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
