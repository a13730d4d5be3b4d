"""Hand-built rows for edge cases: gaps, ties, NULLs, bucket boundaries, odd JSON."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators import funnels, sequences
from shoplake.operators.clean import clean_events
from shoplake.operators.summary import summarize_events
from shoplake.session import configure
from shoplake.sources.bronze import read_bronze

SILVER_DDL = "user_id string, event_type string, item_id string, event_timestamp timestamp"
T0 = datetime(2026, 3, 1, 23, 40, tzinfo=timezone.utc)


def _events(spark, rows):
    configure(spark)
    return spark.createDataFrame(rows, SILVER_DDL)


def test_sessions_gap_boundaries(spark):
    m = timedelta(minutes=1)
    rows = [
        ("u1", "view_item", "i1", T0),
        ("u1", "view_item", "i2", T0 + 30 * m),            # exactly 30 minutes: same session
        ("u1", "purchase", "i2", T0 + 30 * m),             # equal time: same session
        ("u1", "view_item", "i3", T0 + 60 * m + timedelta(microseconds=1)),  # just over: new session
        ("u2", "view_item", None, T0),
        ("", "add_to_cart", "i1", T0 + 5 * m),             # empty user is a user
    ]
    out = sequences.user_sessions(_events(spark, rows), bucket_seconds=600).collect()
    got = sorted((r.user_id, r.session_start, r.n_events, r.n_items, r.has_purchase) for r in out)
    assert got == sorted([
        ("u1", T0.replace(tzinfo=None), 3, 2, True),
        ("u1", (T0 + 60 * m + timedelta(microseconds=1)).replace(tzinfo=None), 1, 1, False),
        ("u2", T0.replace(tzinfo=None), 1, 0, False),
        ("", (T0 + 5 * m).replace(tzinfo=None), 1, 1, False),
    ])


@pytest.mark.parametrize("bucket", [1, 60, 3600, 86400])
def test_predecessor_equals_plain_window_for_any_bucket(spark, bucket):
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = []
    for k in range(400):
        ts = base + timedelta(seconds=(k * 37) % 5000)
        rows.append((f"u{k % 3}", ["view_item", None, "purchase"][k % 3 if k % 7 else 1], f"i{k % 11}", ts))
    df = _events(spark, rows).dropDuplicates()
    order = ["event_timestamp", "event_type", "item_id"]
    got = sequences.with_predecessor(df, ["user_id"], order, ["event_type", "item_id"], bucket)
    w = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = df.withColumn("prev_event_type", F.lag("event_type").over(w)).withColumn(
        "prev_item_id", F.lag("item_id").over(w)).withColumn("has_prev", F.row_number().over(w) > 1)
    cols = ["user_id", *order, "prev_event_type", "prev_item_id", "has_prev"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, want.select(cols).collect()), key=str)


def test_transitions_order_ties_by_type_then_item(spark):
    rows = [("u", "purchase", "b", T0), ("u", "add_to_cart", "a", T0), ("u", None, "z", T0),
            ("u", "view_item", "a", T0 + timedelta(seconds=1))]
    got = {(r.from_type, r.to_type): (r.n_transitions, r.share)
           for r in sequences.next_event_transitions(_events(spark, rows)).collect()}
    assert got == {(None, "add_to_cart"): (1, 1.0), ("add_to_cart", "purchase"): (1, 1.0),
                   ("purchase", "view_item"): (1, 1.0)}


def test_funnel_steps_respect_order(spark):
    h = timedelta(hours=1)
    rows = [("a", "add_to_cart", "i", T0), ("a", "view_item", "i", T0 + h), ("a", "purchase", "i", T0 + 2 * h),
            ("b", "view_item", "i", T0), ("b", "add_to_cart", "i", T0 + h), ("b", "purchase", "i", T0 + 2 * h),
            ("c", "purchase", "j", T0), ("d", "remove_from_cart", None, T0)]
    stages = {r.user_id: r.stage for r in funnels.user_funnel_stages(_events(spark, rows)).collect()}
    assert stages == {"a": "viewed", "b": "purchased", "c": "none", "d": "none"}
    pairs = {(r.user_id, r.item_id): r.seconds for r in funnels.view_to_purchase_time(_events(spark, rows)).collect()}
    assert pairs == {("a", "i"): 3600.0, ("b", "i"): 7200.0}


def test_cart_abandonment_cases(spark):
    h = timedelta(hours=1)
    rows = [("a", "add_to_cart", "i", T0), ("a", "purchase", "i", T0 + h),            # bought after: not abandoned
            ("b", "purchase", "i", T0), ("b", "add_to_cart", "i", T0 + h),            # bought before only
            ("c", "add_to_cart", "i", T0), ("c", "add_to_cart", "i", T0 + h),         # two carts, never bought
            ("d", "add_to_cart", "i", T0), ("d", "purchase", "i", T0),                # bought at the same time
            ("e", "add_to_cart", None, T0)]                                           # no item
    got = {(r.user_id, r.item_id): (r.n_carts, r.purchased_before)
           for r in funnels.cart_abandonment(_events(spark, rows)).collect()}
    assert got == {("b", "i"): (1, True), ("c", "i"): (2, False)}


def test_cleaning_and_summary_hand_cases(spark):
    configure(spark)
    # Made-up raw events covering duplicates, respellings of one instant, NULLs and bad times.
    raw = [("user_1", "view_item", "item_1", "2024-01-01T10:00:00"),
           ("user_1", "view_item", "item_1", "2024-01-01T10:00:00"),
           ("user_1", "view_item", "item_1", "2024-01-01T17:00:00+07:00"),
           ("user_1", "view_item", "item_1", "2024-01-01T10:00:00.000001"),
           ("user_2", "purchase", None, "2024-01-02"),
           ("user_2", "purchase", None, "2024-01-02T00:00:00"),
           ("user_10", "add_to_cart", "item_3", "2024-01-03T08:00:00Z"),
           ("user_10", None, "item_3", "2024-01-03T08:00:00Z"),
           ("", "refund", "item_4", "2024-01-04T00:00:00"),
           (None, "purchase", "item_5", "2024-01-05T00:00:00"),
           ("user_3", "purchase", "item_5", "invalid_date"),
           (None, "purchase", "item_5", "invalid_date")]
    df = spark.createDataFrame(raw, "user_id string, event_type string, item_id string, timestamp string")
    silver = clean_events(df)
    assert silver.count() == 6
    gold = [tuple(r) for r in summarize_events(silver).collect()]
    assert gold == [("", "refund", 1), ("user_1", "view_item", 2), ("user_10", None, 1),
                    ("user_10", "add_to_cart", 1), ("user_2", "purchase", 1)]


def test_read_bronze_odd_objects(spark):
    configure(spark)
    # Made-up raw objects: odd spacing, arrays, junk, repeated keys and non-string values.
    objects = [("o1", '{"user_id": "u", "event_type": "v", "item_id": "i", "timestamp": "t"}'),
               ("o2", ' [ {"user_id":"a"}, 7, {"user_id":"b", "extra": 1} ] '),
               ("o3", '{"user_id": "u", "event_type": "v", "item_id": '),
               ("o4", ""), ("o5", "   \n"), ("o6", "{}"),
               ("o7", '{"user_id": 1234, "event_type": true, "item_id": {"a": [1]}, "timestamp": null}'),
               ("o8", '{"user_id": "x", "user_id": "y", "USER_ID": "z"}'),
               ("o9", '{"userId": "u"} trailing'), ("o10", "[]")]
    df = spark.createDataFrame(objects, "object_name string, content string")
    got = sorted(tuple(r) for r in read_bronze(df).collect())
    assert got == sorted([
        ("o1", "u", "v", "i", "t"), ("o2", "a", None, None, None), ("o2", "b", None, None, None),
        ("o3", None, None, None, None), ("o6", None, None, None, None),
        ("o7", "1234", "true", '{"a":[1]}', None), ("o8", "y", None, None, None),
        ("o9", None, None, None, None)])


def test_texts_that_only_resemble_plain_events(spark):
    configure(spark)
    # Made-up raw objects that differ from a plain event in one character or so.
    texts = {'{"user_id":"a","event_type": "b"}': ("a", "b"), '{"user_id":"a","user_id":"b"}': ("b", None),
             '{"user_id":"a",}': (None, None), '{"user_id":"a"}]': (None, None), '{"user_id":"a"}{}': (None, None),
             '{"user_id":"a\tb"}': (None, None), '{"user_id":"a\\tb"}': ("a\tb", None), '{"user_id":""}\n': ("", None),
             '{"User_id":"a","event_type":"null"}': (None, "null"), '{"user_id":"a" "event_type":"b"}': (None, None)}
    rows = read_bronze(spark.createDataFrame([(t,) for t in texts], "content string"), keep=("content",)).collect()
    assert {r.content: (r.user_id, r.event_type) for r in rows} == texts


def test_invalid_silver_fails_the_run(spark):
    from shoplake.operators.quality import SilverConstraintError, require_valid_silver, silver_constraint_check
    configure(spark)
    ddl = SILVER_DDL + ", processing_timestamp timestamp"
    good = spark.createDataFrame([("u", "view_item", "i", T0, T0)], ddl)
    assert require_valid_silver(good) is good
    bad = spark.createDataFrame([("u", "view_item", "i", T0, T0), ("u", "view_item", "i", T0, T0),
                                 ("u", "view_item", "i", T0, T0), (None, "x", None, T0, T0),
                                 ("v", None, None, None, T0), ("w", None, None, T0, None)], ddl)
    problems = sorted(r.problem for r in silver_constraint_check(bad).collect())
    assert problems == ["null_event_time", "null_processing_time", "null_user", "repeated_row", "repeated_row"]
    with pytest.raises(SilverConstraintError):
        require_valid_silver(bad)


def test_json_lines_folder_round_trip(spark, tmp_path):
    from shoplake.sources.bronze import land_json_files, read_bronze_files
    configure(spark)
    folder = str(tmp_path / "raw")
    # Made-up events, including an empty user and non-ASCII text.
    rows = [("u1", "view_item", "i1", "2026-03-01T10:00:00"), ("", "purchase", "ï", "invalid_date")]
    land_json_files(spark.createDataFrame(rows, "user_id string, event_type string, item_id string, timestamp string"),
                    folder)
    (tmp_path / "raw" / "notes.txt").write_text('{"user_id": "skip me"}\n')
    (tmp_path / "raw" / "broken.json").write_text('{"user_id": "u2", "event_type": \n')
    got = sorted((tuple(r)[1:] for r in read_bronze_files(spark, folder).collect()), key=str)
    assert got == sorted(rows + [(None, None, None, None)], key=str)
    names = {r.object_name for r in read_bronze_files(spark, folder).collect()}
    assert "broken.json" in names and all(n.endswith(".json") for n in names)


def test_heavy_items_guarantees_with_few_counters(spark):
    """A small summary (k = 11) forces the counter reduction on every partition."""
    from collections import Counter

    from shoplake.operators.approx import approx_heavy_items
    configure(spark)
    items = []
    for i in range(1, 120):
        items += [f"i{i}"] * max(1, 400 // i)
    rows = [("u", "view_item", it, T0 + timedelta(seconds=k)) for k, it in enumerate(items)]
    events = _events(spark, rows).repartition(4)
    exact, total = Counter(items), len(items)
    got = {r.item_id: r.estimated_views
           for r in approx_heavy_items(events, min_share=0.3, max_error=0.5, floor_share=0.2).collect()}
    assert {i for i, c in exact.items() if c >= 0.3 * total} <= set(got)
    assert all(exact[i] >= 0.2 * total for i in got)
    assert all(exact[i] * 0.5 <= got[i] <= exact[i] for i in got)
    got_small = {r.item_id: r.estimated_views
                 for r in approx_heavy_items(events, min_share=0.05, max_error=0.2, floor_share=0.04).collect()}
    assert {i for i, c in exact.items() if c >= 0.05 * total} <= set(got_small)
    assert all(exact[i] >= 0.04 * total and exact[i] * 0.8 <= got_small[i] <= exact[i] for i in got_small)


def test_components_join_a_node_with_two_parents(spark):
    from shoplake.operators.graph import user_item_components

    rows = [("ua", "i3"), ("ua", "i1"), ("ub", "i2"), ("ub", "i3")]
    found = user_item_components(spark.createDataFrame(rows, "user_id string, item_id string")).collect()
    assert {tuple(r) for r in found} == {("ua", "i1", 2), ("ub", "i1", 2)}


def test_components_of_random_graphs_match_union_find(spark):
    import random

    from shoplake.operators.graph import connected_components

    rng, edges, parent = random.Random(4), [], {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for graph in range(60):
        for _ in range(rng.randint(1, 14)):
            a, b = (graph * 100 + rng.randrange(12) for _ in range(2))
            edges.append((a, b))
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((x, root(x)) for x in parent if root(x) != x)


def test_append_after_an_empty_first_write(spark, tmp_path):
    from shoplake.sources.tables import table_append, table_scan

    rows = spark.createDataFrame([(1, "a")], "n int, day string")
    table_append(rows.where("n > 1"), f"{tmp_path}/t", partition_by=("day",))
    assert table_scan(spark, f"{tmp_path}/t", schema=rows.schema).count() == 0
    table_append(rows, f"{tmp_path}/t", partition_by=("day",))
    assert table_scan(spark, f"{tmp_path}/t").count() == 1
