"""Ordered per-user sequences: predecessors, sessions and transitions.

A window over all of one user's events would put a hot user (a bot, a test
client) whole into one task.  Instead each user's events are cut into time
buckets: windows run per (user, bucket), and the few values that cross a
bucket boundary (the last event of the previous bucket, the latest session
start so far) come from a per-(user, bucket) summary whose size is bounded
by the time span, not the event count.  The bucket length is a parameter;
it only changes how the work is split, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import seconds_between, utc_date
from ..schema import CART, PURCHASE, VIEW

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _ordering(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _attach(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join a per-(partition, bucket) summary back to the rows.

    Null-safe equality adds no inferred IS NOT NULL filters, so the rows and
    the summary keep identical subtrees below the window and adaptive
    execution can share their shuffles instead of running them twice.
    """
    renamed = summary.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             *[c for c in summary.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return rows.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def with_predecessor(df: DataFrame, partition: list[str], order: list[str], carry: list[str],
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row.

    Rows are ordered within ``partition`` by ``order`` (ascending, NULLs
    first); the first column of ``order`` must be the event timestamp.  The
    first row of a partition gets NULLs and ``has_prev`` false.

    One window sort per (partition, bucket) gives each row its in-bucket
    predecessor and the bucket's last values; the first row of each bucket
    then stands for the bucket in a small summary, where a window over the
    partition's buckets finds the previous bucket's last values.
    """
    b = "_bucket"
    rows = df.withColumn(b, _bucket(F.col(order[0]), bucket_seconds))
    w = Window.partitionBy(*partition, b).orderBy(*_ordering(order))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        rows = (rows.withColumn(f"_lag_{c}", F.lag(c).over(w))
                .withColumn(f"_last_{c}", F.last(c).over(whole)))
    per_bucket = Window.partitionBy(*partition).orderBy(b)
    prev_bucket = rows.where(F.col("_rn") == 1).select(
        *partition, b, *[F.lag(f"_last_{c}").over(per_bucket).alias(f"_prev_{c}") for c in carry],
        F.lag(F.lit(True)).over(per_bucket).alias("_has_prev_bucket"))
    out = _attach(rows, prev_bucket, [*partition, b])
    first = F.col("_rn") == 1
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"_prev_{c}")).otherwise(F.col(f"_lag_{c}")))
    out = out.withColumn("has_prev", ~first | F.col("_has_prev_bucket").isNotNull())
    return out.drop(b, "_rn", "_has_prev_bucket", *[f"_{k}_{c}" for c in carry for k in ("lag", "last", "prev")])


def _running_max(df: DataFrame, partition: list[str], order: list[str], value: str, name: str,
                 bucket_seconds: int) -> DataFrame:
    """Add ``name``: the largest ``value`` on this or any earlier row of the partition."""
    b = "_bucket"
    rows = df.withColumn(b, _bucket(F.col(order[0]), bucket_seconds))
    w = Window.partitionBy(*partition, b).orderBy(*_ordering(order)).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in_bucket", F.max(value).over(w))
    per_bucket = rows.groupBy(*partition, b).agg(F.max(value).alias("_bucket_max"))
    before = (per_bucket.withColumn("_before", F.max("_bucket_max").over(
        Window.partitionBy(*partition).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)))
        .select(*partition, b, "_before"))
    out = _attach(rows, before, [*partition, b]).withColumn(name, F.greatest("_in_bucket", "_before"))
    return out.drop(b, "_in_bucket", "_before")


def with_session_start(events: DataFrame, gap_seconds: int = 1800,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``session_start``: a user's events are split where more than ``gap_seconds`` pass.

    A gap of exactly ``gap_seconds`` stays in the session; equal times stay
    together.  Each event gets the latest session start at or before it.
    """
    order = ["event_timestamp", "event_type", "item_id"]
    with_prev = with_predecessor(events, ["user_id"], order, ["event_timestamp"], bucket_seconds)
    gap = seconds_between(F.col("event_timestamp"), F.col("prev_event_timestamp"))
    starts = with_prev.withColumn(
        "_start", F.when(~F.col("has_prev") | (gap > gap_seconds), F.col("event_timestamp")))
    return _running_max(starts, ["user_id"], order, "_start", "session_start", bucket_seconds)


def user_sessions(events: DataFrame, gap_seconds: int = 1800,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session (see ``with_session_start``): its end, events, items and whether it has a purchase."""
    assigned = with_session_start(events, gap_seconds, bucket_seconds)
    per_item = assigned.groupBy("user_id", "session_start", "item_id").agg(
        F.max("event_timestamp").alias("last"), F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False))).alias("bought"))
    return per_item.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("n_events"),
        F.count("item_id").alias("n_items"), F.max("bought").alias("has_purchase"))


def session_funnel(events: DataFrame, gap_seconds: int = 1800,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each session, whether it went from a view on to a cart and on to a purchase.

    A step counts when it happens at or after the earliest step before it;
    items play no part.  Sessions without any of the steps are included.
    """
    at, kind, session = F.col("event_timestamp"), F.col("event_type"), ["user_id", "session_start"]
    assigned = with_session_start(events, gap_seconds, bucket_seconds).select(*session, "event_type", "event_timestamp")
    sessions = assigned.groupBy(*session).agg(F.min(F.when(kind == VIEW, at)).alias("viewed_at"),
                                              F.max(F.when(kind == PURCHASE, at)).alias("last_purchase"))
    carts = _attach(assigned.where(kind == CART), sessions.select(*session, "viewed_at"), session)
    carted = carts.where(at >= F.col("viewed_at")).groupBy(*session).agg(F.min(at).alias("carted_at"))
    return _attach(sessions, carted, session).select(
        *session, F.col("viewed_at").isNotNull().alias("viewed"), F.col("carted_at").isNotNull().alias("carted"),
        F.coalesce(F.col("last_purchase") >= F.col("carted_at"), F.lit(False)).alias("purchased"))


def session_summary(sessions: DataFrame) -> DataFrame:
    """Daily session count, mean length and duration, bounce and purchase shares."""
    s = sessions.withColumn("event_date", utc_date(F.col("session_start")))
    n = F.count(F.lit(1))
    return s.groupBy("event_date").agg(
        n.alias("n_sessions"), F.avg("n_events").alias("avg_events"),
        F.avg(seconds_between(F.col("session_end"), F.col("session_start"))).alias("avg_duration_seconds"),
        (F.count_if(F.col("n_events") == 1) / n).alias("bounce_share"),
        (F.count_if("has_purchase") / n).alias("purchase_share"))


def next_event_transitions(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Counts and shares of each event type followed by each next type."""
    order = ["event_timestamp", "event_type", "item_id"]
    pairs = (with_predecessor(events, ["user_id"], order, ["event_type"], bucket_seconds)
             .where(F.col("has_prev"))
             .groupBy(F.col("prev_event_type").alias("from_type"), F.col("event_type").alias("to_type"))
             .agg(F.count(F.lit(1)).alias("n_transitions")))
    total = F.sum("n_transitions").over(Window.partitionBy("from_type"))
    return pairs.withColumn("share", F.col("n_transitions") / total)


def item_transitions(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Weighted edges item -> next different item within each user's item events."""
    order = ["event_timestamp", "item_id", "event_type"]
    items = events.where(F.col("item_id").isNotNull())
    steps = with_predecessor(items, ["user_id"], order, ["item_id"], bucket_seconds)
    return (steps.where(F.col("has_prev") & (F.col("prev_item_id") != F.col("item_id")))
            .groupBy(F.col("prev_item_id").alias("src"), F.col("item_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


# Reference SQL (DuckDB dialect, over a view named silver_events): the same
# results with plain per-user windows.
_ORDERED = (
    "WITH ev AS (SELECT DISTINCT user_id, event_type, item_id, event_timestamp FROM silver_events), "
    "o AS (SELECT *, lag(event_timestamp) OVER w AS prev_ts, lag(event_type) OVER w AS prev_type, "
    "row_number() OVER w AS rn FROM ev "
    "WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_type NULLS FIRST, item_id NULLS FIRST)) ")

_IN_SESSIONS = _ORDERED + (
    ", s AS (SELECT *, sum(CASE WHEN rn = 1 OR epoch_us(event_timestamp) - epoch_us(prev_ts) > 1800000000 "
    "THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_type NULLS FIRST, "
    "item_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sid FROM o) ")

USER_SESSIONS_SQL = _IN_SESSIONS + (
    "SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, "
    "count(*) AS n_events, count(DISTINCT item_id) AS n_items, "
    "coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase FROM s GROUP BY user_id, sid")

SESSION_FUNNEL_SQL = _IN_SESSIONS + (
    ", v AS (SELECT *, min(event_timestamp) OVER w AS session_start, "
    "min(event_timestamp) FILTER (WHERE event_type = 'view_item') OVER w AS viewed_at FROM s "
    "WINDOW w AS (PARTITION BY user_id, sid)), "
    "c AS (SELECT *, min(event_timestamp) FILTER (WHERE event_type = 'add_to_cart' AND event_timestamp >= viewed_at) "
    "OVER (PARTITION BY user_id, sid) AS carted_at FROM v) "
    "SELECT user_id, session_start, bool_or(viewed_at IS NOT NULL) AS viewed, bool_or(carted_at IS NOT NULL) AS carted, "
    "coalesce(bool_or(event_type = 'purchase' AND event_timestamp >= carted_at), false) AS purchased "
    "FROM c GROUP BY 1, 2")

SESSION_SUMMARY_SQL = (
    "WITH sessions AS (" + USER_SESSIONS_SQL + ") "
    "SELECT CAST(timezone('UTC', session_start) AS DATE) AS event_date, count(*) AS n_sessions, "
    "avg(n_events) AS avg_events, avg((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) "
    "AS avg_duration_seconds, count(*) FILTER (WHERE n_events = 1) / count(*) AS bounce_share, "
    "count(*) FILTER (WHERE has_purchase) / count(*) AS purchase_share FROM sessions GROUP BY 1")

NEXT_EVENT_TRANSITIONS_SQL = _ORDERED + (
    ", t AS (SELECT prev_type AS from_type, event_type AS to_type, count(*) AS n_transitions FROM o "
    "WHERE rn > 1 GROUP BY 1, 2) "
    "SELECT from_type, to_type, n_transitions, n_transitions / sum(n_transitions) OVER (PARTITION BY from_type) "
    "AS share FROM t")
