"""Silver to gold: count events per user and event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..schema import EVENT_KEY, GOLD_KEY, PURCHASE


def distinct_events(silver: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver with each event key once, however many runs appended it."""
    return silver.select(*EVENT_KEY, *extra).dropDuplicates(list(EVENT_KEY))


def count_by(df: DataFrame, keys: tuple[str, ...] = GOLD_KEY, name: str = "event_count") -> DataFrame:
    """Rows per key; a NULL key value is its own group; no zero rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_summary(df: DataFrame, keys: tuple[str, ...] = GOLD_KEY) -> DataFrame:
    """Ascending binary string order, NULLs first (``user_10`` before ``user_2``)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def summarize_events(silver: DataFrame, sort: bool = True) -> DataFrame:
    """Gold: silver rows per (user, event type), optionally sorted."""
    gold = count_by(silver.select(*GOLD_KEY))
    return sort_summary(gold) if sort else gold


def summarize_distinct_events(silver: DataFrame, sort: bool = True) -> DataFrame:
    """Gold with each event key counted once."""
    gold = count_by(distinct_events(silver).select(*GOLD_KEY))
    return sort_summary(gold) if sort else gold


def changed_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of user and event type whose count differs between two golds, as inserts, updates and deletes."""
    a, b = old.alias("a"), new.alias("b")
    pairs = a.join(b, F.expr("a.user_id <=> b.user_id AND a.event_type <=> b.event_type"), "full_outer")
    before, after = F.col("a.event_count"), F.col("b.event_count")
    return pairs.where(~before.eqNullSafe(after)).select(
        *[F.when(after.isNull(), F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in GOLD_KEY],
        F.when(before.isNull(), "insert").when(after.isNull(), "delete").otherwise("update").alias("change"),
        before.alias("old_count"), after.alias("new_count"))


def dashboard_kpis(events: DataFrame) -> DataFrame:
    """Daily key figures of distinct events, days without events included.

    A user joins the 7 or 28 days' count on an active day and leaves it that
    many days later, unless active again before.  Summing who joined and left
    up to a day gives its count, so no user is repeated for each day of a window.
    """
    user = F.col("user_id").isNotNull()
    days = Window.partitionBy("user_id").orderBy("event_date")
    active = (events.where(F.col("event_timestamp").isNotNull())
              .groupBy("user_id", utc_date(F.col("event_timestamp")).alias("event_date"))
              .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("event_type").eqNullSafe(PURCHASE)).alias("buys"))
              .withColumns({"next": F.lead("event_date").over(days), "new": F.lag("event_date").over(days).isNull()}))
    figures = {"n_events": F.col("n"), "active_users": user, "new_users": user & F.col("new"), "buyers": user & F.col("buys"),
               "in_7": user, "in_28": user}

    def change(day, **values):
        return F.struct(day.alias("event_date"), *[values.get(f, F.lit(0)).cast("long").alias(f) for f in figures])

    leaves = {f"in_{n}": F.least(F.date_add("event_date", n), "next") for n in (7, 28)}
    changes = active.select(F.inline(F.array(
        change(F.col("event_date"), **figures), *[change(day, **{f: -user.cast("long")}) for f, day in leaves.items()])))
    daily = changes.groupBy("event_date").agg(*[F.sum(f).alias(f) for f in figures])
    # From here on there is one row per calendar day.
    span = daily.where("n_events > 0").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    calendar = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("event_date"))
    so_far = Window.orderBy("event_date")
    rows = calendar.join(daily, "event_date", "left").na.fill(0)
    return rows.select(
        "event_date", "n_events", "active_users", F.sum("in_7").over(so_far).alias("active_users_7d"),
        F.sum("in_28").over(so_far).alias("active_users_28d"), "new_users", "buyers",
        F.when(F.col("active_users") > 0, F.col("buyers") / F.col("active_users")).alias("conversion_rate"))


# Reference SQL (DuckDB dialect, over a view named silver_events).
DASHBOARD_KPIS_SQL = """
WITH events AS (SELECT DISTINCT user_id, event_type, item_id, event_timestamp, CAST(timezone('UTC', event_timestamp) AS DATE) AS day
                FROM silver_events WHERE event_timestamp IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM events),
firsts AS (SELECT min(day) AS day, user_id FROM events WHERE user_id IS NOT NULL GROUP BY user_id),
figures AS (
  SELECT event_date, count(*) FILTER (day = event_date) AS n_events,
         count(DISTINCT user_id) FILTER (day = event_date) AS active_users,
         count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_users_7d,
         count(DISTINCT user_id) AS active_users_28d,
         (SELECT count(*) FROM firsts WHERE firsts.day = event_date) AS new_users,
         count(DISTINCT user_id) FILTER (day = event_date AND event_type = 'purchase') AS buyers
  FROM days LEFT JOIN events ON day <= event_date AND day > event_date - 28 GROUP BY event_date)
SELECT *, buyers / nullif(active_users, 0) AS conversion_rate FROM figures"""

SILVER_TO_GOLD_SQL = (
    "SELECT user_id, event_type, count(*) AS event_count FROM silver_events GROUP BY 1, 2 "
    "ORDER BY user_id NULLS FIRST, event_type NULLS FIRST")

GOLD_DISTINCT_RECOUNT_SQL = (
    "SELECT user_id, event_type, count(*) AS event_count FROM (SELECT DISTINCT user_id, event_type, item_id, "
    "event_timestamp FROM silver_events) GROUP BY 1, 2 ORDER BY user_id NULLS FIRST, event_type NULLS FIRST")
