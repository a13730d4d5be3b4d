"""Activity metrics over distinct silver events.

Every metric is a grouped aggregate, so Spark combines partial results on
the map side and a hot user or item never lands whole in one task.  Several
distinct counts in one report are computed in two levels (first per group
and user, then per group) rather than with one ``countDistinct`` each, which
would replicate every row once per distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date, week_start
from ..schema import CART, PURCHASE, VIEW


def _date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date(F.col("event_timestamp")))


def daily_active_users(silver: DataFrame) -> DataFrame:
    """Distinct users per UTC day.  Repeated rows cannot change a set of users."""
    return (_date(silver.select("user_id", "event_timestamp"))
            .groupBy("event_date").agg(F.count_distinct("user_id").alias("n_users")))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and events per Monday-to-Sunday UTC week."""
    per_user = (events.withColumn("week_start", week_start(F.col("event_timestamp")))
                .groupBy("week_start", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_events"))


def weekly_user_lifecycle(events: DataFrame) -> DataFrame:
    """Per week, how many users are new, stayed, came back, or were lost since the week before.

    Each user's active weeks are compared with their neighbours; a week
    followed by a pause also counts one lost user in the week after it.
    """
    weeks = events.select("user_id", week_start(F.col("event_timestamp")).alias("week_start")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("week_start")
    before, after = F.lag("week_start").over(by_user), F.lead("week_start").over(by_user)
    steps = weeks.select("week_start", before.alias("before"), after.alias("after"))
    seen = (F.when(F.col("before").isNull(), "new")
            .when(F.col("before") == F.date_sub("week_start", 7), "stayed").otherwise("returned"))
    next_week = F.date_add("week_start", 7)
    lost = F.when(F.col("after").isNull() | (F.col("after") > next_week), "lost")
    moves = steps.select(F.explode(F.array(F.struct(F.col("week_start"), seen.alias("move")),
                                           F.struct(next_week.alias("week_start"), lost.alias("move")))).alias("m")).select("m.*")
    counts = moves.groupBy("week_start").agg(*[F.count_if(F.col("move") == m).alias(f"{m}_users")
                                               for m in ("new", "stayed", "returned", "lost")])
    calendar = weeks.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).select(
        F.explode(F.expr("sequence(a, b, INTERVAL 7 DAYS)")).alias("week_start"))
    return calendar.join(counts, "week_start", "left").fillna(0)


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and exact event type."""
    per_user = _date(events).groupBy("event_date", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("event_date", "event_type")
            .agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users")))


def hourly_profile(events: DataFrame) -> DataFrame:
    """Events, users and active days per hour of day and event type."""
    e = _date(events).withColumn("hour_of_day", F.hour("event_timestamp").cast("int"))
    base = e.groupBy("hour_of_day", "event_type").agg(F.count(F.lit(1)).alias("n_events"))
    users = (e.groupBy("hour_of_day", "event_type", "user_id").agg(F.lit(1).alias("one"))
             .groupBy("hour_of_day", "event_type").agg(F.count(F.lit(1)).alias("n_users")))
    days = (e.groupBy("hour_of_day", "event_type", "event_date").agg(F.lit(1).alias("one"))
            .groupBy("hour_of_day", "event_type").agg(F.count(F.lit(1)).alias("n_days")))
    keys = [base["hour_of_day"].eqNullSafe(users["hour_of_day"]), base["event_type"].eqNullSafe(users["event_type"])]
    joined = base.join(users, keys).select(base["*"], users["n_users"])
    keys2 = [joined["hour_of_day"].eqNullSafe(days["hour_of_day"]), joined["event_type"].eqNullSafe(days["event_type"])]
    return joined.join(days, keys2).select(joined["hour_of_day"], joined["event_type"], "n_events", "n_users", "n_days")


def item_event_summary(events: DataFrame) -> DataFrame:
    """Events and distinct users per (item, event type); NULLs are groups."""
    per_user = events.groupBy("item_id", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("item_id", "event_type")
            .agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users")))


def user_event_mix(events: DataFrame) -> DataFrame:
    """Each user's events and the share of views, carts, purchases and the rest."""
    t = F.col("event_type")
    agg = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(t == VIEW).alias("v"), F.count_if(t == CART).alias("c"), F.count_if(t == PURCHASE).alias("p"))
    n = F.col("n_events")
    return agg.select(
        "user_id", "n_events",
        (F.col("v") / n).alias("share_view"), (F.col("c") / n).alias("share_cart"),
        (F.col("p") / n).alias("share_purchase"),
        ((n - F.col("v") - F.col("c") - F.col("p")) / n).alias("share_other"))


def top_users(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most active users, ties by user id; a top-k, so the limit is the feature.

    ``orderBy`` plus ``limit`` plans as a per-partition top-k merged once,
    so only ``n`` rows per partition move.
    """
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("n_purchases"))
    top = per_user.orderBy(F.col("n_events").desc(), F.col("user_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("n_events").desc(), F.col("user_id").asc())).cast("int"))
    return ranked.select("rank", "user_id", "n_events", "n_purchases")


def top_items_daily(events: DataFrame, n: int = 10, slices: int = 16) -> DataFrame:
    """Each day's ``n`` best-selling items by purchase events, ties by item id.

    A two-level top-k: within each day, items are hashed into ``slices``
    groups and each group keeps its own top ``n``; the day's top ``n`` is
    then ranked over at most ``n`` * ``slices`` candidates.  The result is
    exact (the overall top ``n`` is always among the groups' tops), and no
    window holds a whole day's items, however large the catalogue.
    """
    counts = (_date(events.where((F.col("event_type") == PURCHASE) & F.col("item_id").isNotNull()))
              .groupBy("event_date", "item_id").agg(F.count(F.lit(1)).alias("n_purchases")))
    order = [F.col("n_purchases").desc(), F.col("item_id").asc()]
    slice_of = F.pmod(F.xxhash64("item_id"), F.lit(slices))
    local = (counts.withColumn("_slice", slice_of)
             .withColumn("_r", F.row_number().over(Window.partitionBy("event_date", "_slice").orderBy(*order)))
             .where(F.col("_r") <= n))
    w = Window.partitionBy("event_date").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("event_date", "rank", "item_id", "n_purchases"))


def repeat_purchasers(events: DataFrame) -> DataFrame:
    """Users with purchases on at least two UTC days."""
    per_day = (_date(events.where(F.col("event_type") == PURCHASE))
               .groupBy("user_id", "event_date")
               .agg(F.count(F.lit(1)).alias("n"), F.min("event_timestamp").alias("lo"),
                    F.max("event_timestamp").alias("hi")))
    per_user = per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_purchase_days"), F.sum("n").alias("n_purchases"),
        F.min("lo").alias("first_purchase"), F.max("hi").alias("last_purchase"))
    return per_user.where(F.col("n_purchase_days") >= 2)


def heavy_users_daily(events: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Users whose events exceed ``min_share`` of their day's events.

    Day totals are one row per day and join back by date, instead of a
    window over all of a day's users.
    """
    per_user = _date(events).groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("n_events"))
    totals = per_user.groupBy("event_date").agg(F.sum("n_events").alias("day_events"))
    return (per_user.join(totals, "event_date")
            .where(F.col("n_events") > F.lit(min_share) * F.col("day_events"))
            .select("event_date", "user_id", "n_events", (F.col("n_events") / F.col("day_events")).alias("share")))


def rolling_item_views_7d(events: DataFrame, days: int = 7) -> DataFrame:
    """Views per item and day, and over that day and the six before it."""
    views = (_date(events.where((F.col("event_type") == VIEW) & F.col("item_id").isNotNull()))
             .groupBy("item_id", "event_date").agg(F.count(F.lit(1)).alias("views_day")))
    day_no = F.datediff(F.col("event_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("item_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return views.withColumn("views_7d", F.sum("views_day").over(w))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of each weekly cohort of new users, how many are active in each later week."""
    user_weeks = (events.select("user_id", week_start(F.col("event_timestamp")).alias("week"))
                  .groupBy("user_id", "week").agg(F.lit(1).alias("one")))
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_weeks.join(cohorts, "user_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "n_active",
                    (F.col("n_active") / F.col("cohort_size")).alias("retention")))


# Reference SQL (DuckDB dialect, over a view named silver_events) stating what
# each report returns; the test suite compares the Spark jobs with these.
_DISTINCT = ("WITH ev AS (SELECT DISTINCT user_id, event_type, item_id, event_timestamp FROM silver_events), "
             "e AS (SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date FROM ev) ")

DAILY_ACTIVE_USERS_SQL = _DISTINCT + "SELECT event_date, count(DISTINCT user_id) AS n_users FROM e GROUP BY 1"

WEEKLY_ACTIVE_USERS_SQL = _DISTINCT + (
    "SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, count(DISTINCT user_id) AS n_users, "
    "count(*) AS n_events FROM e GROUP BY 1")

DAILY_EVENT_COUNTS_SQL = _DISTINCT + (
    "SELECT event_date, event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM e GROUP BY 1, 2")

HOURLY_PROFILE_SQL = _DISTINCT + (
    "SELECT CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS hour_of_day, event_type, "
    "count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT event_date) AS n_days "
    "FROM e GROUP BY 1, 2")

ITEM_EVENT_SUMMARY_SQL = _DISTINCT + (
    "SELECT item_id, event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM e GROUP BY 1, 2")

USER_EVENT_MIX_SQL = _DISTINCT + (
    "SELECT user_id, count(*) AS n_events, "
    "count(*) FILTER (WHERE event_type = 'view_item') / count(*) AS share_view, "
    "count(*) FILTER (WHERE event_type = 'add_to_cart') / count(*) AS share_cart, "
    "count(*) FILTER (WHERE event_type = 'purchase') / count(*) AS share_purchase, "
    "count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view_item', 'add_to_cart', 'purchase')) "
    "/ count(*) AS share_other FROM e GROUP BY 1")

TOP_USERS_SQL = _DISTINCT + (
    ", u AS (SELECT user_id, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases "
    "FROM e GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id) AS INTEGER) AS rank, user_id, n_events, "
    "n_purchases FROM u QUALIFY rank <= 100")

TOP_ITEMS_DAILY_SQL = _DISTINCT + (
    ", c AS (SELECT event_date, item_id, count(*) AS n_purchases FROM e "
    "WHERE event_type = 'purchase' AND item_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY n_purchases DESC, item_id) "
    "AS INTEGER) AS rank, item_id, n_purchases FROM c QUALIFY rank <= 10")

REPEAT_PURCHASERS_SQL = _DISTINCT + (
    "SELECT user_id, count(DISTINCT event_date) AS n_purchase_days, count(*) AS n_purchases, "
    "min(event_timestamp) AS first_purchase, max(event_timestamp) AS last_purchase FROM e "
    "WHERE event_type = 'purchase' GROUP BY 1 HAVING count(DISTINCT event_date) >= 2")

HEAVY_USERS_DAILY_SQL = _DISTINCT + (
    ", u AS (SELECT event_date, user_id, count(*) AS n_events FROM e GROUP BY 1, 2), "
    "d AS (SELECT event_date, sum(n_events) AS total FROM u GROUP BY 1) "
    "SELECT u.event_date, user_id, n_events, n_events / total AS share FROM u JOIN d USING (event_date) "
    "WHERE n_events > 0.05 * total")

ROLLING_ITEM_VIEWS_7D_SQL = _DISTINCT + (
    ", v AS (SELECT item_id, event_date, count(*) AS views_day FROM e "
    "WHERE event_type = 'view_item' AND item_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT item_id, event_date, views_day, CAST(sum(views_day) OVER (PARTITION BY item_id ORDER BY event_date "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS views_7d FROM v")

WEEKLY_RETENTION_SQL = _DISTINCT + (
    ", uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM e), "
    "c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1), "
    "s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1) "
    "SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size, "
    "count(*) AS n_active, count(*) / s.cohort_size AS retention "
    "FROM uw JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2, 3")

WEEKLY_USER_LIFECYCLE_SQL = (
    "WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_timestamp)) AS DATE) AS w "
    "FROM silver_events), f AS (SELECT user_id, min(w) AS w FROM a GROUP BY 1), "
    "c AS (SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week_start FROM a) "
    "SELECT week_start, (SELECT count(*) FROM f WHERE f.w = week_start) AS new_users, "
    "(SELECT count(*) FROM a JOIN a p USING (user_id) WHERE a.w = week_start AND p.w = week_start - 7) AS stayed_users, "
    "(SELECT count(*) FROM a JOIN f USING (user_id) WHERE a.w = week_start AND f.w < week_start AND NOT EXISTS "
    "(SELECT 1 FROM a p WHERE p.user_id = a.user_id AND p.w = week_start - 7)) AS returned_users, "
    "(SELECT count(*) FROM a WHERE a.w = week_start - 7 AND NOT EXISTS "
    "(SELECT 1 FROM a n WHERE n.user_id = a.user_id AND n.w = week_start)) AS lost_users FROM c")
