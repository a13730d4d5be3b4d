"""Shopping funnels: view, cart and purchase steps per day, item and user.

Steps that depend on an earlier step's time ("the first cart at or after the
first view") join a per-user or per-pair table back to the events.  Those
are shuffle joins on the user or pair, which adaptive execution splits when
one key is hot; no window holds a whole user's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import seconds_between, utc_date
from ..schema import CART, PURCHASE, VIEW


def _type():
    return F.col("event_type")


def daily_funnel(events: DataFrame) -> DataFrame:
    """Distinct viewers, carters and buyers per UTC day, with step rates."""
    per_user = (events.where(_type().isin(VIEW, CART, PURCHASE))
                .withColumn("event_date", utc_date(F.col("event_timestamp")))
                .groupBy("event_date", "user_id")
                .agg(F.max((_type() == VIEW).cast("int")).alias("v"), F.max((_type() == CART).cast("int")).alias("c"),
                     F.max((_type() == PURCHASE).cast("int")).alias("p")))
    day = per_user.groupBy("event_date").agg(
        F.sum("v").alias("viewers"), F.sum("c").alias("carters"), F.sum("p").alias("buyers"))
    viewers = F.col("viewers")
    return day.select(
        "event_date", viewers.cast("long").alias("viewers"), F.col("carters").cast("long").alias("carters"),
        F.col("buyers").cast("long").alias("buyers"),
        F.when(viewers > 0, F.col("carters") / viewers).alias("cart_rate"),
        F.when(viewers > 0, F.col("buyers") / viewers).alias("buy_rate"))


def item_funnel(events: DataFrame) -> DataFrame:
    """Views, carts, purchases, viewing and buying users, and conversion per item."""
    per_user = (events.where(F.col("item_id").isNotNull() & _type().isin(VIEW, CART, PURCHASE))
                .groupBy("item_id", "user_id")
                .agg(F.count_if(_type() == VIEW).alias("v"), F.count_if(_type() == CART).alias("c"),
                     F.count_if(_type() == PURCHASE).alias("p")))
    item = per_user.groupBy("item_id").agg(
        F.sum("v").alias("n_views"), F.sum("c").alias("n_carts"), F.sum("p").alias("n_purchases"),
        F.count_if(F.col("v") > 0).alias("view_users"), F.count_if(F.col("p") > 0).alias("purchase_users"))
    return item.withColumn(
        "conversion", F.when(F.col("view_users") > 0, F.col("purchase_users") / F.col("view_users")))


def user_funnel_stages(events: DataFrame) -> DataFrame:
    """How far each user got through view, then cart, then purchase, and when."""
    users = events.groupBy("user_id").agg(F.min(F.when(_type() == VIEW, F.col("event_timestamp"))).alias("first_view"))
    carts = (events.where(_type() == CART).select("user_id", "event_timestamp")
             .join(users.where(F.col("first_view").isNotNull()), "user_id")
             .where(F.col("event_timestamp") >= F.col("first_view"))
             .groupBy("user_id").agg(F.min("event_timestamp").alias("first_cart")))
    buys = (events.where(_type() == PURCHASE).select("user_id", "event_timestamp")
            .join(carts, "user_id")
            .where(F.col("event_timestamp") >= F.col("first_cart"))
            .groupBy("user_id").agg(F.min("event_timestamp").alias("first_purchase")))
    staged = users.join(carts, "user_id", "left").join(buys, "user_id", "left")
    stage = (F.when(F.col("first_purchase").isNotNull(), "purchased")
             .when(F.col("first_cart").isNotNull(), "carted")
             .when(F.col("first_view").isNotNull(), "viewed").otherwise("none"))
    return staged.select("user_id", "first_view", "first_cart", "first_purchase", stage.alias("stage"))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """(user, item) pairs whose last cart event was not followed by a purchase."""
    ts = F.col("event_timestamp")
    pairs = (events.where(F.col("item_id").isNotNull() & _type().isin(CART, PURCHASE))
             .groupBy("user_id", "item_id")
             .agg(F.count_if(_type() == CART).alias("n_carts"),
                  F.max(F.when(_type() == CART, ts)).alias("last_cart"),
                  F.max(F.when(_type() == PURCHASE, ts)).alias("last_buy"),
                  F.min(F.when(_type() == PURCHASE, ts)).alias("first_buy")))
    abandoned = pairs.where((F.col("n_carts") > 0)
                            & (F.col("last_buy").isNull() | (F.col("last_buy") < F.col("last_cart"))))
    return abandoned.select(
        "user_id", "item_id", "n_carts", "last_cart",
        F.coalesce(F.col("first_buy") < F.col("last_cart"), F.lit(False)).alias("purchased_before"))


def view_to_purchase_time(events: DataFrame) -> DataFrame:
    """Time from first view to the first purchase at or after it, per (user, item)."""
    with_item = events.where(F.col("item_id").isNotNull())
    views = (with_item.where(_type() == VIEW).groupBy("user_id", "item_id")
             .agg(F.min("event_timestamp").alias("first_view")))
    firsts = (with_item.where(_type() == PURCHASE).select("user_id", "item_id", "event_timestamp")
              .join(views, ["user_id", "item_id"])
              .where(F.col("event_timestamp") >= F.col("first_view"))
              .groupBy("user_id", "item_id", "first_view")
              .agg(F.min("event_timestamp").alias("first_purchase")))
    return firsts.select("user_id", "item_id", "first_view", "first_purchase",
                         seconds_between(F.col("first_purchase"), F.col("first_view")).alias("seconds"))


# Reference SQL (DuckDB dialect, over a view named silver_events).
_DISTINCT = ("WITH ev AS (SELECT DISTINCT user_id, event_type, item_id, event_timestamp FROM silver_events), "
             "e AS (SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date FROM ev) ")

DAILY_FUNNEL_SQL = _DISTINCT + (
    ", d AS (SELECT event_date, count(DISTINCT user_id) FILTER (WHERE event_type = 'view_item') AS viewers, "
    "count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS carters, "
    "count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers FROM e "
    "WHERE event_type IN ('view_item', 'add_to_cart', 'purchase') GROUP BY 1) "
    "SELECT event_date, viewers, carters, buyers, CASE WHEN viewers > 0 THEN carters / viewers END AS cart_rate, "
    "CASE WHEN viewers > 0 THEN buyers / viewers END AS buy_rate FROM d")

ITEM_FUNNEL_SQL = _DISTINCT + (
    ", i AS (SELECT item_id, count(*) FILTER (WHERE event_type = 'view_item') AS n_views, "
    "count(*) FILTER (WHERE event_type = 'add_to_cart') AS n_carts, "
    "count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases, "
    "count(DISTINCT user_id) FILTER (WHERE event_type = 'view_item') AS view_users, "
    "count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchase_users FROM e "
    "WHERE item_id IS NOT NULL AND event_type IN ('view_item', 'add_to_cart', 'purchase') GROUP BY 1) "
    "SELECT *, CASE WHEN view_users > 0 THEN purchase_users / view_users END AS conversion FROM i")

USER_FUNNEL_STAGES_SQL = _DISTINCT + (
    ", fv AS (SELECT user_id, min(event_timestamp) FILTER (WHERE event_type = 'view_item') AS first_view "
    "FROM e GROUP BY 1), "
    "fc AS (SELECT fv.user_id, min(x.event_timestamp) AS first_cart FROM fv JOIN e x ON x.user_id = fv.user_id "
    "AND x.event_type = 'add_to_cart' AND x.event_timestamp >= fv.first_view GROUP BY 1), "
    "fp AS (SELECT fc.user_id, min(x.event_timestamp) AS first_purchase FROM fc JOIN e x ON x.user_id = fc.user_id "
    "AND x.event_type = 'purchase' AND x.event_timestamp >= fc.first_cart GROUP BY 1) "
    "SELECT fv.user_id, first_view, first_cart, first_purchase, CASE WHEN first_purchase IS NOT NULL THEN "
    "'purchased' WHEN first_cart IS NOT NULL THEN 'carted' WHEN first_view IS NOT NULL THEN 'viewed' "
    "ELSE 'none' END AS stage FROM fv LEFT JOIN fc USING (user_id) LEFT JOIN fp USING (user_id)")

CART_ABANDONMENT_SQL = _DISTINCT + (
    ", p AS (SELECT user_id, item_id, count(*) FILTER (WHERE event_type = 'add_to_cart') AS n_carts, "
    "max(event_timestamp) FILTER (WHERE event_type = 'add_to_cart') AS last_cart, "
    "max(event_timestamp) FILTER (WHERE event_type = 'purchase') AS last_buy, "
    "min(event_timestamp) FILTER (WHERE event_type = 'purchase') AS first_buy FROM e "
    "WHERE item_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT user_id, item_id, n_carts, last_cart, coalesce(first_buy < last_cart, false) AS purchased_before "
    "FROM p WHERE n_carts > 0 AND (last_buy IS NULL OR last_buy < last_cart)")

VIEW_TO_PURCHASE_TIME_SQL = _DISTINCT + (
    ", v AS (SELECT user_id, item_id, min(event_timestamp) AS first_view FROM e "
    "WHERE event_type = 'view_item' AND item_id IS NOT NULL GROUP BY 1, 2), "
    "b AS (SELECT v.user_id, v.item_id, v.first_view, min(x.event_timestamp) AS first_purchase FROM v "
    "JOIN e x ON x.user_id = v.user_id AND x.item_id = v.item_id AND x.event_type = 'purchase' "
    "AND x.event_timestamp >= v.first_view GROUP BY 1, 2, 3) "
    "SELECT *, (epoch_us(first_purchase) - epoch_us(first_view)) / 1000000.0 AS seconds FROM b")
