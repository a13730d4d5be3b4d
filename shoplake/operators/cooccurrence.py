"""Items viewed together: the best partners of every item, without counting every pair.

An item's partners are ranked by the user-days on which both were viewed.  A
very active user-day holds so many items that listing its pairs is hopeless, but
most of them cannot matter: two items share no more user-days than the rarer
one has.  So partners among the most viewed items are counted first.  The
tenth best of them sets a bound, and further pairs are only formed where both
items have more user-days than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..schema import VIEW
from ..session import durable

POPULAR = 200  # most viewed items, whose pairs are counted first


def _level(n: Column) -> Column:
    """The power of two at or below ``n``."""
    return F.length(F.bin(n))


def items_viewed_together(events: DataFrame, top: int = 10, popular: int = POPULAR) -> DataFrame:
    """The ``top`` other items of each item by user-days on which both were viewed.

    Ties go to the other item with more user-days, then to the smaller name.
    Repeated events count once; all user-days count, whatever their size.
    ``popular`` changes the work, never the result.
    """
    day = ["user_id", "day"]
    views = (events.where((F.col("event_type") == VIEW) & F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", utc_date(F.col("event_timestamp")).alias("day"), "item_id").distinct())
    views = durable(views.join(views.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), "item_id"))
    known = F.broadcast(views.select("item_id", "n").distinct().orderBy(F.desc("n"), "item_id").limit(popular)
                        .select("item_id"))

    shown = (views.join(known, "item_id", "left_semi").groupBy(*day)
             .agg(F.collect_list(F.struct(F.col("item_id").alias("other_item"), F.col("n").alias("other_n"))).alias("shown")))
    first = durable(views.join(shown, day).select("item_id", F.inline("shown")).where("item_id != other_item")
                    .groupBy("item_id", "other_item", "other_n").agg(F.count(F.lit(1)).alias("n_user_days")))
    bound = first.groupBy("item_id").agg(F.get(F.sort_array(F.collect_list("n_user_days"), False), F.lit(top - 1)).alias("bound"))

    rare = views.join(known, "item_id", "left_anti").select(
        *day, F.col("item_id").alias("other_item"), F.col("n").alias("other_n"), _level(F.col("n")).alias("level"))
    # Items meet only partners of a level that may pass their bound, not the whole user-day.
    highest = rare.agg(F.max("level")).first()[0] or 0
    open_items = (views.join(bound, "item_id", "left").withColumn("bound", F.coalesce("bound", F.lit(0)))
                  .where((F.col("n") > F.col("bound")) & (_level(F.col("bound") + 1) <= highest))
                  .withColumn("level", F.explode(F.sequence(_level(F.col("bound") + 1), F.lit(highest)))))
    further = (open_items.join(rare, [*day, "level"]).where("item_id != other_item AND other_n > bound")
               .groupBy("item_id", "other_item", "other_n").agg(F.count(F.lit(1)).alias("n_user_days")))

    best = Window.partitionBy("item_id").orderBy(F.desc("n_user_days"), F.desc("other_n"), "other_item")
    return (first.unionByName(further).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", "other_item", "n_user_days"))


# Reference SQL (DuckDB dialect, over a view named silver_events).
ITEMS_VIEWED_TOGETHER_SQL = """
WITH views AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_timestamp) AS DATE) AS day, item_id
               FROM silver_events WHERE event_type = 'view_item' AND item_id IS NOT NULL),
     seen AS (SELECT item_id, count(*) AS n FROM views GROUP BY item_id),
     pairs AS (SELECT a.item_id, b.item_id AS other_item, count(*) AS n_user_days
               FROM views a JOIN views b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id != b.item_id GROUP BY 1, 2)
SELECT pairs.item_id, CAST(row_number() OVER (
    PARTITION BY pairs.item_id ORDER BY n_user_days DESC, n DESC, other_item) AS INTEGER) AS rank, other_item, n_user_days
FROM pairs JOIN seen ON seen.item_id = other_item QUALIFY rank <= 10"""
