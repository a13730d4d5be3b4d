"""Approximate answers in bounded memory, and repeatable sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..schema import VIEW


def approx_daily_active_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (relative s.d. ``rsd``)."""
    return (silver.select(utc_date(F.col("event_timestamp")).alias("event_date"), "user_id")
            .groupBy("event_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_estimate")))


def approx_events_per_user_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of events per user.

    ``percentile_approx`` keeps a mergeable summary per partition; its rank
    error is at most 1/``accuracy`` of the number of users, and each answer
    is an actual user's count.
    """
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx(F.col("c").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_items(events: DataFrame, min_share: float = 0.005, max_error: float = 0.02,
                       floor_share: float = 0.004) -> DataFrame:
    """Items with at least ``min_share`` of all views, in one bounded-memory pass.

    Spark's frequent-items sketch keeps enough counters that an item of
    ``floor_share`` or more is estimated within ``max_error``; the cut lies
    between the two shares, so no item under ``floor_share`` is listed.
    """
    most = int(1 / floor_share) + 1
    tracked = min(1_000_000, 1 << (2 * int(1 / (max_error * floor_share))).bit_length())
    views = events.where((F.col("event_type") == VIEW) & F.col("item_id").isNotNull())
    found = views.agg(F.expr(f"approx_top_k(item_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select(F.explode("top").alias("top"), "n")
            .where(F.col("top.count") >= F.col("n") * ((min_share + floor_share) / 2))
            .select(F.col("top.item").alias("item_id"), F.col("top.count").cast("double").alias("estimated_views")))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of the row.

    Unlike ``sample``, the choice does not depend on how the input is split
    into partitions, so the same seed on the same rows keeps the same rows
    on any cluster, and a recomputed partition keeps the same rows too.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    unit = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return df.where(unit < fraction)
