"""Graph jobs over events, as iterated joins and aggregates.

Both algorithms run in rounds of DataFrame joins and grouped aggregates.  Lineage is cut with
``checkpoint()`` into the cluster's checkpoint folder every few rounds so
plans stay small, and the driver only sees one number per round (how many
labels changed, or how far the ranks moved).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, durable


_ITEM, _USER = "\u0000", "\u0001"


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (both.join(low, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = down.groupBy("src").agg(F.min("dst").alias("m"))
    linked = down.join(low, "src")
    spokes = linked.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hub = low.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hub).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's connected component, for edges (src, dst).

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    the edge set into stars around each component's smallest node; the
    number of rounds grows with the logarithm of the graph size, not its
    diameter.  Each round is a few joins and grouped minimums (hot nodes are
    combined map-side) and is checkpointed, so plans stay one round deep.
    A component's smallest node is not listed as ``src``.
    """
    checkpoint_root(edges.sparkSession)
    edges = durable(edges.select("src", "dst").distinct())
    while True:
        edges = durable(_small_star(_large_star(edges)).where("src <> dst"))
        # Final when no root has a parent of its own and no node has two.
        nested = edges.select("dst").intersect(edges.select("src"))
        torn = edges.groupBy("src").count().where("count > 1").select("src")
        if nested.union(torn).isEmpty():
            return edges


def user_item_components(silver: DataFrame) -> DataFrame:
    """Connected components of the user-item graph, labelled by their smallest item.

    Items are prefixed so that they sort before users, which makes a
    component's smallest node its smallest item.
    """
    pairs = silver.where(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    edges = connected_components(pairs.select(F.concat(F.lit(_USER), "user_id").alias("src"),
                                              F.concat(F.lit(_ITEM), "item_id").alias("dst")))
    labels = edges.where(F.col("src").startswith(_USER)).select(
        F.expr("substring(src, 2)").alias("user_id"), F.expr("substring(dst, 2)").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_users"))
    return labels.join(sizes, "component").select("user_id", "component", "component_users")


def damped_rank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                max_rounds: int = 300, checkpoint_every: int = 5) -> DataFrame:
    """Stationary scores of a damped random walk (PageRank) over weighted edges.

    ``edges`` has src, dst, weight; ``nodes`` has node.  A node without
    outgoing weight spreads its score evenly over all nodes.  Power iteration
    until the L1 change is below ``tol``; each round is one join and one
    grouped sum, and one small action returns the change and the score held
    by nodes without outgoing edges.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("item_id"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = durable(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    flagged = durable(nodes.join(has_out, "node", "left")
                      .select("node", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling")))
    rank = durable(flagged.withColumn("r", F.lit(1.0 / n)))
    dangling_mass = rank.where("dangling").agg(F.sum("r")).collect()[0][0] or 0.0
    cached = []
    for rnd in range(max_rounds):
        flow = (norm.join(rank.select(F.col("node").alias("src"), "r"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("r") * F.col("p")).alias("inflow")))
        base = (1 - damping) / n + damping * dangling_mass / n
        new_rank = (rank.select("node", "dangling", F.col("r").alias("old")).join(flow, "node", "left")
                    .select("node", "dangling", "old",
                            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("r")))
        if (rnd + 1) % checkpoint_every == 0:
            new_rank = durable(new_rank)
            for c in cached:
                c.unpersist()
            cached = []
        else:
            new_rank = new_rank.cache()
            cached.append(new_rank)
        stats = new_rank.agg(F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                             F.sum(F.when(F.col("dangling"), F.col("r")).otherwise(0.0)).alias("mass")).collect()[0]
        rank = new_rank.drop("old")
        dangling_mass = stats["mass"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"rank did not converge to {tol} in {max_rounds} rounds")
    return rank.select(F.col("node").alias("item_id"), F.col("r").alias("rank"))
