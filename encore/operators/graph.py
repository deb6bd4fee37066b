"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of the edge table with the current vertex values
and a grouped aggregate; the vertex table is checkpointed every iteration to
cut lineage, and convergence is read from one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 200) -> DataFrame:
    """PageRank of a weighted directed graph with columns (src, dst, weight).

    Every node passes ``damping`` of its score along its out-edges in
    proportion to weight; nodes without out-edges spread it evenly over all
    nodes; every node also receives (1 - damping) / N. Iterates until the L1
    change is below ``tol``. Returns (node, rank).
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    probs = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left").checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank")).limit(0)
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    for _ in range(max_iter):
        dangling = ranks.where(F.col("has_out").isNull()).agg(F.sum("rank")).collect()[0][0] or 0.0
        flow = probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("_in")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.select("node", "has_out", F.col("rank").alias("_old"))
            .join(flow.withColumnRenamed("dst", "node"), "node", "left")
            .select("node", "has_out", "_old", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
            .checkpoint(eager=True)
        )
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).collect()[0][0]
        ranks = new.drop("_old")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank still changes by {delta:g} after {max_iter} iterations")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with columns (a, b).

    Alternates two steps until the edges no longer change: every node links its
    larger neighbours to its smallest one, then its smaller neighbours and
    itself. Each component ends as a star around its smallest node; the number
    of rounds grows with the logarithm of the graph's size, also for long paths.
    A node's smallest neighbour is a grouped minimum, so no node's edges have
    to fit into one task. Returns (node, component).
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).where("node is not null").distinct().checkpoint()
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.join(lowest, "u").where("v > u and v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        down = links.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = down.union(lowest.select("u", "m")).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links, nodes["node"] == links["u"], "left").select("node", F.coalesce("v", "node").alias("component"))
