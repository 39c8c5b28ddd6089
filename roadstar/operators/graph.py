"""Graph algorithms as iterated DataFrame joins and aggregates.

Vertices and edges stay distributed; each round is a join plus an aggregate,
and the state is materialised with a reliable checkpoint every round so that
lineage stays short and a lost executor only costs the current round.  Only a
per-round scalar (how many labels changed, how much rank moved) reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.session import cut_lineage


def undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Both directions of every edge with two non-NULL ends, as distinct (a, b)."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(adj: DataFrame) -> DataFrame:
    """Label every vertex of ``adj`` (a, b) with the smallest vertex of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and never leave the component, so at the
    fixed point every edge joins equal labels, namely the component minimum.
    Returns (vertex, component).
    """
    adj = cut_lineage(adj)
    labels = cut_lineage(adj.groupBy("a").agg(F.min(F.least("a", "b")).alias("label")))
    while True:
        seen = adj.join(labels.select(F.col("a").alias("b"), F.col("label").alias("nl")), "b")
        hooked = (
            labels.join(seen.groupBy("a").agg(F.min("nl").alias("nl")), "a", "left")
            .select("a", F.least("label", F.coalesce("nl", "label")).alias("label"))
        )
        parent = hooked.select(F.col("a").alias("label"), F.col("label").alias("pl"))
        jumped = hooked.join(parent, "label", "left").select(
            "a", F.least("label", F.coalesce("pl", "label")).alias("label"))
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "a")
            .where(F.col("label") != F.col("old")).count()
        )
        labels = jumped
        if changed == 0:
            return labels.select(F.col("a").alias("vertex"), F.col("label").alias("component"))


def bfs_hops(adj: DataFrame, source: str) -> DataFrame:
    """Fewest edges from ``source`` to every vertex reachable in ``adj`` (a, b).

    Frontier expansion: each round joins the frontier to its neighbours and
    keeps those not reached before.  Returns (vertex, hops).
    """
    adj = cut_lineage(adj.where(F.col("a") != F.col("b")))
    spark = adj.sparkSession
    reached = cut_lineage(spark.createDataFrame([(source, 0)], "vertex string, hops int"))
    frontier, depth = reached, 0
    while True:
        depth += 1
        nxt = (
            frontier.join(adj, frontier["vertex"] == adj["a"]).select(F.col("b").alias("vertex"))
            .distinct()
            .join(reached, "vertex", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-12) -> DataFrame:
    """PageRank of a directed graph with dangling mass spread over all vertices.

    ``rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/out(u) + dangling/N)``,
    iterated from the uniform vector until the L1 change falls below ``tol``, or
    stops falling because only rounding is left.
    Returns (vertex, rank); ranks sum to 1.
    """
    e = cut_lineage(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct())
    vertices = cut_lineage(
        e.select(F.col("u").alias("vertex")).unionByName(e.select(F.col("v").alias("vertex"))).distinct())
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(None).cast("double"))
    out_deg = e.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    weighted = cut_lineage(e.join(out_deg, "u").select("u", "v", (1.0 / F.col("deg")).alias("w")))
    flagged = cut_lineage(
        vertices.join(out_deg.select(F.col("u").alias("vertex"), F.lit(False).alias("_has_out")),
                      "vertex", "left")
        .select("vertex", F.col("_has_out").isNull().alias("dangling")))
    ranks = cut_lineage(flagged.withColumn("rank", F.lit(1.0 / n)))
    lost = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    last_change = float("inf")
    while True:
        inflow = (
            weighted.join(ranks.select(F.col("vertex").alias("u"), "rank"), "u")
            .groupBy("v").agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * lost / n
        new = flagged.join(inflow.withColumnRenamed("v", "vertex"), "vertex", "left").select(
            "vertex", "dangling", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
        new = cut_lineage(new)
        # One pass gives both the change and the dangling mass for the next round.
        stats = new.join(ranks.select("vertex", F.col("rank").alias("old")), "vertex").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("lost"),
        ).first()
        ranks, lost = new, stats["lost"] or 0.0
        if stats["delta"] < tol or stats["delta"] >= last_change:
            break
        last_change = stats["delta"]
    return ranks.select("vertex", "rank")
