"""Iterative graph algorithms over edge DataFrames: PageRank, BFS hops, components.

Each iteration is a join of the current per-node values with the edges and a
group-by on the target node. Node values are broadcast when the node count
(counted once) is under the broadcast bound, else joined by shuffle. The
lineage is cut with a reliable checkpoint every few iterations, and
convergence is tested with one scalar aggregate at each checkpoint; no edge
or node list is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardepot.operators.joins import DEFAULT_BROADCAST_ROWS
from stardepot.operators.keys import checkpoint_dir


def _maybe_broadcast(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if rows <= max_rows else df


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8, max_iterations: int = 1000) -> DataFrame:
    """Weighted PageRank of ``edges(src, dst, weight)``: node, score (scores sum to 1).

    The scores solve r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N),
    where D is the score held by nodes without outgoing edges. Each step passes
    scores along the edges and shares what is missing to 1 among all nodes.
    The sum thus stays 1, and a well connected network settles in a few steps.
    Iteration stops when no score changes by more than ``tolerance`` of itself.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Nodes and transitions are hash-partitioned the same way (nodes by id,
    # transitions by target), so each step's group-by and join need no shuffle.
    nodes = nodes_of(edges).repartition(parts, "node").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_W"))
    step = edges.join(out_w, "src").select(
        "src", F.col("dst").alias("node"), (damping * F.col("weight") / F.col("_W")).alias("_p")
    ).repartition(parts, "node").checkpoint()
    scores = nodes.withColumn("score", F.lit(1.0 / n))
    for _ in range(max_iterations):
        held = _maybe_broadcast(scores.select(F.col("node").alias("src"), "score"), n)
        passed = step.join(held, "src").groupBy("node").agg(F.sum(F.col("_p") * F.col("score")).alias("_passed"))
        received = scores.withColumnRenamed("score", "_before").join(passed, "node", "left").select(
            "node", "_before", F.coalesce("_passed", F.lit(0.0)).alias("_passed")
        ).checkpoint()
        share = F.lit((1.0 - received.agg(F.sum("_passed")).first()[0]) / n)
        score = F.col("_passed") + share
        scores = received.select("node", score.alias("score"))
        if received.agg(F.max(F.abs(score - F.col("_before")) / score)).first()[0] < tolerance:
            return scores
    raise RuntimeError(f"scores still changed after {max_iterations} iterations")


def bfs_hops(edges: DataFrame, source: DataFrame, max_iterations: int = 100_000) -> DataFrame:
    """Fewest edges from the node in ``source(node)`` to each reachable node: node, hops."""
    checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").distinct().checkpoint()
    visited = source.select("node", F.lit(0).alias("hops")).checkpoint()
    frontier = visited
    for depth in range(1, max_iterations + 1):
        reached = frontier.join(links, frontier["node"] == links["src"]).select(F.col("dst").alias("node")).distinct()
        new = reached.join(visited, "node", "left_anti").withColumn("hops", F.lit(depth)).checkpoint()
        if new.isEmpty():
            break
        visited = visited.unionByName(new).checkpoint()
        frontier = new
    else:
        raise RuntimeError(f"nodes were still being reached after {max_iterations} steps")
    return visited


def connected_components(edges: DataFrame, max_iterations: int = 100_000) -> DataFrame:
    """Undirected components of ``edges(src, dst)``: node, component (the smallest node id in it).

    Each node repeatedly takes the smallest label among itself and its
    neighbours; after as many rounds as the component's diameter the label
    is the component's smallest node.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes_of(edges).select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_iterations):
        offered = links.join(labels, links["src"] == labels["node"]).groupBy("dst").agg(F.min("label").alias("_offer"))
        updated = labels.join(offered, labels["node"] == offered["dst"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_offer"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = updated.alias("a").join(labels.alias("b"), "node").where(F.col("a.label") != F.col("b.label"))
        labels = updated
        if changed.isEmpty():
            break
    else:
        raise RuntimeError(f"labels still changed after {max_iterations} rounds")
    return labels.withColumnRenamed("label", "component")
