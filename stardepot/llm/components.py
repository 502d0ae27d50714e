"""Connected components of a graph too large for one machine, by repeated contraction.

In each round every node joins its smallest neighbour, and the edges are
redrawn between the nodes joined. Even rounds compare ids, which settles stars
around a smallest node at once; odd rounds compare hashes, which halves chains
however their ids are ordered. Before that, each task replaces the edges it
holds by stars around their smallest nodes. Edges vanish within a few rounds.
Each round is a partial aggregation and two joins; no group is gathered in one
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardepot.llm.shared import record_batch, stored


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each node to the smallest one it reaches by the edges in ``batches``."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    yield record_batch(((node, top(node)) for node in list(above) if top(node) != node), src=pa.int64(), dst=pa.int64())


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest id reachable) of every node of ``edges(src, dst)`` that has a neighbour.

    Edges have no direction; repeated ones, loops and edges with a null end change nothing.
    """
    edges = edges.selectExpr("cast(src as long) as src", "cast(dst as long) as dst").where("src <> dst")
    left = stored(edges.mapInArrow(stars, edges.schema).distinct())
    labels, round_ = None, 0
    while not left.isEmpty():
        both = left.select(F.col("src").alias("node"), F.col("dst").alias("other")).union(left.select("dst", "src"))
        rank = F.lit(0) if round_ % 2 == 0 else F.xxhash64("id", F.lit(round_))
        ranked = both.select("node", F.col("other").alias("id")).union(both.select("node", "node")).withColumn("rank", rank)
        joined = stored(ranked.groupBy("node").agg(F.min(F.struct("rank", "id"))["id"].alias("to")))
        if labels is None:
            labels = joined
        else:
            moved = joined.select(F.col("node").alias("to"), F.col("to").alias("next"))
            labels = labels.join(moved, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        redrawn = (
            left.join(joined.toDF("src", "a"), "src")
            .join(joined.toDF("dst", "b"), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .where("src <> dst")
        )
        left = stored(redrawn.mapInArrow(stars, edges.schema).distinct())
        round_ += 1
    if labels is None:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    least = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(least, "to").select("node", "component")
