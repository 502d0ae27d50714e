"""The route network: airports as nodes, loaded flights as weighted edges.

The edge list is an aggregation of the loaded records by route, so its size
is bounded by the number of airport pairs no matter how many flights there
are; the iterative algorithms then run over that small edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.operators import graph
from stardepot.plans.flights import FlightWarehouse


def route_edges(loaded: DataFrame) -> DataFrame:
    """src, dst, weight = number of loaded records from src to dst."""
    return loaded.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def route_network_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of airports, each route weighted by its loaded flights."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    ranks = graph.pagerank(route_edges(loaded))
    return ranks.select(F.col("node").alias("airport"), "score")


def hop_distance_from_hub(spark: SparkSession, source_dir: str, hub: str | None = None) -> DataFrame:
    """Fewest legs from a hub to every reachable airport over operated routes."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    # Stored once: the hub and the edges both come from this table of airport pairs.
    routes = loaded.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled") == 0).cast("double").alias("weight")
    ).checkpoint()
    if hub is None:
        departures = routes.groupBy("src").agg(F.sum("flights").alias("flights"))
        source = departures.orderBy(F.col("flights").desc(), "src").limit(1).select(F.col("src").alias("node"))
    else:
        source = spark.createDataFrame([(hub,)], "node string")
    hops = graph.bfs_hops(routes.where("weight > 0").select("src", "dst", "weight"), source)
    return hops.select(F.col("node").alias("airport"), F.col("hops").cast("int"))


def connected_airport_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports grouped by connection in either direction: group id (smallest code) and size."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    comps = graph.connected_components(route_edges(loaded))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("airport"), F.col("component").alias("group_id"), "group_size"
    )
