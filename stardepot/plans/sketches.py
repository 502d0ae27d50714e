"""Approximate distinct counts and quantiles over the loaded records.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles). Each task builds a small sketch of
its rows and only the sketches are shuffled, so the cost does not depend on
how many rows share a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.plans.flights import FlightWarehouse

# Relative standard deviation of the distinct-count sketches (1%), well inside
# a 5% error allowance.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightWarehouse.from_dir(spark, source_dir).loaded


def delay_quantiles(loaded: DataFrame) -> DataFrame:
    q = F.percentile_approx("departure_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = loaded.where(F.col("departure_delay").isNotNull()).groupBy("airline_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_values"), q.alias("_q")
    )
    return agg.select("airline_code", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_delay_quantiles_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per carrier."""
    return delay_quantiles(_loaded(spark, source_dir))


def approx_distinct_tails_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct aircraft per carrier."""
    loaded = _loaded(spark, source_dir).where(F.col("tail_number").isNotNull())
    return loaded.groupBy("airline_code").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.approx_count_distinct("tail_number", DISTINCT_RSD).cast("double").alias("approx_tails"),
    )


def approx_median_taxi_out_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median taxi-out time per departure airport."""
    loaded = _loaded(spark, source_dir).where(F.col("taxi_out").isNotNull())
    return loaded.groupBy("origin_airport").agg(
        F.count(F.lit(1)).cast("long").alias("n_values"),
        F.percentile_approx("taxi_out", 0.5, QUANTILE_ACCURACY).alias("median_taxi_out"),
    )


def approx_distinct_routes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct routes flown per month."""
    loaded = _loaded(spark, source_dir)
    return loaded.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.approx_count_distinct(F.struct("origin_airport", "destination_airport"), DISTINCT_RSD)
        .cast("double").alias("approx_routes"),
    )
