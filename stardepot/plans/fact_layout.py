"""The fact stored once, so that a filter on date, airport, airline or cancellation reads a part of it.

Each filter column is cut into a few ranges of like size. Rows that fall into the
same ranges of all columns make a *part*, a folder of its own. Cancelled flights
are few; they lie apart and are divided by date only. A small catalogue holds the
range of keys in each part, by which a reader leaves out those that can't match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stardepot import schema as S
from stardepot.functions import calendar as C
from stardepot.plans.flights import FlightWarehouse
from stardepot.sources.tables import join_path, scratch_dir, write_table

#: Filter name and the fact key behind it.
FILTER_KEYS = {"date": "date_id", "origin": "airport_dep_id", "destination": "airport_arr_id", "airline": "airline_id", "cancelled": "cancelled"}
RANGED = ("date_id", "airport_dep_id", "airport_arr_id", "airline_id")
PART_ROWS = 2_000_000  # per part of a large fact, about 60 MB
FEWEST_RANGES, MOST_RANGES = 3, 16  # per column


def write_filter_layout(fact: DataFrame, path: str) -> None:
    """Store ``fact`` in parts under ``path``, with the catalogue beside it."""
    rows = fact.count()
    ranges = min(MOST_RANGES, max(FEWEST_RANGES, round((rows / PART_ROWS) ** (1 / len(RANGED)))))
    bounds = fact.approxQuantile(list(RANGED), [i / ranges for i in range(1, ranges)], 0.005) if rows else [[]] * len(RANGED)

    def place(column: str, cuts: list[float]) -> Column:
        """Number of the range that a row's key falls into."""
        number = sum((F.when(F.col(column) > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
        return number if column == "date_id" else F.when(F.col("cancelled") == 1, 0).otherwise(number)

    part = F.concat_ws("-", "cancelled", *[place(column, cuts) for column, cuts in zip(RANGED, bounds)])
    write_table(fact.select(*S.FACT_COLUMNS, part.alias("part")), join_path(path, "fact"), partition_by=["part"], sort_by=["flight_id"])
    ends = [f(key).alias(f"{end}_{key}") for key in FILTER_KEYS.values() for f, end in ((F.min, "min"), (F.max, "max"))]
    stored = read_layout(fact.sparkSession, path)
    stored.groupBy("part").agg(F.count("*").alias("rows"), *ends).coalesce(1).write.mode("overwrite").parquet(join_path(path, "parts"))


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """All fact rows of a layout, with the ``part`` each lies in."""
    return spark.read.schema(StructType([*S.FACT_SCHEMA.fields, StructField("part", StringType())])).parquet(join_path(path, "fact"))


def read_where(spark: SparkSession, path: str, filter_name: str, key: int) -> DataFrame:
    """Fact rows whose ``filter_name`` has ``key``; parts that can't hold it are not read."""
    column = FILTER_KEYS[filter_name]
    held = spark.read.parquet(join_path(path, "parts")).where(F.lit(key).between(F.col(f"min_{column}"), F.col(f"max_{column}")))
    parts = [row["part"] for row in held.select("part").collect()]  # a few of the parts, whose number is bounded
    return read_layout(spark, path).where(F.col("part").isin(parts) & (F.col(column) == key)).select(*S.FACT_COLUMNS)


def rows_read(spark: SparkSession, path: str) -> DataFrame:
    """For each filter and key with fact rows: ``flights`` and the ``rows_read`` to find them."""
    parts, fact = spark.read.parquet(join_path(path, "parts")), read_layout(spark, path)
    names = F.array(*[F.struct(F.lit(name).alias("filter_name"), F.col(key).cast("int").alias("key")) for name, key in FILTER_KEYS.items()])
    flights = fact.select(F.explode(names).alias("f")).groupBy("f.filter_name", "f.key").agg(F.count("*").alias("flights"))
    spans = F.array(*[
        F.struct(F.lit(name).alias("filter_name"), F.sequence(F.col(f"min_{key}").cast("int"), F.col(f"max_{key}").cast("int")).alias("keys"))
        for name, key in FILTER_KEYS.items()
    ])
    reach = parts.select("rows", F.explode(spans).alias("s")).select("rows", "s.filter_name", F.explode("s.keys").alias("key"))
    return flights.join(reach.groupBy("filter_name", "key").agg(F.sum("rows").alias("rows_read")), ["filter_name", "key"])


def fact_filter_layout(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store the fact in parts; returns how many rows a filter on each single date, airport, airline or flag reads."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    path = target_dir or scratch_dir(spark, "fact-layout")
    write_filter_layout(wh.fact, path)
    date = F.date_format(C.date_from_parts("year", "month", "day"), "yyyy-MM-dd")
    airports = wh.dim_airports.select(F.col("airport_id").alias("key"), F.col("iata_code").alias("member"))
    members = (
        wh.dim_date.select(F.lit("date").alias("filter_name"), F.col("date_id").alias("key"), date.alias("member"))
        .union(airports.select(F.lit("origin"), "key", "member"))
        .union(airports.select(F.lit("destination"), "key", "member"))
        .union(wh.dim_airlines.select(F.lit("airline"), "airline_id", "iata_code"))
        .union(spark.range(2).select(F.lit("cancelled"), F.col("id").cast("int"), F.col("id").cast("string")))
    )
    return rows_read(spark, path).join(members, ["filter_name", "key"]).select("filter_name", "member", "flights", "rows_read")
