"""The dashboard extract: the first n warehouse flights with names, as one CSV file.

flight_id numbers the fact in record_id order, so the n smallest flight_ids
are the n loaded records with the smallest record_id. The extract is taken
with an ordered limit (each task keeps its own n best, one task merges them),
numbered 1..n, joined to the carrier and airport names and written as a
single CSV file. Only n rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardepot.plans.flights import FlightWarehouse
from stardepot.sources.csv import read_typed_csv, write_csv
from stardepot.sources.tables import join_path, scratch_dir

EXTRACT_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("airline_name", T.StringType()),
    T.StructField("origin_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("departure_delay", T.DoubleType()),
    T.StructField("arrival_delay", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("air_time", T.DoubleType()),
])

DEFAULT_ROWS = 100_000


def extract(wh: FlightWarehouse, n: int = DEFAULT_ROWS) -> DataFrame:
    """The ``n`` first fact rows with airline and airport names."""
    first = wh.loaded.select(
        "record_id", "airline_code", "origin_airport", "destination_airport",
        "departure_delay", "arrival_delay", "distance", "air_time",
    ).orderBy("record_id").limit(n)
    # At most n rows: the limit is the feature of the extract.
    numbered = first.withColumn("flight_id", F.row_number().over(Window.orderBy("record_id")).cast("long"))
    airlines = wh.sized(wh.dim_airlines.select(F.col("iata_code").alias("airline_code"), "airline_name"), "airlines")
    names = wh.dim_airports.select("iata_code", "airport_name")
    origin = wh.sized(names.select(F.col("iata_code").alias("origin_airport"), F.col("airport_name").alias("_origin_name")), "airports")
    dest = wh.sized(names.select(F.col("iata_code").alias("destination_airport"), F.col("airport_name").alias("_dest_name")), "airports")
    joined = numbered.join(airlines, "airline_code", "left").join(origin, "origin_airport", "left").join(dest, "destination_airport", "left")
    return joined.select(
        "flight_id", "airline_name",
        F.col("_origin_name").alias("origin_airport"), F.col("_dest_name").alias("destination_airport"),
        "departure_delay", "arrival_delay", "distance", "air_time",
    )


def export_extract(wh: FlightWarehouse, path: str, n: int = DEFAULT_ROWS) -> DataFrame:
    """Write the extract as one CSV file under ``path`` and return it as read back."""
    write_csv(extract(wh, n).orderBy("flight_id"), path, single_file=True)
    return read_typed_csv(wh.records.sparkSession, path, EXTRACT_SCHEMA)


def export_flight_extract(spark: SparkSession, source_dir: str, n: int = DEFAULT_ROWS, path: str | None = None) -> DataFrame:
    """Export the first ``n`` warehouse flights with names and return the file's rows."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    target = path or join_path(scratch_dir(spark, "extract"), "flight_analysis_sample")
    return export_extract(wh, target, n)


def published_extract(spark: SparkSession, warehouse_dir: str, n: int = DEFAULT_ROWS) -> DataFrame:
    """The extract from a published warehouse: the ``n`` smallest flight_ids joined to their names.

    The ordered limit runs on the fact first, so the three dimension joins
    (one airline, the airport table in two roles) touch only ``n`` rows.
    """
    from stardepot.sources.tables import read_published

    fact = read_published(spark, warehouse_dir, "fact_flights")
    airlines = read_published(spark, warehouse_dir, "dim_airlines").select("airline_id", "airline_name")
    airports = read_published(spark, warehouse_dir, "dim_airports").select("airport_id", "airport_name")
    first = fact.select(
        "flight_id", "airline_id", "airport_dep_id", "airport_arr_id",
        "departure_delay", "arrival_delay", "distance", "air_time",
    ).orderBy("flight_id").limit(n)
    origin = airports.select(F.col("airport_id").alias("airport_dep_id"), F.col("airport_name").alias("origin_airport"))
    dest = airports.select(F.col("airport_id").alias("airport_arr_id"), F.col("airport_name").alias("destination_airport"))
    joined = first.join(airlines, "airline_id", "left").join(origin, "airport_dep_id", "left").join(dest, "airport_arr_id", "left")
    return joined.select(*EXTRACT_SCHEMA.names)


def export_published(spark: SparkSession, warehouse_dir: str, path: str, n: int = DEFAULT_ROWS) -> DataFrame:
    """Write the published warehouse's extract as one CSV file and return it as read back."""
    write_csv(published_extract(spark, warehouse_dir, n).orderBy("flight_id"), path, single_file=True)
    return read_typed_csv(spark, path, EXTRACT_SCHEMA)
