"""Streaming fact load and its daily KPIs.

Landed records are read as a file stream. Every micro-batch is conformed and
merged into the flight months it touches, exactly as a run of the incremental
load: the smallest record_id per natural key wins, so one that arrives later
replaces the kept row. The kept rows live in month folders, not in streaming
state, so nothing has to expire and a record may be late by any time. A batch
replayed after a failure has its old number and rebuilds the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.functions import calendar as C
from stardepot.operators.clean import mark_unknown
from stardepot.plans.flights import conform_airlines, conform_airports, conform_records, read_sources
from stardepot.plans.incremental import Month, last_commit, loaded_state, merge_run
from stardepot.sources.tables import join_path, scratch_dir
from stardepot.streaming.sinks import read_current, versioned_merge

FLIGHT_RECORDS_GLOB = "flight_records*.parquet"

_KPI_SCHEMA = "year int, month int, day int, flights long, cancelled long, avg_departure_delay double"


def landed_records(spark: SparkSession, landing_dir: str, file_glob: str = FLIGHT_RECORDS_GLOB,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed flight records: Parquet files or folders of part files matching ``file_glob``."""
    reader = spark.readStream.schema(S.FLIGHT_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(join_path(landing_dir, file_glob))


def merge_batch(batch: DataFrame, batch_id: int, state_dir: str) -> set[Month]:
    """Merge one micro-batch of landed records into the month folders; returns the months it touched."""
    run = batch_id + 1
    return merge_run(conform_records(batch), state_dir, run, last_commit(batch.sparkSession, state_dir, before=run))


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "10 seconds"}


def rejected_records(records: DataFrame, carriers: DataFrame, airfields: DataFrame) -> DataFrame:
    """Landed records with an unknown code, and which of their codes are unknown."""
    marked = mark_unknown(conform_records(records), [
        ("airline_code", conform_airlines(carriers), "iata_code", "bad_airline"),
        ("origin_airport", conform_airports(airfields), "iata_code", "bad_origin"),
        ("destination_airport", conform_airports(airfields), "iata_code", "bad_destination"),
    ])
    return marked.where(F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination")).select(
        "record_id", "airline_code", "origin_airport", "destination_airport", "bad_airline", "bad_origin", "bad_destination"
    )


def start_fact_stream(
    records: DataFrame,
    carriers: DataFrame,
    airfields: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the merging fact stream and its rejected-rows side output; returns both queries."""
    state_dir = join_path(out_dir, "state")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, state_dir)

    facts = (
        records.writeStream.foreachBatch(sink)
        .option("checkpointLocation", join_path(checkpoint, "facts")).trigger(**_trigger(available_now)).start()
    )
    rejects = (
        rejected_records(records, carriers, airfields)
        .writeStream.format("parquet").option("path", join_path(out_dir, "rejected"))
        .option("checkpointLocation", join_path(checkpoint, "rejected")).trigger(**_trigger(available_now)).start()
    )
    return facts, rejects


def current_facts(spark: SparkSession, out_dir: str, carriers: DataFrame, airfields: DataFrame) -> DataFrame:
    """The fact rows as of the last processed batch."""
    return loaded_state(spark, join_path(out_dir, "state"), carriers, airfields)


def stream_flight_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the fact stream over every landed record file and return the resulting fact rows."""
    src = read_sources(spark, source_dir)
    work = scratch_dir(spark, "stream-facts")
    queries = start_fact_stream(landed_records(spark, source_dir), src.carriers, src.airfields,
                                join_path(work, "out"), join_path(work, "checkpoint"))
    for q in queries:
        q.awaitTermination()
    return current_facts(spark, join_path(work, "out"), src.carriers, src.airfields)


# -- daily KPIs -------------------------------------------------------------

def start_kpi_stream(
    records: DataFrame,
    carriers: DataFrame,
    airfields: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the stream that keeps per-day KPIs of the deduplicated, valid flights.

    After each batch the days of the months it touched are computed anew and
    replace their old rows in a running table of one row per day.
    """
    spark = records.sparkSession
    state_dir, kpi_dir = join_path(out_dir, "state"), join_path(out_dir, "daily")

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = merge_batch(batch, batch_id, state_dir)
        days = loaded_state(spark, state_dir, carriers, airfields, only=touched).groupBy("year", "month", "day").agg(
            F.count(F.lit(1)).alias("flights"), F.sum("cancelled").alias("cancelled"),
            F.avg("departure_delay").alias("avg_departure_delay"),
        )
        revised = (F.col("year") * 12 + F.col("month")).isin([year * 12 + month for year, month in touched])
        versioned_merge(spark, kpi_dir, batch_id, days, lambda old, new: old.where(~revised).unionByName(new))

    return (
        records.writeStream.foreachBatch(sink)
        .option("checkpointLocation", join_path(checkpoint, "daily")).trigger(**_trigger(available_now)).start()
    )


def current_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per flight date: flights, cancelled and mean departure delay, as of the last batch."""
    return read_current(spark, join_path(out_dir, "daily"), _KPI_SCHEMA).select(
        C.date_from_parts("year", "month", "day").alias("flight_date"), "flights", "cancelled", "avg_departure_delay"
    )


def stream_daily_flight_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the KPI stream over every landed record file and return the per-day KPIs."""
    src = read_sources(spark, source_dir)
    work = scratch_dir(spark, "stream-kpis")
    q = start_kpi_stream(landed_records(spark, source_dir), src.carriers, src.airfields,
                         join_path(work, "out"), join_path(work, "checkpoint"))
    q.awaitTermination()
    return current_kpis(spark, join_path(work, "out"))
