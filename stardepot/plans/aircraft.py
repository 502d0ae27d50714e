"""What the log of aircraft legs tells: turnaround times, delays passed from leg to leg, and missed connections.

The log (``aircraft_legs``) has full dates and times. An aircraft's legs are
ordered by departure and divided by month, so that an aircraft with a very long
history is not one large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.operators.sequences import carry_forward
from stardepot.plans.flights import table_path

AIRCRAFT_LEGS = "aircraft_legs"
LATE_MINUTES = 15


def _minutes(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000


def flown_legs(legs: DataFrame) -> DataFrame:
    """Legs that a known aircraft departed on, repeated rows once, each with the aircraft's ``previous`` leg."""
    columns = ["origin_airport", "landed_airport", "scheduled_departure_at", "scheduled_arrival_at", "departed_at", "arrived_at"]
    flown = legs.where("aircraft_id is not null and departed_at is not null").select(
        "aircraft_id", F.trunc("departed_at", "month").alias("month"), "leg_id", *columns
    )
    # Copies share aircraft and month, so one shuffle serves to drop them and to order the legs.
    once = flown.repartition("aircraft_id", "month").dropDuplicates(["aircraft_id", "month", "leg_id"])
    return carry_forward(once, "aircraft_id", ["month"], ["departed_at", "leg_id"], F.struct(*columns), "previous")


def turnaround_times(legs: DataFrame) -> DataFrame:
    """Per airport, the time between an aircraft's arrival and its next departure there, nights on the ground included.

    A leg counts with the next one only if that one starts where the first
    landed, and not before it arrived.
    """
    length = _minutes("previous.arrived_at", "departed_at")
    pairs = flown_legs(legs).where("previous.landed_airport = origin_airport").select(F.col("origin_airport").alias("airport"), length.alias("minutes"))
    return pairs.where("minutes >= 0").groupBy("airport").agg(
        F.count("*").alias("turnarounds"), F.avg("minutes").alias("avg_minutes"), F.median("minutes").alias("median_minutes")
    )


def delay_sources(legs: DataFrame) -> DataFrame:
    """Per airport, the late departures that began there and what they cost the aircraft's later legs.

    A late leg is knocked on if the aircraft's previous leg left and arrived
    late too. It belongs to the last late leg before it that wasn't.
    """
    late = lambda start, end: F.coalesce(_minutes(start, end) >= LATE_MINUTES, F.lit(False))
    delay = _minutes("scheduled_departure_at", "departed_at")
    knocked_on = late("previous.scheduled_departure_at", "previous.departed_at") & late("previous.scheduled_arrival_at", "previous.arrived_at")
    late_legs = flown_legs(legs).where(delay >= LATE_MINUTES).select(
        "aircraft_id", "month", "departed_at", "leg_id", "origin_airport", delay.alias("delay"), knocked_on.alias("knocked_on")
    )
    source = F.when(~F.col("knocked_on"), F.col("origin_airport"))
    traced = carry_forward(late_legs, "aircraft_id", ["month"], ["departed_at", "leg_id"], source, "source", own=True)
    return traced.groupBy(F.col("source").alias("airport")).agg(
        F.count_if(~F.col("knocked_on")).alias("sources"),
        F.count_if("knocked_on").alias("knocked_on_legs"),
        F.sum(F.when(F.col("knocked_on"), F.col("delay")).otherwise(0.0)).alias("knocked_on_minutes"),
    )


def aircraft_turnaround_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnarounds per airport with their mean and median minutes."""
    return turnaround_times(spark.read.parquet(table_path(source_dir, AIRCRAFT_LEGS)))


def knock_on_delay_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports where delays begin, with the later legs and minutes they cost."""
    return delay_sources(spark.read.parquet(table_path(source_dir, AIRCRAFT_LEGS)))


def connection_outcomes(legs: DataFrame, shortest: int = 45, longest: int = 180, change: int = 30) -> DataFrame:
    """Per airport, planned connections between two legs and how many of them fail.

    A connection leaves ``shortest`` to ``longest`` minutes after the planned
    arrival, on another aircraft and not back to where the first leg came from.
    It is broken if a leg was cancelled or landed elsewhere, and missed if less
    than ``change`` minutes were left. Legs meet by airport and by slices of time
    as long as the span of connections, so a busy airport is spread over tasks.
    """
    once = legs.dropDuplicates(["leg_id"])
    width = max(1, longest - shortest) * 60_000_000
    slices = lambda minutes: F.floor((F.unix_micros("scheduled_arrival_at") + minutes * 60_000_000) / width)
    first = once.select(
        F.col("destination_airport").alias("airport"), F.explode(F.sequence(slices(shortest), slices(longest))).alias("slice"),
        F.struct("aircraft_id", "origin_airport", "landed_airport", "scheduled_arrival_at", "departed_at", "arrived_at").alias("a"),
    )
    second = once.select(
        F.col("origin_airport").alias("airport"), F.floor(F.unix_micros("scheduled_departure_at") / width).alias("slice"),
        F.struct("aircraft_id", "destination_airport", "scheduled_departure_at", "departed_at").alias("b"),
    )
    fits = _minutes("a.scheduled_arrival_at", "b.scheduled_departure_at").between(shortest, longest)
    same_aircraft = F.coalesce(F.col("a.aircraft_id") == F.col("b.aircraft_id"), F.lit(False))
    pairs = first.join(second, ["airport", "slice"]).where(fits & ~same_aircraft & (F.col("b.destination_airport") != F.col("a.origin_airport")))
    elsewhere = F.coalesce(F.col("a.landed_airport") != F.col("airport"), F.lit(False))
    outcome = (
        F.when(F.col("a.departed_at").isNull() | F.col("b.departed_at").isNull() | elsewhere, "broken")
        .when(F.col("a.landed_airport").isNull() | F.col("a.arrived_at").isNull(), "unclear")
        .when(_minutes("a.arrived_at", "b.departed_at") < change, "missed")
        .otherwise("made")
    )
    return pairs.select("airport", outcome.alias("outcome")).groupBy("airport").agg(
        F.count("*").alias("connections"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("broken", "unclear", "missed", "made")],
    )


def missed_connections_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned connections of every airport by what became of them."""
    return connection_outcomes(spark.read.parquet(table_path(source_dir, AIRCRAFT_LEGS)))
