"""Analyses over the loaded records beyond the star schema's grain.

Routes, aircraft, hours, causes and reasons are columns the star schema
prunes away, so these read the loaded records (one per fact row). Each
aggregates first; windows run only over the aggregated, bounded results
(days, months, routes per carrier), never over raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot.functions import calendar as C
from stardepot.functions import measures as M
from stardepot.functions.numeric import ratio
from stardepot.operators.sequences import longest_runs
from stardepot.plans.flights import FlightWarehouse


def _loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightWarehouse.from_dir(spark, source_dir).loaded


def route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordered route: flights, mean delays, cancellations and mean distance."""
    loaded = _loaded(spark, source_dir)
    agg = loaded.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.sum("cancelled").cast("long").alias("cancelled"),
        F.avg("distance").alias("avg_distance"),
    )
    return agg.select(
        "origin_airport", "destination_airport", "flights", "avg_departure_delay", "avg_arrival_delay",
        "cancelled", ratio("cancelled", "flights").alias("cancellation_rate"), "avg_distance",
    )


def top_routes_per_airline(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Each carrier's ``k`` busiest routes."""
    loaded = _loaded(spark, source_dir)
    per = loaded.groupBy("airline_code", "origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).cast("long").alias("flights")
    )
    w = Window.partitionBy("airline_code").orderBy(F.col("flights").desc(), "origin_airport", "destination_airport")
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("airline_code", "rank", "origin_airport", "destination_airport", "flights")


def airport_traffic_both_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals, movements and cancelled departures of every listed airport."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    roles = wh.loaded.select(F.explode(F.array(
        F.struct(F.col("origin_airport").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr"), F.col("cancelled").alias("cx")),
        F.struct(F.col("destination_airport").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr"), F.lit(0).alias("cx")),
    )).alias("r")).select("r.*")
    agg = roles.groupBy("code").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"),
        F.sum("cx").cast("long").alias("cancelled_departures"),
    )
    airports = wh.dim_airports.select("iata_code", "airport_name")
    joined = airports.join(wh.sized(agg, "airports"), airports["iata_code"] == agg["code"], "left")
    dep = F.coalesce("departures", F.lit(0)).cast("long")
    arr = F.coalesce("arrivals", F.lit(0)).cast("long")
    return joined.select(
        "iata_code", "airport_name", dep.alias("departures"), arr.alias("arrivals"), (dep + arr).alias("movements"),
        F.coalesce("cancelled_departures", F.lit(0)).cast("long").alias("cancelled_departures"),
    )


def state_to_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, mean arrival delay and cancellation rate between origin and destination states."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    per_route = wh.loaded.groupBy("origin_airport", "destination_airport").agg(
        *M.partial_aggs(["arrival_delay"])
    )
    geo = wh.dim_airports.select("iata_code", "country", "state")
    o = wh.sized(geo.select(F.col("iata_code").alias("origin_airport"), F.col("country").alias("origin_country"), F.col("state").alias("origin_state")), "airports")
    d = wh.sized(geo.select(F.col("iata_code").alias("destination_airport"), F.col("country").alias("destination_country"), F.col("state").alias("destination_state")), "airports")
    placed = per_route.join(o, "origin_airport").join(d, "destination_airport")
    keys = ["origin_country", "origin_state", "destination_country", "destination_state"]
    agg = placed.groupBy(*keys).agg(*M.merge_aggs(["arrival_delay"]))
    return agg.select(*keys, "flights", ratio("sum_arrival_delay", "n_arrival_delay").alias("avg_arrival_delay"),
                      ratio("cancelled", "flights").alias("cancellation_rate"))


def airline_weekday_delay_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean departure delay per carrier (rows) and day of the week (columns mon..sun)."""
    loaded = _loaded(spark, source_dir)
    cells = [F.avg(F.when(F.col("day_of_week") == i + 1, F.col("departure_delay"))).alias(name)
             for i, name in enumerate(C.SHORT_DAY_NAMES)]
    return loaded.groupBy("airline_code").agg(*cells)


def monthly_airline_delay_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers ranked within each month by mean departure delay, worst first."""
    loaded = _loaded(spark, source_dir)
    per = loaded.groupBy("year", "month", "airline_code").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
    ).where(F.col("avg_departure_delay").isNotNull())
    w = Window.partitionBy("year", "month").orderBy(F.col("avg_departure_delay").desc())
    return per.withColumn("delay_rank", F.rank().over(w).cast("int"))


def year_over_year_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's flights and cancellation rate beside the same month a year earlier."""
    loaded = _loaded(spark, source_dir)
    m = loaded.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("flights"), F.sum("cancelled").alias("_cx")
    )
    prior = m.select((F.col("year") + 1).alias("year"), "month", F.col("flights").alias("prior_flights"))
    out = m.join(prior, ["year", "month"], "left")
    return out.select(
        "year", "month", "flights", ratio("_cx", "flights").alias("cancellation_rate"), "prior_flights",
        ratio(F.col("flights") - F.col("prior_flights"), "prior_flights").alias("flights_change"),
    )


def daily(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.sum("departure_delay").alias("_sum"),
        F.count("departure_delay").alias("_n"),
    ).withColumn("flight_date", C.date_from_parts("year", "month", "day"))


def cumulative_daily_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights per day and the running total since the start of the year."""
    d = daily(_loaded(spark, source_dir))
    w = Window.partitionBy("year").orderBy("flight_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select("flight_date", "flights", F.sum("flights").over(w).cast("long").alias("year_to_date"))


def moving_average_daily_delay(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Daily mean departure delay and its trailing ``days``-day mean (every flight weighs the same)."""
    d = daily(_loaded(spark, source_dir)).select("flight_date", "_sum", "_n")
    # Each day's parts count toward itself and the following days - 1 days.
    spread = d.select(
        "flight_date", "_sum", "_n", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_shift")
    ).select(
        F.date_add("flight_date", F.col("_shift")).alias("flight_date"), "_sum", "_n"
    ).groupBy("flight_date").agg(F.sum("_sum").alias("_wsum"), F.sum("_n").alias("_wn"))
    out = d.join(spread, "flight_date")
    return out.select("flight_date", ratio("_sum", "_n").alias("daily_avg"), ratio("_wsum", "_wn").alias("avg_7d"))


def cancellation_reasons_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled loaded flights per month and reason, and each reason's share of the month."""
    loaded = _loaded(spark, source_dir)
    per = loaded.where(F.col("cancelled") == 1).groupBy("year", "month", "cancellation_reason").agg(
        F.count(F.lit(1)).cast("long").alias("cancellations")
    )
    w = Window.partitionBy("year", "month")
    return per.withColumn("share", ratio(F.col("cancellations"), F.sum("cancellations").over(w)))


def delay_cause_minutes_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay minutes per carrier split by the five reported causes, over operated flights."""
    loaded = _loaded(spark, source_dir).where(F.col("cancelled") == 0)
    causes = [("air_system_delay", "air_system_minutes"), ("security_delay", "security_minutes"),
              ("airline_delay", "airline_minutes"), ("late_aircraft_delay", "late_aircraft_minutes"),
              ("weather_delay", "weather_minutes")]
    return loaded.groupBy("airline_code").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.count("air_system_delay").cast("long").alias("flights_with_causes"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for c, name in causes],
    )


def hourly_departure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, mean departure delay and cancellation rate by scheduled departure hour."""
    loaded = _loaded(spark, source_dir).where(F.col("scheduled_departure").isNotNull())
    hour = F.expr("CAST((scheduled_departure div 100) % 24 AS INT)")
    agg = loaded.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.sum("cancelled").alias("_cx"),
    )
    return agg.select("hour", "flights", "avg_departure_delay", ratio("_cx", "flights").alias("cancellation_rate"))


def taxi_times_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean taxi-out as origin and taxi-in as destination, per airport."""
    loaded = _loaded(spark, source_dir)
    roles = loaded.select(F.explode(F.array(
        F.struct(F.col("origin_airport").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                 F.col("taxi_out").alias("out"), F.lit(None).cast("double").alias("inn")),
        F.struct(F.col("destination_airport").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                 F.lit(None).cast("double").alias("out"), F.col("taxi_in").alias("inn")),
    )).alias("r")).select("r.*")
    return roles.groupBy("airport").agg(
        F.sum("dep").cast("long").alias("departures"), F.avg("out").alias("avg_taxi_out"),
        F.sum("arr").cast("long").alias("arrivals"), F.avg("inn").alias("avg_taxi_in"),
    )


def aircraft_daily_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per aircraft and day: legs, airports touched, first scheduled departure and carriers."""
    loaded = _loaded(spark, source_dir).where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull())
    # A group's sets of codes are bounded by the airport and carrier lists, and every leg stays one row.
    airports = F.array_union(F.collect_set("origin_airport"), F.collect_set("destination_airport"))
    return loaded.groupBy("tail_number", C.date_from_parts("year", "month", "day").alias("flight_date")).agg(
        F.count("*").alias("legs"),
        F.size(airports).cast("long").alias("airports"),
        F.min("scheduled_departure").alias("first_departure"),
        F.size(F.collect_set("airline_code")).cast("long").alias("carriers"),
    )


def late_departure_streaks(spark: SparkSession, source_dir: str, minutes_late: float = 15.0) -> DataFrame:
    """Per aircraft: legs, late legs and the longest run of consecutive late departures."""
    loaded = _loaded(spark, source_dir).where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull())
    late = F.coalesce(F.col("departure_delay") >= minutes_late, F.lit(False))
    runs = longest_runs(
        loaded.withColumn("_date", C.date_from_parts("year", "month", "day")),
        "tail_number", ["_date"], ["scheduled_departure", "record_id"], late,
    )
    return runs.select("tail_number", F.col("events").alias("legs"), F.col("flagged_events").alias("late_legs"),
                       F.col("longest_run").alias("longest_streak"))


def airports_without_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed airports no loaded flight departs from or arrives at."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    used = wh.loaded.select(F.explode(F.array("origin_airport", "destination_airport")).alias("iata_code")).distinct()
    idle = wh.dim_airports.join(used, "iata_code", "left_anti")
    return idle.select("iata_code", "airport_name",
                       (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_coordinates"))


def unused_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed carriers with no loaded flight, and how many raw records carry their code."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    used = wh.loaded.select(F.col("airline_code").alias("iata_code")).distinct()
    idle = wh.dim_airlines.join(used, "iata_code", "left_anti")
    raw = wh.conformed.groupBy(F.col("airline_code").alias("iata_code")).agg(F.count(F.lit(1)).alias("raw_records"))
    out = idle.join(raw, "iata_code", "left")
    return out.select("iata_code", "airline_name", F.coalesce("raw_records", F.lit(0)).cast("long").alias("raw_records"))


def airline_share_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's share of loaded flights per quarter."""
    loaded = _loaded(spark, source_dir)
    per = loaded.groupBy("year", C.quarter_of_month("month").alias("quarter"), "airline_code").agg(
        F.count(F.lit(1)).cast("long").alias("flights")
    )
    w = Window.partitionBy("year", "quarter")
    return per.withColumn("share", ratio(F.col("flights"), F.sum("flights").over(w)))


def diverted_flights_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded and diverted flights per planned destination with any diversion."""
    loaded = _loaded(spark, source_dir)
    agg = loaded.groupBy("destination_airport").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.count_if(F.col("diverted") == 1).cast("long").alias("diverted"),
    ).where(F.col("diverted") > 0)
    return agg.withColumn("diversion_rate", ratio("diverted", "flights"))


def airport_on_time_ranking(spark: SparkSession, source_dir: str, minutes_late: float = 15.0) -> DataFrame:
    """Per flight month, departure airports ranked by their share of on-time departures.

    Over operated loaded flights (cancelled = 0) with a departure delay: a
    departure is on time when it left less than ``minutes_late`` minutes
    late. Ranked within (year, month) by on-time share, best first; equal
    shares share a rank.
    """
    loaded = _loaded(spark, source_dir).where((F.col("cancelled") == 0) & F.col("departure_delay").isNotNull())
    per = loaded.groupBy("year", "month", "origin_airport").agg(
        F.count(F.lit(1)).cast("long").alias("departures"),
        F.count_if(F.col("departure_delay") < minutes_late).cast("long").alias("on_time"),
    ).withColumn("on_time_share", ratio("on_time", "departures"))
    # One row per airport and month: bounded by the airport list and the calendar.
    w = Window.partitionBy("year", "month").orderBy(F.col("on_time_share").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def airline_on_time_arrivals_by_month(spark: SparkSession, source_dir: str, minutes_late: float = 15.0) -> DataFrame:
    """Per carrier and flight month: operated, undiverted arrivals and the share less than 15 minutes late.

    Diverted flights are left out, because their missing arrival delay is
    filled with 0 and would count as on time; cancelled flights never arrive.
    """
    arrived = _loaded(spark, source_dir).where(
        (F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arrival_delay").isNotNull()
    )
    per = arrived.groupBy("year", "month", "airline_code").agg(
        F.count(F.lit(1)).cast("long").alias("arrivals"),
        F.count_if(F.col("arrival_delay") < minutes_late).cast("long").alias("on_time"),
    )
    return per.withColumn("on_time_share", ratio("on_time", "arrivals"))


# Departure delay bands in minutes, as (label, lower bound inclusive); the last band is open-ended.
DELAY_BANDS = (("early", None), ("0-14", 0), ("15-59", 15), ("60-179", 60), ("180+", 180))


def departure_delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: departures in each delay band and the band's share of the carrier's departures."""
    loaded = _loaded(spark, source_dir).where(F.col("departure_delay").isNotNull())
    band = order = None
    # Highest lower bound first, so each delay takes the first band it reaches.
    for i, (label, low) in reversed(list(enumerate(DELAY_BANDS))):
        if low is None:
            band, order = band.otherwise(F.lit(label)), order.otherwise(F.lit(i + 1))
        elif band is None:
            band = F.when(F.col("departure_delay") >= low, F.lit(label))
            order = F.when(F.col("departure_delay") >= low, F.lit(i + 1))
        else:
            band = band.when(F.col("departure_delay") >= low, F.lit(label))
            order = order.when(F.col("departure_delay") >= low, F.lit(i + 1))
    per = loaded.groupBy("airline_code", band.alias("band"), order.alias("band_order")).agg(
        F.count(F.lit(1)).cast("long").alias("departures")
    )
    # Window over one carrier's bands: at most five rows.
    w = Window.partitionBy("airline_code")
    return per.select("airline_code", "band", F.col("band_order").cast("int"), "departures",
                      ratio(F.col("departures"), F.sum("departures").over(w)).alias("share"))


def route_delay_by_hour(spark: SparkSession, source_dir: str, minutes_late: float = 15.0) -> DataFrame:
    """Per route and scheduled departure hour: operated flights, mean delays and the share leaving late.

    Finds systematically late slots. Over loaded records with cancelled = 0
    and a scheduled departure; hour = (scheduled_departure div 100) mod 24;
    a departure is late when its delay is at least ``minutes_late`` minutes.
    """
    loaded = _loaded(spark, source_dir).where((F.col("cancelled") == 0) & F.col("scheduled_departure").isNotNull())
    hour = F.expr("CAST((scheduled_departure div 100) % 24 AS INT)")
    agg = loaded.groupBy("origin_airport", "destination_airport", hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.count_if(F.col("departure_delay") >= minutes_late).alias("_late"),
    )
    return agg.select("origin_airport", "destination_airport", "hour", "flights", "avg_departure_delay",
                      "avg_arrival_delay", ratio("_late", "flights").alias("late_share"))
