"""Declared schemas of the flight warehouse tables.

Types are fixed here and never inferred: staging reads strings by header and
casts them to these types, and the integrity rules use the length limits.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Natural key of a flight record: one reported flight leg.
FLIGHT_KEY = (
    "year",
    "month",
    "day",
    "airline_code",
    "flight_number",
    "origin_airport",
    "destination_airport",
)

# The 31 source columns of a flight record, in source order, with their types.
FLIGHT_SOURCE_COLUMNS = (
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("airline_code", T.StringType()),
    ("flight_number", T.IntegerType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_departure", T.IntegerType()),
    ("departure_time", T.DoubleType()),
    ("departure_delay", T.DoubleType()),
    ("taxi_out", T.DoubleType()),
    ("wheels_off", T.DoubleType()),
    ("scheduled_time", T.DoubleType()),
    ("elapsed_time", T.DoubleType()),
    ("air_time", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("wheels_on", T.DoubleType()),
    ("taxi_in", T.DoubleType()),
    ("scheduled_arrival", T.IntegerType()),
    ("arrival_time", T.DoubleType()),
    ("arrival_delay", T.DoubleType()),
    ("diverted", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.DoubleType()),
    ("security_delay", T.DoubleType()),
    ("airline_delay", T.DoubleType()),
    ("late_aircraft_delay", T.DoubleType()),
    ("weather_delay", T.DoubleType()),
)

# Landing columns that precede the source columns in a landed flight record.
LANDING_COLUMNS = (
    ("record_id", T.LongType()),
    ("received_at", T.TimestampType()),
)


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


FLIGHT_RECORD_SCHEMA = struct(LANDING_COLUMNS + FLIGHT_SOURCE_COLUMNS)
FLIGHT_SOURCE_NAMES = tuple(name for name, _ in FLIGHT_SOURCE_COLUMNS)
FLIGHT_RECORD_NAMES = tuple(FLIGHT_RECORD_SCHEMA.names)

AIRLINE_SCHEMA = struct((("iata_code", T.StringType()), ("airline_name", T.StringType())))

AIRPORT_SCHEMA = struct(
    (
        ("iata_code", T.StringType()),
        ("airport_name", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("country", T.StringType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
    )
)

DIM_DATE_SCHEMA = struct(
    (
        ("date_id", T.IntegerType()),
        ("year", T.IntegerType()),
        ("quarter", T.IntegerType()),
        ("month", T.IntegerType()),
        ("month_name", T.StringType()),
        ("week", T.IntegerType()),
        ("day", T.IntegerType()),
        ("day_of_week", T.IntegerType()),
        ("day_name", T.StringType()),
        ("is_weekend", T.BooleanType()),
    )
)

# Measures carried by the fact, in fact column order.
FACT_MEASURES = (
    "departure_delay",
    "arrival_delay",
    "distance",
    "air_time",
    "weather_delay",
    "airline_delay",
)

# Measures that are filled with 0 on operated (not cancelled) flights.
FILLED_ON_OPERATED = (
    "departure_delay",
    "arrival_delay",
    "air_time",
    "weather_delay",
    "airline_delay",
)

FACT_COLUMNS = (
    "flight_id",
    "date_id",
    "airport_dep_id",
    "airport_arr_id",
    "airline_id",
    *FACT_MEASURES,
    "cancelled",
    "nb_vols",
)

FACT_SCHEMA = struct(
    tuple(
        (name, T.LongType() if name == "flight_id" else T.DoubleType() if name in FACT_MEASURES else T.IntegerType())
        for name in FACT_COLUMNS
    )
)

# Maximum string lengths, in characters, declared for the staging and
# warehouse tables (VARCHAR limits).
MAX_LENGTHS = {
    "iata_code": 5,
    "airline_code": 5,
    "origin_airport": 5,
    "destination_airport": 5,
    "tail_number": 10,
    "cancellation_reason": 1,
    "airline_name": 100,
    "airport_name": 150,
    "city": 100,
    "state": 50,
    "country": 50,
    "month_name": 10,
    "day_name": 10,
}
