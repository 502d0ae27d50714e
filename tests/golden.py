"""A small hand-written flight data set with one row per cleaning rule.

All carriers, airports and flights here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from stardepot import schema as S

CARRIERS = [("AA", "Alpha Air"), ("BB", "Beta Air, Inc."), ("CC", "Idle Air")]

AIRFIELDS = [
    ("AAA", "North Field", "Springfield", "IL", "USA", 39.8, -89.6),
    ("BBB", 'South "Hub" Field ', "Springfield", "MO", "USA", 37.2, -93.4),
    ("CCC", "Unmapped Field", "Lakeside", "MO", "USA", None, None),
]

_T0 = dt.datetime(2016, 2, 1, 12, 0, 0)


def record(rid, y, m, d, dow, airline, number, origin, dest, dep=None, arr=None, air=None, dist=None,
           div=0, cx=0, weather=None, airline_delay=None, taxi_out=None, reason=None, tail="N1", sched=900,
           landed_days=1):
    row = {name: None for name in S.FLIGHT_RECORD_NAMES}
    row.update(
        record_id=rid, received_at=dt.datetime(y, m, d, 23, 0) + dt.timedelta(days=landed_days),
        year=y, month=m, day=d, day_of_week=dow, airline_code=airline, flight_number=number, tail_number=tail,
        origin_airport=origin, destination_airport=dest, scheduled_departure=sched, departure_delay=dep,
        arrival_delay=arr, air_time=air, distance=dist, diverted=div, cancelled=cx, weather_delay=weather,
        airline_delay=airline_delay, taxi_out=taxi_out, cancellation_reason=reason,
    )
    return tuple(row[name] for name in S.FLIGHT_RECORD_NAMES)


RECORDS = [
    record(1, 2015, 1, 1, 4, "AA", 1, "AAA", "BBB", dep=-5.0, arr=-10.0, air=60.0, dist=300.0),
    record(2, 2015, 1, 1, 4, "AA", 1, "AAA", "BBB", dep=99.0, arr=99.0, air=60.0, dist=300.0),
    record(3, 2015, 1, 3, 6, "BB", 2, "BBB", "AAA", dep=30.0, arr=40.0, air=70.0, dist=300.0, weather=25.0),
    record(4, 2015, 2, 2, 1, "AA", 3, "AAA", "CCC", dist=500.0, cx=1, reason="B"),
    record(5, 2015, 2, 2, 1, "BB", 4, "CCC", "AAA", dep=12.0, dist=500.0, cx=1, reason="A"),
    record(6, 2015, 4, 5, 7, "AA", 5, "BBB", "CCC", dep=8.0, dist=200.0, div=1),
    record(7, 2015, 4, 5, 7, "BB", None, "AAA", "BBB", air=55.0, div=None, cx=None),
    record(8, 2015, 4, 5, 7, "BB", None, "AAA", "BBB", dep=7.0, arr=7.0, air=55.0, dist=300.0),
    record(9, 2015, 10, 1, 4, "AA", 6, "10001", "10002", dep=1.0, arr=1.0, air=50.0, dist=250.0),
    record(10, 2015, 10, 1, 4, "AA", 6, "10001", "10002", dep=2.0, arr=2.0, air=50.0, dist=250.0),
    record(11, 2015, 12, 31, 4, "ZZ", 7, "AAA", "BBB", dep=3.0, arr=3.0, air=60.0, dist=300.0),
    record(12, 2016, 1, 1, 5, "AA", 8, "AAA", "bbb", dep=4.0, arr=4.0, air=60.0, dist=300.0),
    # an exact repeat of record 3, landed twice
    record(3, 2015, 1, 3, 6, "BB", 2, "BBB", "AAA", dep=30.0, arr=40.0, air=70.0, dist=300.0, weather=25.0),
    # a re-sent copy of record 6 with other measures
    record(15, 2015, 4, 5, 7, "AA", 5, "BBB", "CCC", dep=50.0, arr=50.0, air=40.0, dist=200.0),
    record(16, 2015, 1, 3, 6, "BB", 9, "AAA ", "BBB", dep=1.0, arr=1.0, air=60.0, dist=300.0),
    record(17, 2015, 1, 3, 6, "AA", 10, "AAA", "BBB", dep=math.nan, arr=5.0, air=50.0, dist=250.0, taxi_out=math.nan),
]

SOURCE_ROWS = 16
DUPLICATES = {2: 1, 8: 7, 10: 9, 3: 3, 15: 6}
INVALID = {9: (False, True, True), 11: (True, False, False), 12: (False, False, True), 16: (False, True, False)}
LOADED_IDS = [1, 3, 4, 5, 6, 7, 17]


def frames(spark):
    carriers = spark.createDataFrame(CARRIERS, "iata_code string, airline_name string")
    airfields = spark.createDataFrame(
        AIRFIELDS,
        "iata_code string, airport_name string, city string, state string, country string, latitude double, longitude double",
    )
    records = spark.createDataFrame(RECORDS, S.FLIGHT_RECORD_SCHEMA)
    return records, carriers, airfields


def write_tables(spark, folder):
    """Write the golden tables as Parquet files named like the landed tables."""
    records, carriers, airfields = frames(spark)
    records.coalesce(1).write.mode("overwrite").parquet(f"{folder}/flight_records.parquet")
    carriers.coalesce(1).write.mode("overwrite").parquet(f"{folder}/carriers.parquet")
    airfields.coalesce(1).write.mode("overwrite").parquet(f"{folder}/airfields.parquet")
    return folder
