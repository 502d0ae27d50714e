"""The general star API agrees with the dedicated dashboard and roll-up queries."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from golden import frames
from stardepot.plans import cube, dashboards
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.warehouse import build_warehouse
from stardepot.sources.tables import register_published


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return FlightWarehouse.from_dir(spark, f"{data_root}/sf0.001")


def test_aggregate_by_airline_matches_dashboard(spark, data_root, wh):
    got = wh.star.aggregate(["airline.iata_code", "airline.airline_name"]).select(
        F.col("airline_iata_code").alias("iata_code"), F.col("airline_airline_name").alias("airline_name"),
        "flights", "avg_departure_delay")
    want = dashboards.departure_delay_by_airline(spark, f"{data_root}/sf0.001")
    assert_same_rows(got.toPandas(), want.toPandas())


def test_rollup_origin_matches_query(spark, data_root, wh):
    got = wh.star.rollup(["origin.country", "origin.state", "origin.city", "origin.iata_code"]).toDF(
        "level", "country", "state", "city", "iata_code", "flights", "avg_departure_delay", "avg_arrival_delay",
        "cancelled", "cancellation_rate")
    want = cube.rollup_origin_geography(spark, f"{data_root}/sf0.001")
    assert_same_rows(got.toPandas(), want.toPandas())


def test_slice_dice_and_drill_down(spark, wh):
    star = wh.star
    total = star.aggregate([]).first().flights
    weekend = star.slice("date.is_weekend", True).aggregate([]).first().flights
    weekday = star.slice("date.is_weekend", False).aggregate([]).first().flights
    assert weekend + weekday == total
    months = star.drill_down({"date.year": 2024}, ["date.month"])
    assert months.agg(F.sum("flights")).first()[0] == wh.loaded.where("year = 2024").count()
    diced = star.dice({"date.month": [1, 2], "airline.iata_code": ["KV"]}).aggregate(["date.year", "date.month"])
    want = wh.loaded.where("month IN (1, 2) AND airline_code = 'KV'").count()
    assert (diced.agg(F.sum("flights")).first()[0] or 0) == want


def test_published_tables_answer_sql(spark, scratch):
    root = f"{scratch}/dw"
    build_warehouse(spark, FlightWarehouse(*frames(spark)), root)
    assert sorted(register_published(spark, root)) == [
        "dim_airlines", "dim_airports", "dim_date", "fact_flights", "load_audit", "missing_value_profile"]
    rows = spark.sql(
        "SELECT a.airline_name, count(*) AS n FROM fact_flights f JOIN dim_airlines a ON a.airline_id = f.airline_id "
        "GROUP BY a.airline_name ORDER BY a.airline_name").collect()
    assert [(r.airline_name, r.n) for r in rows] == [("Alpha Air", 4), ("Beta Air, Inc.", 3)]


def test_rollup_time_matches_query(spark, data_root, wh):
    got = wh.star.rollup(["date.year", "date.quarter", "date.month", "date.day"]).toDF(
        "level", "year", "quarter", "month", "day", "flights", "avg_departure_delay", "avg_arrival_delay",
        "cancelled", "cancellation_rate")
    want = cube.rollup_time(spark, f"{data_root}/sf0.001")
    assert_same_rows(got.toPandas(), want.toPandas())
