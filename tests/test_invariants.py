"""Laws that hold for any input: the audit balances, roll-ups add up, keys are dense."""

import pytest
from pyspark.sql import functions as F

from stardepot.plans import cube
from stardepot.plans.cleaning import audit
from stardepot.plans.flights import FlightWarehouse


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return FlightWarehouse.from_dir(spark, f"{data_root}/sf0.001")


def test_audit_law(wh):
    r = audit(wh).first()
    assert r.source_rows == r.duplicates + r.invalid + r.loaded
    assert r.duplicates == wh.dropped.count()
    assert r.invalid == wh.rejected.count()


def test_rollup_children_sum_to_parent(wh):
    rolled = cube.rollup_time_of(wh.loaded)
    total = rolled.where("level = 4").first()
    for level in range(4):
        sums = rolled.where(F.col("level") == level).agg(F.sum("flights"), F.sum("cancelled")).first()
        assert (sums[0], sums[1]) == (total.flights, total.cancelled)
    totals = cube.totals(wh.loaded).first()
    assert total.flights == totals.flights and total.avg_departure_delay == pytest.approx(totals.avg_departure_delay)


def test_fact_keys_dense_unique_and_stable(spark, wh):
    fact = wh.fact
    agg = fact.agg(F.min("flight_id"), F.max("flight_id"), F.count_distinct("flight_id"), F.count(F.lit(1))).first()
    assert agg[0] == 1 and agg[1] == agg[2] == agg[3]
    again = FlightWarehouse(wh.records.repartition(5), wh.carriers, wh.airfields).fact
    assert sorted(fact.collect()) == sorted(again.collect())


def test_geography_rollup_keeps_same_named_cities_apart(wh):
    rolled = cube.rollup_geography(wh, "origin_airport")
    loaded = wh.loaded.count()
    for level in range(5):
        assert rolled.where(F.col("level") == level).agg(F.sum("flights")).first()[0] == loaded
    paths = rolled.where("level = 1").groupBy("country", "state", "city").count().where("count > 1")
    assert paths.count() == 0
