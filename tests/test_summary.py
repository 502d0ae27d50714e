"""The stored summary: renewed months only, stops and repeats, and roll-ups answered from it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import frames
from stardepot.plans import cube
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.incremental import load_run
from stardepot.plans.summary import KEYS, read_summary, refresh_rollup_summary, refresh_summary, summarise, summary_measures


def rows(df):
    return sorted(df.select(*sorted(df.columns)).collect(), key=str)


def test_only_touched_months_are_renewed(spark, scratch):
    r, c, a = frames(spark)
    bounds = [dt.datetime(2015, 1, 3), dt.datetime(2015, 2, 20), dt.datetime(2017, 1, 1)]
    load_run(spark, r, scratch, bounds[0])
    assert refresh_summary(spark, scratch, c, a) == {(2015, 1)}
    assert refresh_summary(spark, scratch, c, a) == set()
    load_run(spark, r, scratch, bounds[1])
    load_run(spark, r, scratch, bounds[1])  # repeated
    assert refresh_summary(spark, scratch, c, a) == {(2015, 1), (2015, 2)}
    load_run(spark, r, scratch, bounds[2])
    # The months that later runs left alone still come from their own run's folder.
    assert refresh_summary(spark, scratch, c, a) == {(2015, 4), (2015, 10), (2015, 12), (2016, 1)}
    january = read_summary(spark, scratch).where("year = 2015 and month = 1").select(F.input_file_name()).distinct().collect()
    assert all("run=2/" in file[0] for file in january)
    assert rows(read_summary(spark, scratch)) == rows(summarise(FlightWarehouse(r, c, a).loaded))


def test_runs_without_refresh_are_made_up_for(spark, scratch):
    r, c, a = frames(spark)
    assert refresh_summary(spark, scratch, c, a) == set() and read_summary(spark, scratch).count() == 0
    for bound in (dt.datetime(2015, 1, 3), dt.datetime(2015, 2, 20), dt.datetime(2017, 1, 1)):
        load_run(spark, r, scratch, bound)
    refresh_summary(spark, scratch, c, a)
    assert rows(read_summary(spark, scratch)) == rows(summarise(FlightWarehouse(r, c, a).loaded))


def test_roll_ups_and_slices_from_the_summary(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    summary = refresh_rollup_summary(spark, folder, 2, f"{scratch}/state")
    assert set(KEYS) < set(summary.columns)
    measures = ["flights", "avg_departure_delay", "avg_arrival_delay", "cancelled", "cancellation_rate"]

    def check(got, want, keys):
        found = {tuple(row[k] for k in keys): [row[m] for m in measures] for row in got.collect()}
        expected = {tuple(row[k] for k in keys): [row[m] for m in measures] for row in want.collect()}
        assert found.keys() == expected.keys()
        for key, values in expected.items():
            assert found[key] == pytest.approx(values), key

    check(summary_measures(summary, ["year", "month"]), cube.rollup_time(spark, folder).where("level = 1"), ["year", "month"])
    airports = FlightWarehouse.from_dir(spark, folder).airports.withColumnRenamed("iata_code", "origin_airport")
    placed = summary.join(airports, "origin_airport")
    check(summary_measures(placed, ["country", "state", "city"]),
          cube.rollup_origin_geography(spark, folder).where("level = 1"), ["country", "state", "city"])
    check(summary_measures(summary, ["airline_code", "is_weekend"]), cube.slice_weekend(spark, folder), ["airline_code", "is_weekend"])
