"""Incremental runs give the batch fact however they are cut, stopped or repeated."""

import datetime as dt
import os

from golden import frames
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.incremental import OUTPUT_COLUMNS, load_run, loaded_state


def expected(spark):
    return sorted(FlightWarehouse(*frames(spark)).loaded.select(*OUTPUT_COLUMNS).collect())


def test_runs_cut_anywhere_match_batch(spark, scratch):
    records, carriers, airfields = frames(spark)
    for name, bounds in [("one", [dt.datetime(2017, 1, 1)]),
                         ("many", [dt.datetime(2015, 1, 2, 23, 30), dt.datetime(2015, 4, 1),
                                   dt.datetime(2015, 4, 1), dt.datetime(2016, 12, 31)])]:
        state = os.path.join(scratch, name)
        for b in bounds:
            load_run(spark, records, state, b)
        assert sorted(loaded_state(spark, state, carriers, airfields).collect()) == expected(spark)


def test_stopped_run_is_redone(spark, scratch):
    records, carriers, airfields = frames(spark)
    state = os.path.join(scratch, "state")
    load_run(spark, records, state, dt.datetime(2015, 3, 1))
    # a run that stopped after writing its months but before its commit
    os.makedirs(os.path.join(state, "runs", "run=2", "year=2015", "month=4"))
    load_run(spark, records, state, dt.datetime(2017, 1, 1))
    load_run(spark, records, state, dt.datetime(2017, 1, 1))
    assert sorted(loaded_state(spark, state, carriers, airfields).collect()) == expected(spark)


def test_state_holds_only_what_the_fact_is_made_from(spark, scratch):
    load_run(spark, frames(spark)[0], scratch, dt.datetime(2017, 1, 1))
    assert set(spark.read.parquet(f"{scratch}/runs").columns) == {*OUTPUT_COLUMNS, "day_of_week", "run"}
