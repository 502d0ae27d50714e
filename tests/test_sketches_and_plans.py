"""Approximate answers stay inside their error bounds; plans keep the fact off the slow paths."""

import pytest
from pyspark.sql import functions as F

from stardepot.plans import dashboards, sketches
from stardepot.plans.flights import FlightWarehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_tails_within_five_percent(spark, folder):
    loaded = FlightWarehouse.from_dir(spark, folder).loaded.where(F.col("tail_number").isNotNull())
    exact = {r.airline_code: r.n for r in loaded.groupBy("airline_code").agg(F.count_distinct("tail_number").alias("n")).collect()}
    for r in sketches.approx_distinct_tails_by_airline(spark, folder).collect():
        assert abs(r.approx_tails - exact[r.airline_code]) <= 0.05 * exact[r.airline_code]


def test_delay_quantiles_within_rank_error(spark, folder):
    loaded = FlightWarehouse.from_dir(spark, folder).loaded.where(F.col("departure_delay").isNotNull())
    values = {}
    for r in loaded.select("airline_code", "departure_delay").collect():
        values.setdefault(r.airline_code, []).append(r.departure_delay)
    for r in sketches.approx_delay_quantiles_by_airline(spark, folder).collect():
        v = sorted(values[r.airline_code])
        n = len(v)
        assert r.n_values == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_dimension_joins_broadcast_and_no_python(spark, folder):
    wh = FlightWarehouse.from_dir(spark, folder)
    plan = wh.keyed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_trims_before_shuffle(spark, folder):
    plan = FlightWarehouse.from_dir(spark, folder).kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dashboard_aggregates_partially(spark, folder):
    df = dashboards.departure_delay_by_airline(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
