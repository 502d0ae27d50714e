"""Publishing the warehouse: checks before commit, reruns, month layout, extract."""

import os

import pytest
from pyspark.sql import functions as F

from golden import frames, write_tables
from stardepot.plans import warehouse
from stardepot.plans.export import export_extract
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.warehouse import LoadRefused, build_warehouse
from stardepot.sources.tables import latest_snapshot, read_published


def test_build_twice_gives_identical_tables(spark, scratch):
    wh = FlightWarehouse(*frames(spark))
    root = os.path.join(scratch, "dw")
    first = build_warehouse(spark, wh, root)
    counts = {r.table_name: r.row_count for r in first["row_counts"].collect()}
    assert counts == {"fact_flights": 7, "dim_date": 7, "dim_airlines": 3, "dim_airports": 3}
    a = read_published(spark, root, "fact_flights").collect()
    build_warehouse(spark, FlightWarehouse(*frames(spark)), root)
    b = read_published(spark, root, "fact_flights").collect()
    assert sorted(a) == sorted(b)
    audit = first["load_audit"].first()
    assert (audit.duplicates, audit.invalid, audit.loaded) == (5, 4, 7)
    # the profile derived from the shared counters equals the standalone report
    from stardepot import schema as S
    from stardepot.operators.quality import missing_profile

    standalone = missing_profile(wh.conformed, S.FLIGHT_SOURCE_NAMES)
    assert sorted(first["missing_value_profile"].collect()) == sorted(standalone.collect())


def test_bad_data_leaves_previous_warehouse(spark, scratch):
    root = os.path.join(scratch, "dw")
    r, c, a = frames(spark)
    build_warehouse(spark, FlightWarehouse(r, c, a), root)
    before = latest_snapshot(spark, root)
    bad = r.withColumn("cancelled", F.when(F.col("record_id") == 1, F.lit(2)).otherwise(F.col("cancelled")))
    with pytest.raises(LoadRefused):
        build_warehouse(spark, FlightWarehouse(bad, c, a), root)
    assert latest_snapshot(spark, root) == before


def test_month_layout_prunes_folders(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "src"))
    out = warehouse.fact_month_scan(spark, folder, year=2015, month=2)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert sorted(r.flight_id for r in out.collect()) == [3, 4]


def test_extract_round_trip(spark, scratch):
    wh = FlightWarehouse(*frames(spark))
    back = export_extract(wh, os.path.join(scratch, "extract"), n=5)
    rows = back.orderBy("flight_id").collect()
    assert [r.flight_id for r in rows] == [1, 2, 3, 4, 5]
    assert rows[1].origin_airport == 'South "Hub" Field '
    assert rows[1].airline_name == "Beta Air, Inc."
    assert rows[2].departure_delay is None
    files = [f for f in os.listdir(os.path.join(scratch, "extract")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch, "extract", files[0])) as fh:
        assert fh.readline().strip() == (
            "flight_id,airline_name,origin_airport,destination_airport,departure_delay,arrival_delay,distance,air_time")
