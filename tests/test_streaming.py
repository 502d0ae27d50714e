"""Streams give the batch result whatever the micro-batches, and survive a restart."""

import os

from pyspark.sql import functions as F

from golden import frames
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.incremental import OUTPUT_COLUMNS
from stardepot.streaming.facts import (
    current_facts,
    current_kpis,
    landed_records,
    start_fact_stream,
    start_kpi_stream,
)
from stardepot.streaming.landing import current_landing_counts, start_landing_counts


def land(spark, folder, pieces):
    """Write the golden records as several landing files, one per piece of record ids."""
    records, _, _ = frames(spark)
    for i, ids in enumerate(pieces):
        part = records.where(F.col("record_id").isin(ids)).coalesce(1)
        tmp = os.path.join(folder, f"_tmp{i}")
        part.write.mode("overwrite").parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, name), os.path.join(folder, f"flight_records-{i:03d}.parquet"))


# Later pieces hold smaller record ids: a re-sent record must replace the kept one.
PIECES = [[15, 16, 17], [6, 8, 9, 10], [7, 11, 12, 2], [1, 3, 4, 5]]


def expected(spark):
    wh = FlightWarehouse(*frames(spark))
    return sorted(wh.loaded.select(*OUTPUT_COLUMNS).collect())


def test_fact_stream_with_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, PIECES[:2])
    _, carriers, airfields = frames(spark)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for q in start_fact_stream(landed_records(spark, landing, max_files_per_trigger=1), carriers, airfields, out, cp):
        q.awaitTermination()
    land(spark, landing, [[]] * 2 + PIECES[2:])
    for q in start_fact_stream(landed_records(spark, landing, max_files_per_trigger=1), carriers, airfields, out, cp):
        q.awaitTermination()
    assert sorted(current_facts(spark, out, carriers, airfields).collect()) == expected(spark)
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert sorted(r.record_id for r in rejected.collect()) == [9, 10, 11, 12, 16]


def test_kpi_stream_revises_days(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _, carriers, airfields = frames(spark)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for landed in (PIECES[:2], [[]] * 2 + PIECES[2:]):  # stopped after two files, then restarted
        land(spark, landing, landed)
        start_kpi_stream(landed_records(spark, landing, max_files_per_trigger=1), carriers, airfields, out, cp).awaitTermination()
    got = {r.flight_date.isoformat(): (r.flights, r.cancelled, r.avg_departure_delay) for r in current_kpis(spark, out).collect()}
    assert got == {
        "2015-01-01": (1, 0, -5.0),
        "2015-01-03": (2, 0, 15.0),
        "2015-02-02": (2, 2, 12.0),
        "2015-04-05": (2, 0, 4.0),
    }


def test_landing_counts_cover_every_row(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for landed in (PIECES[:3], [[]] * 3 + PIECES[3:] + [[3]]):  # stopped after three files, then restarted
        land(spark, landing, landed)
        start_landing_counts(landed_records(spark, landing, max_files_per_trigger=2), out, cp).awaitTermination()
    counts = current_landing_counts(spark, out)
    records, _, _ = frames(spark)
    landed = records.where(F.col("record_id").isin(sum(PIECES, []))).count() + records.where("record_id = 3").count()
    assert counts.agg(F.sum("records")).first()[0] == landed
