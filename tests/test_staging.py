"""CSV staging: exact round trip, null tokens, and loads that must be refused."""

import os

import pytest
from pyspark.sql import functions as F

from golden import frames
from stardepot import schema as S
from stardepot.operators.clean import MissingColumnError
from stardepot.plans.flights import FlightWarehouse, conform_airports, conform_records
from stardepot.plans.staging import (
    AIRLINE_HEADERS,
    AIRPORT_HEADERS,
    FLIGHT_HEADERS,
    LoadRefused,
    header_names,
    load_source_files,
    read_staging_inputs,
    stage,
)
from stardepot.sources.csv import write_csv
from stardepot.sources.tables import latest_snapshot, read_published


def export(spark, folder, records=None, carriers=None, airfields=None, flight_headers=None):
    r, c, a = frames(spark)
    records, carriers, airfields = records or r, carriers or c, airfields or a
    paths = [os.path.join(folder, n) for n in ("airlines", "airports", "flights")]
    write_csv(carriers, paths[0], header_names(AIRLINE_HEADERS))
    write_csv(airfields, paths[1], header_names(AIRPORT_HEADERS))
    write_csv(records, paths[2], flight_headers or header_names(FLIGHT_HEADERS))
    return paths


def test_round_trip_is_exact(spark, scratch):
    r, c, a = frames(spark)
    tables = read_staging_inputs(spark, *export(spark, scratch))
    assert conform_records(r).exceptAll(tables["flight"]).count() == 0
    assert tables["flight"].exceptAll(conform_records(r)).count() == 0
    assert conform_airports(a).exceptAll(tables["airport"]).count() == 0
    assert c.exceptAll(tables["airline"]).count() == 0


def test_null_tokens_read_as_null(spark, scratch):
    path = os.path.join(scratch, "tokens.csv")
    with open(path, "w") as fh:
        # made-up carrier rows with null tokens and a name that only starts like one
        fh.write('IATA_CODE,AIRLINE\nAA,NA\nBB,"None, Inc."\nCC,\nDD,N/A\n')
    from stardepot.sources.csv import read_csv

    rows = {r.iata_code: r.airline_name for r in read_csv(spark, path, AIRLINE_HEADERS).collect()}
    assert rows == {"AA": None, "BB": "None, Inc.", "CC": None, "DD": None}


def test_stage_writes_and_counts(spark, scratch):
    counts = {r.table_name: r.row_count for r in stage(spark, *export(spark, os.path.join(scratch, "in")),
                                                       os.path.join(scratch, "staging")).collect()}
    assert counts == {"airline": 3, "airport": 3, "flight": 16}


def test_flights_without_landing_columns_are_numbered_in_file_order(spark, scratch):
    r, _, _ = frames(spark)
    landing = ("record_id", "received_at")
    headers = {k: v for k, v in header_names(FLIGHT_HEADERS).items() if k not in landing}
    flight = read_staging_inputs(spark, *export(spark, scratch, records=r.drop(*landing), flight_headers=headers))["flight"]
    rows = flight.orderBy("record_id").collect()
    assert [x.record_id for x in rows] == list(range(1, 17))
    assert [x.flight_number for x in rows] == [x.flight_number for x in r.collect()]
    assert {x.received_at for x in rows} == {None}


@pytest.mark.parametrize("absent", ["record_id", "received_at"])
def test_each_landing_column_may_be_absent_alone(spark, scratch, absent):
    r, _, _ = frames(spark)
    headers = {k: v for k, v in header_names(FLIGHT_HEADERS).items() if k != absent}
    rows = read_staging_inputs(spark, *export(spark, scratch, records=r.drop(absent), flight_headers=headers))["flight"].collect()
    assert len(rows) == 16
    if absent == "record_id":
        assert {x.record_id for x in rows} == set(range(1, 17)) and None not in {x.received_at for x in rows}
    else:
        assert {x.received_at for x in rows} == {None} and {x.record_id for x in rows} == {x.record_id for x in r.collect()}


def part_files(spark, folder, sizes, drop=()):
    """The golden flights, by record id, as source files of the given sizes; each has another order of columns."""
    r, _, _ = frames(spark)
    rows, names = sorted(r.collect(), key=lambda x: x.record_id), [c for c in S.FLIGHT_SOURCE_NAMES if c not in drop]
    paths, at = [], 0
    for number, size in enumerate(sizes):
        columns = names[number % 7 :] + names[: number % 7]
        part = spark.createDataFrame(rows[at : at + size], r.schema).select(*columns)
        # The file with the highest name comes first, and names hold blanks.
        paths.append(os.path.join(folder, f"flights {9 - number}"))
        write_csv(part, paths[-1], {c: h for c, h in header_names(FLIGHT_HEADERS).items() if c in columns})
        at += size
    return paths


@pytest.mark.parametrize("sizes", [[16], [1, 7, 2, 0, 6]])
def test_source_files_load_as_the_landed_records_do(spark, scratch, sizes):
    airlines, airports, _ = export(spark, os.path.join(scratch, "lists"))
    staging, warehouse = os.path.join(scratch, "staging"), os.path.join(scratch, "warehouse")
    fact = load_source_files(spark, airlines, airports, part_files(spark, scratch, sizes), staging, warehouse)
    assert sorted(fact.collect()) == sorted(FlightWarehouse(*frames(spark)).fact.collect())
    audit = read_published(spark, warehouse, "load_audit").first()
    assert (audit.source_rows, audit.duplicates, audit.invalid, audit.loaded) == (16, 5, 4, 7)

    before = [latest_snapshot(spark, folder) for folder in (staging, warehouse)]
    bad = part_files(spark, os.path.join(scratch, "more"), [8]) + part_files(spark, os.path.join(scratch, "bad"), [8], drop=["taxi_in"])
    with pytest.raises(MissingColumnError, match="taxi_in"):
        load_source_files(spark, airlines, airports, bad, staging, warehouse)
    assert [latest_snapshot(spark, folder) for folder in (staging, warehouse)] == before


def _refused(spark, scratch, **kwargs):
    staging = os.path.join(scratch, "staging")
    stage(spark, *export(spark, os.path.join(scratch, "good")), staging)
    before = latest_snapshot(spark, staging)
    with pytest.raises((LoadRefused, MissingColumnError)):
        stage(spark, *export(spark, os.path.join(scratch, "bad"), **kwargs), staging)
    assert latest_snapshot(spark, staging) == before
    assert read_published(spark, staging, "flight").count() == 16


def test_refuses_missing_column(spark, scratch):
    r, _, _ = frames(spark)
    _refused(spark, scratch, records=r.drop("distance"),
             flight_headers={k: v for k, v in header_names(FLIGHT_HEADERS).items() if k != "distance"})


def test_refuses_null_required_value(spark, scratch):
    r, _, _ = frames(spark)
    _refused(spark, scratch, records=r.withColumn(
        "origin_airport", F.when(F.col("record_id") == 1, F.lit(None)).otherwise(F.col("origin_airport"))))


def test_refuses_repeated_code(spark, scratch):
    _, c, _ = frames(spark)
    _refused(spark, scratch, carriers=c.unionByName(c.where("iata_code = 'AA'")))


def test_refuses_overlong_value(spark, scratch):
    _, _, a = frames(spark)
    _refused(spark, scratch, airfields=a.withColumn(
        "iata_code", F.when(F.col("iata_code") == "CCC", F.lit("CCCCCC")).otherwise(F.col("iata_code"))))
