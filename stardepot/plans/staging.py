"""Stage the carrier, airport and flight CSV exports into typed staging tables.

Columns bind by header name (upper-cased names; AIRLINE is the carrier name
in the carrier file and the carrier code in the flight file). Flights may come
as several files in sequence, each with its own order of columns. Every value is
read as text, null tokens become null, and the columns are cast to their
declared types. The three tables are written into a new snapshot, checked
there (required values, repeated codes, maximum lengths), and committed only
when every check passes, so a refused load leaves the earlier staging
contents as they were.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stardepot import schema as S
from stardepot.operators.clean import MissingColumnError, conform
from stardepot.operators.keys import number_placed
from stardepot.operators.quality import row_counts, total_violations
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.warehouse import STAGING_TABLES, LoadRefused, build_warehouse, staging_keys, staging_rules
from stardepot.sources.csv import read_csv, read_csv_sequence
from stardepot.sources.tables import commit_snapshot, new_snapshot_id, read_published, snapshot_path, write_snapshot

# CSV header -> staging column, per file.
AIRLINE_HEADERS = {"IATA_CODE": "iata_code", "AIRLINE": "airline_name"}
AIRPORT_HEADERS = {
    "IATA_CODE": "iata_code",
    "AIRPORT": "airport_name",
    "CITY": "city",
    "STATE": "state",
    "COUNTRY": "country",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
}
FLIGHT_HEADERS = {
    **{name.upper(): name for name in S.FLIGHT_RECORD_NAMES if name != "airline_code"},
    "AIRLINE": "airline_code",
}


def header_names(headers: dict[str, str]) -> dict[str, str]:
    """Column -> CSV header, the inverse of a header mapping (for writing exports)."""
    return {column: header for header, column in headers.items()}


def read_flight_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The flights of several files in sequence, typed and normalised, whatever the order of their columns.

    Source files lack the landing columns. Without RECORD_ID the records are
    numbered from 1 by file and line, and without RECEIVED_AT their landing time
    is null. Either column must be in all files or in none. Any other missing
    column raises :class:`stardepot.operators.clean.MissingColumnError`.
    """
    frames = read_csv_sequence(spark, paths, FLIGHT_HEADERS)
    for name, _ in S.LANDING_COLUMNS:
        if len({name in frame.columns for frame in frames}) > 1:
            raise MissingColumnError(f"column {name!r} is in some of the flight files only")
    numbered = "record_id" not in frames[0].columns
    defaults = {"record_id": None, "received_at": None}
    place = frames[0].schema["_place"]
    schema = T.StructType([*S.FLIGHT_RECORD_SCHEMA.fields, place])
    flights = reduce(DataFrame.unionByName, [
        conform(frame, schema, flags=("diverted", "cancelled"), defaults=defaults) for frame in frames
    ])
    if numbered:
        lines = flights.drop("record_id").select("*", "_place.*").drop("_place")
        flights = number_placed(lines, ["_number", "_start"], "_line", "record_id")
    return flights.select(*S.FLIGHT_RECORD_NAMES)


def read_staging_inputs(
    spark: SparkSession, airlines_csv: str, airports_csv: str, flights_csv: str | Sequence[str]
) -> dict[str, DataFrame]:
    """The CSV exports bound by header and cast to the staging types; flights may be several files in sequence."""
    flight_paths = [flights_csv] if isinstance(flights_csv, str) else flights_csv
    return {
        "airline": conform(read_csv(spark, airlines_csv, AIRLINE_HEADERS), S.AIRLINE_SCHEMA),
        "airport": conform(read_csv(spark, airports_csv, AIRPORT_HEADERS), S.AIRPORT_SCHEMA),
        "flight": read_flight_files(spark, flight_paths),
    }


def stage(
    spark: SparkSession, airlines_csv: str, airports_csv: str, flights_csv: str | Sequence[str], staging_dir: str
) -> DataFrame:
    """Load the CSV exports into staging tables under ``staging_dir``; returns their row counts.

    Raises :class:`stardepot.operators.clean.MissingColumnError` when a
    declared column is absent and :class:`LoadRefused` when a check fails;
    in both cases nothing is committed.
    """
    tables = read_staging_inputs(spark, airlines_csv, airports_csv, flights_csv)
    snapshot = new_snapshot_id()
    write_snapshot(staging_dir, snapshot, tables)
    written = {name: spark.read.parquet(snapshot_path(staging_dir, snapshot, name)) for name in STAGING_TABLES}
    checks = {
        "rule": total_violations(staging_rules(written["airline"], written["airport"], written["flight"]), "violations"),
        "key": total_violations(staging_keys(written["airline"], written["airport"]), "occurrences"),
    }
    failed = {k: v for k, v in checks.items() if v}
    if failed:
        raise LoadRefused(f"staging checks failed, earlier staging tables kept: {failed}")
    commit_snapshot(spark, staging_dir, snapshot, STAGING_TABLES)
    return row_counts(written)


def load_source_files(
    spark: SparkSession, airlines_csv: str, airports_csv: str, flights_csv: str | Sequence[str], staging_dir: str, warehouse_dir: str
) -> DataFrame:
    """The whole load, from a source's own CSV files to the published flight fact.

    Stages the files as :func:`stage` does, then builds, checks and publishes
    the warehouse from the staged tables. A file that lacks a column, or a check
    that fails, leaves the tables published before as they were.
    """
    stage(spark, airlines_csv, airports_csv, flights_csv, staging_dir)
    airline, airport, flight = (read_published(spark, staging_dir, name) for name in STAGING_TABLES)
    build_warehouse(spark, FlightWarehouse(flight, airline, airport), warehouse_dir)
    return read_published(spark, warehouse_dir, "fact_flights")
