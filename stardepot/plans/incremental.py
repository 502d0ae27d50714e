"""Incremental fact load: runs over newly landed records, merged by natural key.

State layout under ``state_dir``:

* ``runs/run=<run>/year=Y/month=M/`` -- the winners (one record per natural
  key, the smallest record_id seen) of every flight month a run touched, with the
  columns that the fact and its summary are made from.
* ``commits/<run>/`` -- one small JSON table per committed run: the landing
  bound it reached and, for every flight month, the run whose folder holds
  that month's current winners.

A run reads records with ``last bound <= received_at < upto``, re-reads only
the flight months those records fall in, merges them (smallest record_id per
key wins, a re-sent smaller id replaces a loaded row) and rewrites just those
months. The commit is written last, so a run stopped part-way is invisible
and is redone by the next call; repeating a run with the same bound adds
nothing. The natural key includes the flight date, so a key never spans two
month folders. Validity of codes and the fill of operated flights are applied
when the state is read, to the current winner of each key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.operators.clean import deduplicate, mark_unknown
from stardepot.plans.flights import FlightWarehouse, conform_airlines, conform_airports, conform_records, fill_operated
from stardepot.sources.tables import join_path, scratch_dir, write_table

OUTPUT_COLUMNS = (
    "record_id", "year", "month", "day", "airline_code", "flight_number", "origin_airport",
    "destination_airport", "departure_delay", "arrival_delay", "distance", "air_time",
    "weather_delay", "airline_delay", "cancelled",
)

# What the state holds of each record.
STATE_COLUMNS = (*OUTPUT_COLUMNS, "day_of_week")

_COMMIT_SCHEMA = "run long, watermark timestamp, year int, month int, month_run long"

Month = tuple[int, int]  # year, month


class Commit(NamedTuple):
    """State after a run: its number, its landing bound and the run that holds each flight month.

    The month map is bounded by the calendar, not by the data.
    """

    run: int
    bound: dt.datetime | None
    months: dict[Month, int]


def last_commit(spark: SparkSession, state_dir: str, before: int | None = None, folder: str = "commits") -> Commit | None:
    """The latest commit in ``folder`` (of a run below ``before``, if given), or None when there is none."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(join_path(state_dir, folder, "*"))
        if before is not None:
            commits = commits.where(F.col("run") < before)
        top = commits.agg(F.max("run")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if top is None:
        return None
    rows = commits.where(F.col("run") == top).collect()
    return Commit(top, rows[0].watermark, {(r.year, r.month): r.month_run for r in rows if r.year is not None})


def write_commit(spark: SparkSession, state_dir: str, commit: Commit, folder: str = "commits") -> None:
    """Record ``commit`` in ``folder``; what it names has been written before."""
    run, bound, months = commit
    # The row without a month records the bound even when no month is loaded yet.
    entries = [(run, bound, None, None, None), *((run, bound, y, m, r) for (y, m), r in months.items())]
    rows = spark.createDataFrame(entries, _COMMIT_SCHEMA)
    rows.coalesce(1).write.mode("overwrite").json(join_path(state_dir, folder, f"{run:012d}"))


def _read_months(spark: SparkSession, state_dir: str, months: dict[Month, int]) -> DataFrame:
    root = join_path(state_dir, "runs")
    paths = [join_path(root, f"run={run}", f"year={y}", f"month={m}") for (y, m), run in months.items()]
    return spark.read.schema(S.FLIGHT_RECORD_SCHEMA).option("basePath", root).parquet(*paths).select(*STATE_COLUMNS)


def merge_run(
    new: DataFrame, state_dir: str, run: int, previous: Commit | None, bound: dt.datetime | None = None
) -> set[Month]:
    """Merge the conformed records ``new`` into their flight months as run ``run``; returns those months."""
    spark, new = new.sparkSession, new.select(*STATE_COLUMNS)
    touched = {(r.year, r.month) for r in new.select("year", "month").distinct().collect()}
    months = dict(previous.months) if previous else {}
    if touched:
        loaded = {month: months[month] for month in touched if month in months}
        candidates = _read_months(spark, state_dir, loaded).unionByName(new) if loaded else new
        merged = deduplicate(candidates, S.FLIGHT_KEY, ["record_id"])
        write_table(merged, join_path(state_dir, "runs", f"run={run}"), partition_by=["year", "month"])
    months |= dict.fromkeys(touched, run)
    write_commit(spark, state_dir, Commit(run, bound, months))
    return touched


def load_run(spark: SparkSession, records: DataFrame, state_dir: str, upto: dt.datetime) -> int:
    """Process records landed since the last bound and before ``upto``; returns the run number."""
    previous = last_commit(spark, state_dir)
    run = previous.run + 1 if previous else 1
    window = F.col("received_at") < F.lit(upto)
    if previous and previous.bound is not None:
        if upto <= previous.bound:
            return previous.run
        window = window & (F.col("received_at") >= F.lit(previous.bound))
    merge_run(conform_records(records).where(window), state_dir, run, previous, upto)
    return run


def loaded_records(
    spark: SparkSession, state_dir: str, carriers: DataFrame, airfields: DataFrame, only: Collection[Month] | None = None
) -> DataFrame:
    """One record per loaded flight: current winners with known codes, operated flights filled.

    ``only`` limits the result to some flight months; the folders of the others are not read.
    """
    commit = last_commit(spark, state_dir)
    months = {m: run for m, run in commit.months.items() if only is None or m in only} if commit else {}
    winners = _read_months(spark, state_dir, months) if months else spark.createDataFrame([], S.FLIGHT_RECORD_SCHEMA)
    marked = mark_unknown(winners, [
        ("airline_code", conform_airlines(carriers), "iata_code", "_bad_airline"),
        ("origin_airport", conform_airports(airfields), "iata_code", "_bad_origin"),
        ("destination_airport", conform_airports(airfields), "iata_code", "_bad_destination"),
    ])
    valid = marked.where(~(F.col("_bad_airline") | F.col("_bad_origin") | F.col("_bad_destination")))
    return fill_operated(valid.select(*STATE_COLUMNS))


def loaded_state(
    spark: SparkSession, state_dir: str, carriers: DataFrame, airfields: DataFrame, only: Collection[Month] | None = None
) -> DataFrame:
    """The fact columns of :func:`loaded_records`."""
    return loaded_records(spark, state_dir, carriers, airfields, only).select(*OUTPUT_COLUMNS)


def landing_bounds(records: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` landing-time bounds that split the records' landing span evenly (the last one just after the latest landing)."""
    span = records.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if span["lo"] is None:
        return []
    lo, hi = span["lo"], span["hi"]
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi + dt.timedelta(microseconds=1)]


def incremental_fact_load(spark: SparkSession, source_dir: str, runs: int = 4, state_dir: str | None = None) -> DataFrame:
    """Load all landed records in ``runs`` successive landing-time runs and return the loaded flights."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    state = state_dir or scratch_dir(spark, "incremental")
    for bound in landing_bounds(wh.records, runs):
        load_run(spark, wh.records, state, bound)
    return loaded_state(spark, state, wh.carriers, wh.airfields)
