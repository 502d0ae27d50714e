"""A stored summary of the fact that answers roll-ups and slices, renewed month by month.

The summary has additive parts (counts and sums) per month, weekend flag,
airline and route. It lies beside the state of the incremental load, which
records for each flight month the run that last changed it. The summary records
the same about itself, so a refresh renews just the months where the two differ:

* ``summary/run=<run>/year=Y/month=M/`` -- the parts of a month as of that run;
* ``summary-commits/<run>/`` -- for every month, the run whose folder holds it.

The commit comes last. A refresh that was stopped, or never ran after a load, is
made up for by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.functions import calendar as C
from stardepot.functions import measures as M
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.incremental import Month, landing_bounds, last_commit, load_run, loaded_records, write_commit
from stardepot.sources.tables import join_path, scratch_dir, write_table

COMMITS = "summary-commits"
KEYS = ("year", "month", "is_weekend", "airline_code", "origin_airport", "destination_airport")
PARTS = ("flights", "cancelled", "departure_delays", "sum_departure_delay", "arrival_delays", "sum_arrival_delay")
SCHEMA = (
    "year int, month int, is_weekend boolean, airline_code string, origin_airport string, destination_airport string,"
    " flights long, cancelled long, departure_delays long, sum_departure_delay double, arrival_delays long, sum_arrival_delay double"
)


def summarise(loaded: DataFrame) -> DataFrame:
    """The summary's rows of the ``loaded`` records."""
    parts = loaded.withColumn("is_weekend", C.is_weekend("day_of_week")).groupBy(*KEYS).agg(*M.partial_aggs())
    return parts.select(
        *KEYS, "flights", "cancelled", F.col("n_departure_delay").alias("departure_delays"), "sum_departure_delay",
        F.col("n_arrival_delay").alias("arrival_delays"), "sum_arrival_delay",
    )


def refresh_summary(spark: SparkSession, state_dir: str, carriers: DataFrame, airfields: DataFrame) -> set[Month]:
    """Bring the summary up to date with the load's last run; returns the flight months that were renewed.

    The lists of carriers and airports decide which flights count, as of the
    refresh. After a change to them, start a new summary.
    """
    loaded, summarised = last_commit(spark, state_dir), last_commit(spark, state_dir, folder=COMMITS)
    if loaded is None:
        return set()
    known = summarised.months if summarised else {}
    changed = {month for month, run in loaded.months.items() if known.get(month) != run}
    if changed or summarised is None:
        rows = summarise(loaded_records(spark, state_dir, carriers, airfields, changed))
        write_table(rows, join_path(state_dir, "summary", f"run={loaded.run}"), partition_by=["year", "month"])
        write_commit(spark, state_dir, loaded._replace(months=known | dict.fromkeys(changed, loaded.run)), COMMITS)
    return changed


def read_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current summary of all months; only the folders that hold them are read."""
    commit = last_commit(spark, state_dir, folder=COMMITS)
    if commit is None:
        return spark.createDataFrame([], SCHEMA)
    held = [f"{run}/{year}/{month}" for (year, month), run in commit.months.items()]  # bounded by the calendar
    stored = spark.read.schema(f"{SCHEMA}, run long").parquet(join_path(state_dir, "summary"))
    return stored.where(F.concat_ws("/", "run", "year", "month").isin(held)).select(*KEYS, *PARTS)


def refresh_rollup_summary(spark: SparkSession, source_dir: str, runs: int = 4, state_dir: str | None = None) -> DataFrame:
    """Load all landed records in ``runs`` landing-time runs, refresh the summary after each and return it."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    state = state_dir or scratch_dir(spark, "summary")
    for bound in landing_bounds(wh.records, runs):
        load_run(spark, wh.records, state, bound)
        refresh_summary(spark, state, wh.carriers, wh.airfields)
    return read_summary(spark, state)


def summary_measures(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The group measures per ``keys`` from the summary alone, joined to any attributes it should be grouped by."""
    parts = summary.withColumnsRenamed({"departure_delays": "n_departure_delay", "arrival_delays": "n_arrival_delay"})
    return M.finish(parts.groupBy(*keys).agg(*M.merge_aggs()), keys)
