"""Build, check and publish the star schema: dimensions, fact, integrity rules.

The load checks every rule on the new tables *before* publishing them, and
publishes the four tables as one snapshot, so bad data or a stop part-way
leaves the previous warehouse as it was.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.operators.quality import (
    duplicate_keys,
    profile_from_counters,
    rules_from_counters,
    table_counters,
    orphan_keys,
    row_counts,
    rule_violations,
    total_violations,
)
from stardepot.plans.cleaning import audit
from stardepot.plans.flights import FlightWarehouse
from stardepot.sources.tables import (
    commit_snapshot,
    join_path,
    new_snapshot_id,
    scratch_dir,
    snapshot_path,
    write_snapshot,
    write_table,
)

WAREHOUSE_TABLES = ("fact_flights", "dim_date", "dim_airlines", "dim_airports")
REPORT_TABLES = ("missing_value_profile", "load_audit")  # published with them
STAGING_TABLES = ("airline", "airport", "flight")


class LoadRefused(RuntimeError):
    """The new tables break an integrity rule; nothing was published."""


def _len(*cols):
    return {c: S.MAX_LENGTHS[c] for c in cols}


# Required columns and length limits of the staged flight table.
FLIGHT_NOT_NULL = ("year", "month", "day", "day_of_week", "airline_code", "origin_airport",
                   "destination_airport", "diverted", "cancelled")
FLIGHT_LENGTHS = ("airline_code", "origin_airport", "destination_airport", "tail_number", "cancellation_reason")


def reference_list_rules(airline: DataFrame, airport: DataFrame) -> DataFrame:
    """Required-column and length rules of the staged carrier and airport lists."""
    return rule_violations(
        "airline", airline, not_null=["iata_code", "airline_name"], max_lengths=_len("iata_code", "airline_name")
    ).unionByName(rule_violations(
        "airport", airport, not_null=["iata_code", "airport_name"],
        max_lengths=_len("iata_code", "airport_name", "city", "state", "country"),
    ))


def staging_rules(airline: DataFrame, airport: DataFrame, flight: DataFrame) -> DataFrame:
    """Required-column and length rules of the three staging tables."""
    return rule_violations(
        "flight", flight, not_null=list(FLIGHT_NOT_NULL), max_lengths=_len(*FLIGHT_LENGTHS)
    ).unionByName(reference_list_rules(airline, airport))


def warehouse_rules(dim_date: DataFrame, dim_airlines: DataFrame, dim_airports: DataFrame, fact: DataFrame) -> DataFrame:
    """Required-column, range and length rules of the four warehouse tables."""
    return (
        rule_violations(
            "dim_date", dim_date,
            not_null=list(S.DIM_DATE_SCHEMA.names),
            ranges={"quarter": (1, 4), "month": (1, 12), "day": (1, 31), "day_of_week": (1, 7)},
            max_lengths=_len("month_name", "day_name"),
        )
        .unionByName(rule_violations("dim_airlines", dim_airlines, not_null=["airline_id", "iata_code", "airline_name"],
                                     max_lengths=_len("iata_code", "airline_name")))
        .unionByName(rule_violations("dim_airports", dim_airports, not_null=["airport_id", "iata_code", "airport_name"],
                                     max_lengths=_len("iata_code", "airport_name", "city", "state", "country")))
        .unionByName(rule_violations(
            "fact_flights", fact,
            not_null=["flight_id", "date_id", "airport_dep_id", "airport_arr_id", "airline_id", "cancelled", "nb_vols"],
            ranges={"cancelled": ("in", (0, 1))},
        ))
    )


def all_rules(wh: FlightWarehouse) -> DataFrame:
    return staging_rules(wh.airlines, wh.airports, wh.conformed).unionByName(
        warehouse_rules(wh.dim_date, wh.dim_airlines, wh.dim_airports, wh.fact)
    )


def staging_keys(airline: DataFrame, airport: DataFrame) -> DataFrame:
    return duplicate_keys("airline", airline, ["iata_code"]).unionByName(duplicate_keys("airport", airport, ["iata_code"]))


def warehouse_keys(dim_date: DataFrame, dim_airlines: DataFrame, dim_airports: DataFrame, fact: DataFrame) -> DataFrame:
    parts = [
        duplicate_keys("dim_date", dim_date, ["date_id"]),
        duplicate_keys("dim_date", dim_date, ["year", "month", "day"]),
        duplicate_keys("dim_airlines", dim_airlines, ["airline_id"]),
        duplicate_keys("dim_airlines", dim_airlines, ["iata_code"]),
        duplicate_keys("dim_airports", dim_airports, ["airport_id"]),
        duplicate_keys("dim_airports", dim_airports, ["iata_code"]),
        duplicate_keys("fact_flights", fact, ["flight_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_keys(wh: FlightWarehouse) -> DataFrame:
    return staging_keys(wh.airlines, wh.airports).unionByName(
        warehouse_keys(wh.dim_date, wh.dim_airlines, wh.dim_airports, wh.fact)
    )


def fact_orphans(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_airlines: DataFrame,
    dim_airports: DataFrame,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Orphaned fact keys per foreign key; ``sizes`` (dates, airlines, airports) bound the dimensions if known."""
    sizes = sizes or {}
    return (
        orphan_keys(fact, "date_id", dim_date, "date_id", dim_rows=sizes.get("dates"))
        .unionByName(orphan_keys(fact, "airport_dep_id", dim_airports, "airport_id", dim_rows=sizes.get("airports")))
        .unionByName(orphan_keys(fact, "airport_arr_id", dim_airports, "airport_id", dim_rows=sizes.get("airports")))
        .unionByName(orphan_keys(fact, "airline_id", dim_airlines, "airline_id", dim_rows=sizes.get("airlines")))
    )


def dimension_sizes(wh: FlightWarehouse) -> dict[str, int]:
    """Upper bounds on the dimension sizes: the reference lists and the distinct flight dates."""
    return {**wh.reference_rows, "dates": wh.dim_date.count()}


def warehouse_tables(wh: FlightWarehouse) -> dict[str, DataFrame]:
    return {
        "fact_flights": wh.fact,
        "dim_date": wh.dim_date,
        "dim_airlines": wh.dim_airlines,
        "dim_airports": wh.dim_airports,
    }


def build_warehouse(spark: SparkSession, wh: FlightWarehouse, warehouse_dir: str) -> dict[str, DataFrame]:
    """Profile, build, check and publish the star schema under ``warehouse_dir``.

    The four tables are written once into a new, uncommitted snapshot; the
    integrity checks then read those files (not the plans that made them),
    and the snapshot is committed only when every check counts zero. A
    refused or interrupted load leaves the last committed warehouse in place,
    and a rerun writes a fresh snapshot from the same deterministic plans.

    The deduplicated, code-checked records feed the fact, the rejected count
    and the audit, so they are persisted for the duration of the build (and
    recomputed from their lineage if an executor holding them is lost); the
    dimensions are small and persisted too.

    The reports ``missing_value_profile`` and ``load_audit`` are published in the
    same snapshot. Returns both and ``row_counts``. Raises :class:`LoadRefused` when a check fails.
    """
    lean = wh.lean
    held = [lean.marked, lean.dim_date, lean.dim_airlines, lean.dim_airports]
    for df in held:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snapshot = new_snapshot_id()
        write_snapshot(
            warehouse_dir, snapshot, warehouse_tables(lean),
            layouts={"fact_flights": {"sort_by": ["date_id", "flight_id"]}},
        )
        built = {name: spark.read.parquet(snapshot_path(warehouse_dir, snapshot, name)) for name in WAREHOUSE_TABLES}
        fact, dim_date = built["fact_flights"], built["dim_date"]
        dim_airlines, dim_airports = built["dim_airlines"], built["dim_airports"]
        # One scan of the records feeds the flight rules, the profile and the source count.
        counters = table_counters(wh.conformed, S.FLIGHT_SOURCE_NAMES, FLIGHT_NOT_NULL, _len(*FLIGHT_LENGTHS))
        rules = rules_from_counters(spark, "flight", counters, FLIGHT_NOT_NULL, _len(*FLIGHT_LENGTHS)).unionByName(
            reference_list_rules(wh.airlines, wh.airports)
        ).unionByName(warehouse_rules(dim_date, dim_airlines, dim_airports, fact))
        keys = staging_keys(wh.airlines, wh.airports).unionByName(
            warehouse_keys(dim_date, dim_airlines, dim_airports, fact)
        )
        checks = {
            "rule": total_violations(rules, "violations"),
            "key": total_violations(keys, "occurrences"),
            "orphan": total_violations(
                fact_orphans(fact, dim_date, dim_airlines, dim_airports, dimension_sizes(lean)), "fact_rows"),
        }
        failed = {k: v for k, v in checks.items() if v}
        if failed:
            raise LoadRefused(f"integrity checks failed, warehouse left unchanged: {failed}")
        # Both reports are a few rows, computed now while the records are held.
        audit_report = _small(spark, audit(lean, fact, counters["rows"]))
        found = audit_report.first()
        if found.source_rows != found.duplicates + found.invalid + found.loaded:
            raise LoadRefused(f"the fact lost or gained rows, warehouse left unchanged: {found.asDict()}")
        profile = profile_from_counters(spark, counters, S.FLIGHT_SOURCE_NAMES)
        write_snapshot(warehouse_dir, snapshot, dict(zip(REPORT_TABLES, (profile.coalesce(1), audit_report.coalesce(1)))))
        commit_snapshot(spark, warehouse_dir, snapshot, [*WAREHOUSE_TABLES, *REPORT_TABLES])
    finally:
        for df in held:
            df.unpersist()
    return {
        "missing_value_profile": profile,
        "load_audit": audit_report,
        "row_counts": row_counts(built),
    }


def _small(spark: SparkSession, report: DataFrame) -> DataFrame:
    """A report of a few rows, computed now and kept as local data."""
    return spark.createDataFrame(report.collect(), report.schema)


# -- queries --------------------------------------------------------------

def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension of every distinct flight date, with chronological keys."""
    return FlightWarehouse.from_dir(spark, source_dir).dim_date


def airline_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed carrier with a surrogate key."""
    return FlightWarehouse.from_dir(spark, source_dir).dim_airlines


def airport_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed airport with a surrogate key."""
    return FlightWarehouse.from_dir(spark, source_dir).dim_airports


def flight_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight fact: deduplicated valid flights, filled measures, dimension keys."""
    return FlightWarehouse.from_dir(spark, source_dir).fact


def rule_violations_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches of each required-column, range and length rule on staged and warehouse tables."""
    return all_rules(FlightWarehouse.from_dir(spark, source_dir))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary and unique key values that occur more than once."""
    return all_keys(FlightWarehouse.from_dir(spark, source_dir))


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign keys that are null or missing from their dimension."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    return fact_orphans(wh.fact, wh.dim_date, wh.dim_airlines, wh.dim_airports, dimension_sizes(wh))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three staging and four warehouse tables, in one union."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    return row_counts({
        "airline": wh.airlines,
        "airport": wh.airports,
        "flight": wh.conformed,
        "fact_flights": wh.loaded,  # one fact row per loaded record
        "dim_date": wh.dim_date,
        "dim_airlines": wh.dim_airlines,
        "dim_airports": wh.dim_airports,
    })


def build_star_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the full warehouse load and return the published tables' row counts."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    target = warehouse_dir or scratch_dir(spark, "warehouse")
    return build_warehouse(spark, wh, target)["row_counts"]


def fact_by_month(wh: FlightWarehouse) -> DataFrame:
    """Fact rows with the year and month of their date, for a month-partitioned layout."""
    months = wh.dim_date.select("date_id", "year", "month")
    return wh.fact.join(F.broadcast(months), "date_id").select(  # bounded by the calendar
        "flight_id", "year", "month", *[c for c in S.FACT_COLUMNS if c != "flight_id"]
    )


def write_fact_by_month(wh: FlightWarehouse, path: str) -> None:
    """Write the fact into one folder per flight year and month."""
    write_table(fact_by_month(wh), path, partition_by=["year", "month"], sort_by=["flight_id"])


def read_fact_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of a month-partitioned fact; only that month's folder is read."""
    df = spark.read.parquet(path).where((F.col("year") == year) & (F.col("month") == month))
    return df.select("flight_id", F.col("year").cast("int"), F.col("month").cast("int"),
                     *[c for c in S.FACT_COLUMNS if c != "flight_id"])


def fact_month_scan(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Lay the fact out by month, then read back one month through partition pruning."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    path = join_path(scratch_dir(spark, "fact-by-month"), "fact_flights")
    write_fact_by_month(wh, path)
    return read_fact_month(spark, path, year, month)


def database_warehouse_load(
    spark: SparkSession,
    url: str,
    properties: dict,
    staging_tables: dict | None = None,
    partition_column: str = "record_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Run the warehouse load against a relational database.

    Reads the staged airline, airport and flight tables over JDBC (the
    flight table in parallel ranges of ``partition_column``), builds and
    checks the star schema exactly as :func:`build_warehouse` does, and only
    then writes the four tables back in insert batches of 5,000 rows,
    replacing their contents. Returns the fact rows as written.
    """
    from stardepot.sources import jdbc

    names = {"airline": "airline", "airport": "airport", "flight": "flight", **(staging_tables or {})}
    flights = jdbc.read_table(spark, url, names["flight"], properties, partition_column, num_partitions)
    carriers = jdbc.read_table(spark, url, names["airline"], properties)
    airfields = jdbc.read_table(spark, url, names["airport"], properties)
    wh = FlightWarehouse(flights, carriers, airfields)
    tables = {name: df.checkpoint() for name, df in warehouse_tables(wh).items()}
    fact, dim_date = tables["fact_flights"], tables["dim_date"]
    dim_airlines, dim_airports = tables["dim_airlines"], tables["dim_airports"]
    rules = staging_rules(wh.airlines, wh.airports, wh.conformed).unionByName(
        warehouse_rules(dim_date, dim_airlines, dim_airports, fact))
    keys = staging_keys(wh.airlines, wh.airports).unionByName(warehouse_keys(dim_date, dim_airlines, dim_airports, fact))
    failed = {
        k: v for k, v in {
            "rule": total_violations(rules, "violations"),
            "key": total_violations(keys, "occurrences"),
            "orphan": total_violations(fact_orphans(fact, dim_date, dim_airlines, dim_airports), "fact_rows"),
        }.items() if v
    }
    if failed:
        raise LoadRefused(f"integrity checks failed, database tables left unchanged: {failed}")
    for name in ("dim_date", "dim_airlines", "dim_airports", "fact_flights"):
        jdbc.write_table(tables[name], url, name, properties, batch_size=jdbc.DEFAULT_BATCH_SIZE)
    return fact
