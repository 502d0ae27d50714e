"""The flight warehouse model: how landed records become the star schema.

:class:`FlightWarehouse` holds lazily built DataFrames for each step of the
load, so a query asks only for the steps it needs:

conformed records -> deduplicated (kept) records -> reference check
-> loaded records (filled) -> fact rows with dimension keys -> numbered fact.

The dimensions are small (a carrier list, an airport list, the calendar) and
are joined by broadcast after a size check. The records are the only large
input; each step over them is a scan, a partial-aggregated shuffle on the
natural key, or a broadcast join.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.functions import calendar as C
from stardepot.operators.clean import conform, deduplicate, dropped_duplicates, fill_where, mark_unknown
from stardepot.operators.joins import DEFAULT_BROADCAST_ROWS
from stardepot.operators.keys import dimension_keys, number_rows

CARRIERS = "carriers"
AIRFIELDS = "airfields"
FLIGHT_RECORDS = "flight_records"

# The columns that the fact and the date dimension are made from.
FACT_SOURCE = ("record_id", *S.FLIGHT_KEY, "day_of_week", *S.FACT_MEASURES, "cancelled")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def conform_records(records: DataFrame) -> DataFrame:
    """Type and normalise landed flight records.

    Every row is kept. A null diverted or cancelled becomes 0 (and an absent
    column is 0 everywhere); NaN in a double column becomes null; codes, tail
    numbers and reasons are left exactly as given.
    """
    return conform(
        records,
        S.FLIGHT_RECORD_SCHEMA,
        flags=("diverted", "cancelled"),
        defaults={"diverted": 0, "cancelled": 0},
    )


def conform_airlines(carriers: DataFrame) -> DataFrame:
    return conform(carriers, S.AIRLINE_SCHEMA)


def conform_airports(airfields: DataFrame) -> DataFrame:
    return conform(airfields, S.AIRPORT_SCHEMA)


def deduplicate_records(conformed: DataFrame) -> DataFrame:
    """One record per natural key: the one with the smallest record_id (null equals null)."""
    return deduplicate(conformed, S.FLIGHT_KEY, ["record_id"])


def fill_operated(df: DataFrame) -> DataFrame:
    """On flights that were not cancelled, missing delays and air time become 0.

    Diverted flights are filled too; cancelled flights keep their nulls and
    values; distance is never filled.
    """
    return fill_where(df, F.col("cancelled") == 0, S.FILLED_ON_OPERATED, 0.0)


def date_dimension(conformed: DataFrame) -> DataFrame:
    """The date dimension of every distinct flight date in the records.

    date_id is 1..N in date order. The weekday is the reported one; the job
    fails when one date carries two reported weekdays or does not exist.
    """
    dates = conformed.groupBy("year", "month", "day").agg(
        F.min("day_of_week").alias("day_of_week"),
        F.count_distinct("day_of_week").alias("_weekdays"),
    )
    checked = dates.select(
        "year",
        "month",
        "day",
        F.when(
            F.col("_weekdays") > 1,
            F.raise_error(F.format_string("date %d-%d-%d has two reported weekdays", "year", "month", "day")),
        ).otherwise(F.col("day_of_week")).cast("int").alias("day_of_week"),
        F.coalesce(
            C.date_from_parts("year", "month", "day"),
            F.raise_error(F.format_string("date %d-%d-%d does not exist", "year", "month", "day")).cast("date"),
        ).alias("_date"),
    )
    attrs = checked.select(
        "year",
        C.quarter_of_month("month").alias("quarter"),
        "month",
        C.month_name("month").alias("month_name"),
        C.iso_week("_date").alias("week"),
        "day",
        "day_of_week",
        C.day_name("day_of_week").alias("day_name"),
        C.is_weekend("day_of_week").alias("is_weekend"),
    )
    return dimension_keys(attrs, ["year", "month", "day"], "date_id")


def airline_dimension(airlines: DataFrame) -> DataFrame:
    """Every listed carrier with airline_id 1..N by code."""
    return dimension_keys(airlines.select("iata_code", "airline_name"), ["iata_code"], "airline_id")


def airport_dimension(airports: DataFrame) -> DataFrame:
    """Every listed airport, with or without coordinates, with airport_id 1..N by code."""
    cols = ["iata_code", "airport_name", "city", "state", "country", "latitude", "longitude"]
    return dimension_keys(airports.select(*cols), ["iata_code"], "airport_id")


@dataclass
class FlightSources:
    records: DataFrame
    carriers: DataFrame
    airfields: DataFrame


def read_sources(spark: SparkSession, base_dir: str) -> FlightSources:
    """The three landed tables, as Parquet files ``<name>.parquet`` under ``base_dir``."""
    return FlightSources(
        records=spark.read.parquet(table_path(base_dir, FLIGHT_RECORDS)),
        carriers=spark.read.parquet(table_path(base_dir, CARRIERS)),
        airfields=spark.read.parquet(table_path(base_dir, AIRFIELDS)),
    )


class FlightWarehouse:
    """Lazily built steps of the warehouse load over one set of landed tables."""

    def __init__(self, records: DataFrame, carriers: DataFrame, airfields: DataFrame):
        self.records = records
        self.carriers = carriers
        self.airfields = airfields

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> FlightWarehouse:
        src = read_sources(spark, base_dir)
        return cls(src.records, src.carriers, src.airfields)

    # -- staging ---------------------------------------------------------
    @cached_property
    def conformed(self) -> DataFrame:
        return conform_records(self.records)

    @cached_property
    def lean(self) -> FlightWarehouse:
        """The same load of the columns in ``FACT_SOURCE`` only, which are about half of a record."""
        lean = FlightWarehouse(self.records, self.carriers, self.airfields)
        lean.conformed = self.conformed.select(*FACT_SOURCE)
        return lean

    @cached_property
    def airlines(self) -> DataFrame:
        return conform_airlines(self.carriers)

    @cached_property
    def airports(self) -> DataFrame:
        return conform_airports(self.airfields)

    @cached_property
    def reference_rows(self) -> dict[str, int]:
        """Row counts of the carrier and airport lists, counted together in one job.

        They bound the size of the code lists and of the airline and airport
        dimensions, which decides whether those are broadcast.
        """
        counts = self.airlines.agg(F.lit("airlines").alias("t"), F.count(F.lit(1)).alias("n")).unionByName(
            self.airports.agg(F.lit("airports").alias("t"), F.count(F.lit(1)).alias("n"))
        ).collect()
        return {r.t: r.n for r in counts}

    def _small(self, df: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(df) if rows <= DEFAULT_BROADCAST_ROWS else df

    def sized(self, df: DataFrame, reference: str) -> DataFrame:
        """``df`` (derived row for row from the carrier or airport list) hinted for broadcast if that list is small."""
        return self._small(df, self.reference_rows[reference])

    # -- cleaning --------------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        return deduplicate_records(self.conformed)

    @cached_property
    def dropped(self) -> DataFrame:
        """Records removed by deduplication, with the record_id kept in their place."""
        return dropped_duplicates(self.conformed, S.FLIGHT_KEY, "record_id", "kept_record_id")

    def mark(self, records: DataFrame) -> DataFrame:
        """``records`` with bad_airline, bad_origin and bad_destination flags."""
        return mark_unknown(
            records,
            [
                ("airline_code", self.airlines, "iata_code", "bad_airline", self.reference_rows["airlines"]),
                ("origin_airport", self.airports, "iata_code", "bad_origin", self.reference_rows["airports"]),
                ("destination_airport", self.airports, "iata_code", "bad_destination", self.reference_rows["airports"]),
            ],
        )

    @cached_property
    def marked(self) -> DataFrame:
        """Kept records with bad_airline, bad_origin and bad_destination flags."""
        return self.mark(self.kept)

    @cached_property
    def rejected(self) -> DataFrame:
        return self.marked.where(F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination"))

    @cached_property
    def valid(self) -> DataFrame:
        """Kept records with known codes, with their missing values."""
        known = ~(F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination"))
        return self.marked.where(known).drop("bad_airline", "bad_origin", "bad_destination")

    @cached_property
    def loaded(self) -> DataFrame:
        """The records behind the fact: kept, with known codes, operated flights filled."""
        return fill_operated(self.valid)

    # -- dimensions ------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return date_dimension(self.conformed)

    @cached_property
    def dim_airlines(self) -> DataFrame:
        return airline_dimension(self.airlines)

    @cached_property
    def dim_airports(self) -> DataFrame:
        return airport_dimension(self.airports)

    # -- fact ------------------------------------------------------------
    @cached_property
    def keyed(self) -> DataFrame:
        """Loaded records with the four dimension keys; record_id kept for numbering."""
        n_airlines, n_airports = self.reference_rows["airlines"], self.reference_rows["airports"]
        dates = F.broadcast(self.dim_date.select("date_id", "year", "month", "day"))  # bounded by the calendar
        airlines = self._small(self.dim_airlines.select("airline_id", F.col("iata_code").alias("airline_code")), n_airlines)
        deps = self._small(self.dim_airports.select(F.col("airport_id").alias("airport_dep_id"), F.col("iata_code").alias("origin_airport")), n_airports)
        arrs = self._small(self.dim_airports.select(F.col("airport_id").alias("airport_arr_id"), F.col("iata_code").alias("destination_airport")), n_airports)
        out = (
            self.loaded.join(dates, ["year", "month", "day"], "left")
            .join(airlines, "airline_code", "left")
            .join(deps, "origin_airport", "left")
            .join(arrs, "destination_airport", "left")
        )
        return out.select(
            "record_id",
            "date_id",
            "airport_dep_id",
            "airport_arr_id",
            "airline_id",
            *S.FACT_MEASURES,
            "cancelled",
            F.lit(1).alias("nb_vols"),
        )

    @cached_property
    def star(self):
        """The fact with its date, airline and airport (origin, destination) roles, for OLAP."""
        from stardepot.operators.olap import Star

        return Star(self.keyed, {
            "date": (self.dim_date, "date_id", "date_id"),
            "airline": (self.dim_airlines, "airline_id", "airline_id"),
            "origin": (self.dim_airports, "airport_dep_id", "airport_id"),
            "destination": (self.dim_airports, "airport_arr_id", "airport_id"),
        }, sizes={
            "airline": self.reference_rows["airlines"],
            "origin": self.reference_rows["airports"],
            "destination": self.reference_rows["airports"],
        })

    @cached_property
    def fact(self) -> DataFrame:
        """The flight fact with flight_id 1..N in record_id order."""
        numbered = number_rows(self.keyed, "record_id", "flight_id")
        return numbered.select(*S.FACT_COLUMNS)
