"""OLAP over the flight star: measure totals, roll-ups, slices, dice and drill-downs.

The fact rows are the loaded records (one per fact row, with the codes the
dimensions are keyed on). Every query aggregates the fact once, at the
finest level it needs, into additive parts; dimension attributes are joined
to that small result by broadcast, and coarser levels are summed from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.functions import calendar as C
from stardepot.functions import measures as M
from stardepot.functions.numeric import ratio
from stardepot.operators import olap
from stardepot.plans.flights import FlightWarehouse


def totals(loaded: DataFrame) -> DataFrame:
    """Every measure over the whole fact, in one row."""
    aggs = [F.count(F.lit(1)).cast("long").alias("flights")]
    for c in S.FACT_MEASURES:
        aggs.append(F.sum(c).alias(f"sum_{c}"))
        aggs.append(F.avg(c).alias(f"avg_{c}"))
    aggs.append(F.sum("cancelled").cast("long").alias("cancelled"))
    out = loaded.agg(*aggs)
    return out.withColumn("cancellation_rate", ratio("cancelled", "flights"))


def measure_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sums and means of every measure, flights and the cancellation rate, over the fact."""
    return totals(FlightWarehouse.from_dir(spark, source_dir).loaded)


def daily_parts(loaded: DataFrame) -> DataFrame:
    """Additive parts per flight date (bounded by the calendar)."""
    return loaded.groupBy("year", "month", "day", "day_of_week").agg(*M.partial_aggs())


def rollup_time_of(loaded: DataFrame) -> DataFrame:
    parts = daily_parts(loaded).withColumn("quarter", C.quarter_of_month("month"))
    return olap.rollup(parts, ["year", "quarter", "month", "day"])


def rollup_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day, month, quarter, year and grand-total levels of the group measures."""
    return rollup_time_of(FlightWarehouse.from_dir(spark, source_dir).loaded)


def rollup_geography(wh: FlightWarehouse, role_column: str) -> DataFrame:
    """Airport, city, state, country and grand-total levels for one airport role."""
    parts = wh.loaded.groupBy(role_column).agg(*M.partial_aggs())
    airports = wh.sized(wh.dim_airports.select("iata_code", "city", "state", "country"), "airports")
    placed = parts.join(airports, parts[role_column] == airports["iata_code"], "inner")
    return olap.rollup(placed, ["country", "state", "city", "iata_code"])


def rollup_origin_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures rolled up Airport -> City -> State -> Country -> total."""
    return rollup_geography(FlightWarehouse.from_dir(spark, source_dir), "origin_airport")


def rollup_destination_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals rolled up Airport -> City -> State -> Country -> total."""
    return rollup_geography(FlightWarehouse.from_dir(spark, source_dir), "destination_airport")


def by_iso_week(loaded: DataFrame) -> DataFrame:
    days = daily_parts(loaded).withColumn("_date", C.date_from_parts("year", "month", "day"))
    weeks = days.groupBy(
        C.iso_week_year("_date").alias("iso_year"), C.iso_week("_date").alias("week")
    ).agg(*M.merge_aggs(), F.min("_date").alias("first_date"), F.max("_date").alias("last_date"))
    out = M.finish(weeks, ["iso_year", "week", "first_date", "last_date"])
    return out


def flights_by_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group measures per ISO week, keyed by ISO week-based year and week number."""
    return by_iso_week(FlightWarehouse.from_dir(spark, source_dir).loaded)


def drill_down_year(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """The months of one year with their group measures."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    out = olap.drill_down(loaded, {"year": year}, ["month"])
    return out.select("month", C.month_name("month").alias("month_name"), *M.GROUP_MEASURES)


def drill_down_month(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """The days of one month with their group measures."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    out = olap.drill_down(loaded, {"year": year, "month": month}, ["day", "day_of_week"])
    return out.select(
        "day", C.day_name("day_of_week").alias("day_name"), C.is_weekend("day_of_week").alias("is_weekend"),
        *M.GROUP_MEASURES,
    )


def busiest_cells(loaded: DataFrame, column: str, within: Sequence[str], k: int = 1) -> DataFrame:
    """Additive parts per ``column`` and ``within``, for the ``k`` values of ``column`` with the most rows.

    Ties go to the smaller value. The records are aggregated once; one value's
    cells (months or carriers) are few enough to travel as a list.
    """
    parts = loaded.groupBy(column, *within).agg(*M.partial_aggs())
    cells = F.collect_list(F.struct(*[c for c in parts.columns if c != column])).alias("_cells")
    ranked = parts.groupBy(column).agg(F.sum("flights").alias("_n"), cells)
    return ranked.orderBy(F.col("_n").desc(), F.col(column).asc()).limit(k).select(column, F.inline("_cells"))


def slice_by_airline(spark: SparkSession, source_dir: str, airline_code: str | None = None) -> DataFrame:
    """One carrier's months with their group measures; default the busiest carrier."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    if airline_code is None:
        return M.finish(busiest_cells(loaded, "airline_code", ["year", "month"]), ["year", "month"])
    return M.group_measures(olap.slice_by(loaded, "airline_code", airline_code), ["year", "month"])


def slice_by_airport(spark: SparkSession, source_dir: str, airport_code: str | None = None) -> DataFrame:
    """Departures of one airport per carrier; default the busiest origin."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    loaded = wh.loaded
    if airport_code is None:
        per_airline = M.finish(busiest_cells(loaded, "origin_airport", ["airline_code"]), ["airline_code"])
    else:
        per_airline = M.group_measures(olap.slice_by(loaded, "origin_airport", airport_code), ["airline_code"])
    names = wh.sized(wh.dim_airlines.select(F.col("iata_code").alias("airline_code"), "airline_name"), "airlines")
    return per_airline.join(names, "airline_code", "left").select("airline_code", "airline_name", *M.GROUP_MEASURES)


def slice_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers compared on weekend against weekday flights."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    per = M.group_measures(wh.loaded.withColumn("is_weekend", C.is_weekend("day_of_week")), ["is_weekend", "airline_code"])
    names = wh.sized(wh.dim_airlines.select(F.col("iata_code").alias("airline_code"), "airline_name"), "airlines")
    return per.join(names, "airline_code", "left").select("is_weekend", "airline_code", "airline_name", *M.GROUP_MEASURES)


def dice_airline_month(
    spark: SparkSession,
    source_dir: str,
    airline_codes: Sequence[str] | None = None,
    months: Sequence[int] = (1, 2, 12),
) -> DataFrame:
    """Group measures per (carrier, year, month) cell inside a set of carriers x a set of months."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    keys = ["airline_code", "year", "month"]
    if airline_codes is None:
        return M.finish(olap.dice(busiest_cells(loaded, keys[0], keys[1:], k=3), {"month": months}), keys)
    return M.group_measures(olap.dice(loaded, {"month": months, "airline_code": airline_codes}), keys)


def airline_month_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier x month cells with carrier totals, month totals and the grand total as margins."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    parts = loaded.groupBy("airline_code", "year", "month").agg(*M.partial_aggs())
    cols = ["airline_code", "year", "month"]
    return olap.grouping_sets(parts, [cols, ["airline_code"], ["year", "month"], []], cols)
