"""The tables behind the dashboard charts and KPI cards.

Each aggregates the fact rows (the loaded records) by its chart's grain first
and only then joins names from the small dimensions.

``publish_dashboards`` stores all charts as one table. It reads the published
warehouse instead of the records, and its fact once for all charts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot.functions import calendar as C
from stardepot.functions import measures as M
from stardepot.functions.numeric import ratio
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.warehouse import WAREHOUSE_TABLES, build_warehouse
from stardepot.sources.tables import join_path, latest_snapshot, publish, read_published, scratch_dir


def _airline_names(wh: FlightWarehouse) -> DataFrame:
    return wh.sized(wh.dim_airlines.select("iata_code", "airline_name"), "airlines")


def per_airline(wh: FlightWarehouse) -> DataFrame:
    """Flights, delay sums and counts, and cancellations per flying carrier, with its name."""
    agg = wh.loaded.groupBy(F.col("airline_code").alias("iata_code")).agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.sum("cancelled").cast("long").alias("cancelled"),
    )
    return agg.join(_airline_names(wh), "iata_code", "inner")


def kpis(wh: FlightWarehouse) -> DataFrame:
    """The overview cards in one row, from one-row aggregates stacked and summed."""
    cols = ["raw_flights", "flights", "avg_departure_delay", "cancellation_rate", "airlines", "airports",
            "airlines_listed", "airports_listed"]

    def part(df: DataFrame, **values) -> DataFrame:
        return df.agg(*[(values[c] if c in values else F.lit(None)).alias(c) for c in cols])

    # One pass over the fact; the sets are bounded by the carrier and airport lists.
    routes = wh.loaded.groupBy("airline_code", "origin_airport", "destination_airport").agg(*M.partial_aggs(["departure_delay"]))
    stacked = (
        part(wh.conformed, raw_flights=F.count(F.lit(1)))
        .unionByName(part(
            routes,
            flights=F.coalesce(F.sum("flights"), F.lit(0)),
            avg_departure_delay=ratio(F.sum("sum_departure_delay"), F.sum("n_departure_delay")),
            cancellation_rate=ratio(F.sum("cancelled"), F.sum("flights")),
            airlines=F.size(F.collect_set("airline_code")),
            airports=F.size(F.array_union(F.collect_set("origin_airport"), F.collect_set("destination_airport"))),
        ))
        .unionByName(part(wh.airlines, airlines_listed=F.count(F.lit(1))))
        .unionByName(part(wh.airports, airports_listed=F.count(F.lit(1))))
    )
    # Each column is set by exactly one of the stacked rows.
    out = stacked.agg(*[F.max(c).alias(c) for c in cols])
    longs = {"raw_flights", "flights", "airlines", "airports", "airlines_listed", "airports_listed"}
    return out.select(*[F.col(c).cast("long" if c in longs else "double").alias(c) for c in cols])


def kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and loaded flights, mean departure delay, cancellation rate, carriers and airports."""
    return kpis(FlightWarehouse.from_dir(spark, source_dir))


def top_airlines(wh: FlightWarehouse, k: int = 10) -> DataFrame:
    per = per_airline(wh)
    w = Window.orderBy(F.col("flights").desc(), F.col("airline_name").asc(), F.col("iata_code").asc())
    # One row per flying carrier: bounded by the carrier list.
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("rank", "iata_code", "airline_name", "flights")


def top_airlines_by_flights(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the most loaded flights."""
    return top_airlines(FlightWarehouse.from_dir(spark, source_dir), k)


def departure_delay_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean departure delay per flying carrier."""
    return per_airline(FlightWarehouse.from_dir(spark, source_dir)).select(
        "iata_code", "airline_name", "flights", "avg_departure_delay"
    )


def arrival_delay_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean arrival delay per flying carrier."""
    return per_airline(FlightWarehouse.from_dir(spark, source_dir)).select(
        "iata_code", "airline_name", "flights", "avg_arrival_delay"
    )


def cancellation_rate_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled flights and cancellation rate per flying carrier."""
    per = per_airline(FlightWarehouse.from_dir(spark, source_dir))
    return per.select("iata_code", "airline_name", "flights", "cancelled",
                      ratio("cancelled", "flights").alias("cancellation_rate"))


def monthly(loaded: DataFrame) -> DataFrame:
    agg = loaded.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.sum("cancelled").cast("long").alias("cancelled"),
    )
    return agg.select("year", "month", C.month_name("month").alias("month_name"), "flights", "cancelled",
                      ratio("cancelled", "flights").alias("cancellation_rate"))


def flights_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded flights per calendar month."""
    return monthly(FlightWarehouse.from_dir(spark, source_dir).loaded).select("year", "month", "month_name", "flights")


def cancellations_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled flights and cancellation rate per calendar month."""
    return monthly(FlightWarehouse.from_dir(spark, source_dir).loaded)


def airport_map_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and mean departure delay per origin airport, with its coordinates."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    agg = wh.loaded.groupBy(F.col("origin_airport").alias("iata_code")).agg(
        F.count(F.lit(1)).cast("long").alias("departures"),
        F.avg("departure_delay").alias("avg_departure_delay"),
    )
    airports = wh.sized(wh.dim_airports.select("iata_code", "airport_name", "city", "state", "latitude", "longitude"), "airports")
    return agg.join(airports, "iata_code", "inner").select(
        "iata_code", "airport_name", "city", "state", "latitude", "longitude", "departures", "avg_departure_delay"
    )


def by_weekday(loaded: DataFrame) -> DataFrame:
    agg = loaded.groupBy("day_of_week").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )
    return agg.select("day_of_week", C.day_name("day_of_week").alias("day_name"), "flights",
                      "avg_departure_delay", "avg_arrival_delay")


def delay_by_day_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean departure and arrival delay per day of the week."""
    return by_weekday(FlightWarehouse.from_dir(spark, source_dir).loaded)


def distance_vs_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scatter points: flights and mean arrival delay per distance value."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    return loaded.where(F.col("distance").isNotNull()).groupBy("distance").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """pairs and Pearson r over rows where both are non-null; null below 2 pairs or for a constant."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
    )
    r = F.when((F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return agg.select("pairs", r.alias("pearson_r"))


def distance_delay_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of distance and arrival delay over loaded flights."""
    return correlation(FlightWarehouse.from_dir(spark, source_dir).loaded, "distance", "arrival_delay")


def findings(wh: FlightWarehouse) -> DataFrame:
    """Busiest carrier, worst/best carrier by departure delay, worst/best month by cancellations, worst weekday.

    The fact is aggregated once into additive parts per (carrier, month,
    weekday). Each part then counts for its carrier, its month and its weekday,
    and every finding is the first of its kind by value, ties to the smaller name.
    """
    parts = wh.loaded.groupBy("airline_code", "year", "month", "day_of_week").agg(*M.partial_aggs(["departure_delay"]))
    kinds = {"airline": F.col("airline_code"), "month": C.year_month_label("year", "month"), "weekday": C.day_name("day_of_week")}
    kind = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), m.alias("member")) for k, m in kinds.items()]))
    members = parts.select(kind.alias("of"), "*").groupBy("of.kind", "of.member").agg(*M.merge_aggs(["departure_delay"]))
    names = wh.sized(wh.dim_airlines.select(F.col("iata_code").alias("member"), "airline_name"), "airlines")
    named = members.join(names, "member", "left").withColumn(
        "member", F.when(F.col("kind") == "airline", F.col("airline_name")).otherwise(F.col("member"))
    )

    flights, delay = F.col("flights").cast("double"), ratio("sum_departure_delay", "n_departure_delay")
    cancelled = ratio("cancelled", "flights")
    found = F.explode(F.array(*[
        F.struct(F.lit(finding).alias("finding"), F.lit(of).alias("of"), value.alias("value"), (value * sign).alias("rank"))
        for finding, of, value, sign in (
            ("most_flights_airline", "airline", flights, -1),
            ("highest_departure_delay_airline", "airline", delay, -1),
            ("lowest_departure_delay_airline", "airline", delay, 1),
            ("highest_cancellation_month", "month", cancelled, -1),
            ("lowest_cancellation_month", "month", cancelled, 1),
            ("highest_delay_weekday", "weekday", delay, -1),
        )
    ]))
    ranked = named.select("kind", "member", found.alias("f")).where("f.of = kind and f.value is not null")
    first = ranked.groupBy("f.finding").agg(F.min(F.struct("f.rank", "member", "f.value")).alias("first"))
    return first.select("finding", "first.member", "first.value")


def best_worst_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline findings of the dashboards."""
    return findings(FlightWarehouse.from_dir(spark, source_dir))


# -- charts of a published warehouse ---------------------------------------

# Groupings of the fact that the charts need, by kind of member.
MEMBERS = {
    "all": (),
    "airline": ("airline_id",),
    "month": ("year", "month"),
    "origin": ("airport_dep_id",),
    "destination": ("airport_arr_id",),
    "weekday": ("day_of_week",),
    "distance": ("distance",),
}

# Dashboard, chart, its kind of member and the measures it shows.
CHARTS = (
    (1, "kpi_cards", "all", ("raw_flights", "flights", "avg_departure_delay", "cancellation_rate", "airlines",
                             "airports", "airlines_listed", "airports_listed")),
    (1, "top_airlines_by_flights", "top_airline", ("flights",)),
    (1, "departure_delay_by_airline", "airline", ("flights", "avg_departure_delay")),
    (1, "flights_per_month", "month", ("flights",)),
    (1, "airport_map_departures", "origin", ("latitude", "longitude", "departures", "avg_departure_delay")),
    (2, "delay_by_day_of_week", "weekday", ("flights", "avg_departure_delay", "avg_arrival_delay")),
    (2, "arrival_delay_by_airline", "airline", ("flights", "avg_arrival_delay")),
    (2, "distance_vs_arrival_delay", "distance", ("flights", "avg_arrival_delay")),
    (3, "cancellation_rate_by_airline", "airline", ("flights", "cancelled", "cancellation_rate")),
    (3, "cancellations_by_month", "month", ("flights", "cancelled", "cancellation_rate")),
)
TOP_AIRLINES = 10


def fact_members(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The group measures of every airline, month, airport, weekday, distance and of all flights, in one pass.

    One row per kind of member and member, with the columns of ``MEMBERS`` that
    identify it.
    """
    columns = [c for names in MEMBERS.values() for c in names]
    dates = F.broadcast(dim_date.select("date_id", "year", "month", "day_of_week"))  # bounded by the calendar
    grouped = fact.join(dates, "date_id").groupingSets([[F.col(c) for c in names] for names in MEMBERS.values()], *columns)
    parts = grouped.agg(F.grouping_id().alias("_id"), *M.partial_aggs())
    # A set's id has a 1 for each column that it leaves out.
    kind = F.lit(None).cast("string")
    for name, kept in MEMBERS.items():
        left_out = int("".join("0" if c in kept else "1" for c in columns), 2)
        kind = F.when(F.col("_id") == left_out, name).otherwise(kind)
    return M.finish(parts.withColumn("kind", kind), ["kind", *columns])


def _plain_number(c: str) -> Column:
    """A double as its shortest plain decimal, such as 550 or 0.25."""
    return F.regexp_replace(F.col(c).cast("decimal(38,15)").cast("string"), r"\.?0+$", "")


def chart_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All charts of the dashboards from the published ``tables``: dashboard, chart, member, measure and value."""
    airlines, airports = tables["dim_airlines"], tables["dim_airports"]
    # A few thousand rows, kept because each chart reads them.
    members = fact_members(tables["fact_flights"], tables["dim_date"]).checkpoint()
    by_airline = members.where("kind = 'airline'").join(airlines, "airline_id").withColumn("member", F.col("iata_code"))
    first = Window.orderBy(F.desc("flights"), "airline_name", "iata_code")  # a row per flying carrier
    origins = members.where("kind = 'origin'").join(airports, F.col("airport_dep_id") == F.col("airport_id"))
    cards = {
        "raw_flights": tables["load_audit"].select(F.col("source_rows").alias("raw_flights")),
        "airlines": members.agg(F.count_distinct("airline_id").alias("airlines")),
        "airports": members.agg(F.size(F.array_union(F.collect_set("airport_dep_id"), F.collect_set("airport_arr_id"))).alias("airports")),
        "airlines_listed": airlines.agg(F.count("*").alias("airlines_listed")),
        "airports_listed": airports.agg(F.count("*").alias("airports_listed")),
    }
    totals = ("flights", "avg_departure_delay", "cancellation_rate")
    # One row per card or a few of them; each card has a value in one row.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cards.values(), members.where("kind = 'all'").select(*totals))
    sources = {
        "all": stacked.agg(F.lit("all").alias("member"), *[F.max(c).alias(c) for c in (*totals, *cards)]),
        "airline": by_airline,
        "top_airline": by_airline.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= TOP_AIRLINES),
        "month": members.where("kind = 'month'").withColumn("member", C.year_month_label("year", "month")),
        "origin": origins.withColumn("member", F.col("iata_code")).withColumn("departures", F.col("flights")),
        "weekday": members.where("kind = 'weekday'").withColumn("member", C.day_name("day_of_week")),
        "distance": members.where("kind = 'distance' and distance is not null").withColumn("member", _plain_number("distance")),
    }
    charts = []
    for dashboard, chart, kind, measures in CHARTS:
        entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        rows = sources[kind].select("member", F.explode(entries).alias("entry"))
        charts.append(rows.select(F.lit(dashboard).alias("dashboard"), F.lit(chart).alias("chart"), "member", "entry.measure", "entry.value"))
    return reduce(DataFrame.unionByName, charts)


def refresh_dashboards(spark: SparkSession, warehouse_dir: str, dashboards_dir: str) -> DataFrame:
    """Compute every chart from the warehouse published last and store them as table ``charts``, replacing earlier ones."""
    snapshot = latest_snapshot(spark, warehouse_dir)
    names = (*WAREHOUSE_TABLES, "load_audit")
    charts = chart_rows({name: read_published(spark, warehouse_dir, name, snapshot) for name in names})
    publish(spark, dashboards_dir, {"charts": charts.coalesce(1)})
    return read_published(spark, dashboards_dir, "charts")


def publish_dashboards(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and publish the warehouse once, then store the charts of all dashboards from its tables."""
    root = warehouse_dir or scratch_dir(spark, "warehouse")
    build_warehouse(spark, FlightWarehouse.from_dir(spark, source_dir), root)
    return refresh_dashboards(spark, root, join_path(root, "dashboards"))
