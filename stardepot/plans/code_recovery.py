"""Which listed airports unknown numeric ids stand for, told by the distances of their routes.

For some weeks a source reported its own numeric ids instead of airport codes,
and the load rejects those flights. Each flight still has its distance, and no
two airports are equally far from all others:

1. The distances flown from an id are compared with those flown from each listed
   airport. Busy ids match one airport far better than any other; they are the
   first anchors.
2. A route from an id to an anchor leaves only the airports at that distance
   from it. Where several such routes agree on one airport, and coordinates
   don't contradict it, the id becomes an anchor too. This repeats until no
   anchor is added.
3. Flights between recovered airports are loaded by the usual rules. Ids that
   stay in doubt, or share an airport with another id, stay rejected.

All steps but the first and the last work on distinct routes, whose number is
bounded by the airports, not by the flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.plans.flights import FlightWarehouse
from stardepot.sources.tables import join_path, scratch_dir, write_table

NUMERIC_ID = "^[0-9]+$"
FIRST_ROUTES = 10  # matching distances that make a first anchor
ANCHOR_ROUTES = 3  # routes to anchors that must agree
MARGIN = 2.0  # times the matches of the second-best airport
AGREEING = 0.9  # of an id's routes to anchors
TOLERANCE = 1.0  # miles between a reported and a computed distance
EARTH_RADIUS = 3958.8  # miles


def great_circle(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Miles between two places given in degrees; null if a coordinate is."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def distinct_routes(records: DataFrame) -> DataFrame:
    """here, there and distance of each route, seen from both of its ends."""
    ends = F.explode(F.array(
        F.struct(F.col("origin_airport").alias("here"), F.col("destination_airport").alias("there")),
        F.struct(F.col("destination_airport").alias("here"), F.col("origin_airport").alias("there")),
    ))
    once = records.where("distance is not null").select("origin_airport", "destination_airport", "distance").distinct()
    return once.select(ends.alias("end"), "distance").select("end.here", "end.there", "distance").distinct()


def _clear_winners(matches: DataFrame, least: int) -> DataFrame:
    """``matches(id, airport, agree)`` that stand out: the best airport of an id, if no other id claims it as well."""
    by_id = Window.partitionBy("id").orderBy(F.desc("agree"), "airport")
    ranked = matches.withColumn("place", F.row_number().over(by_id)).withColumn("runner_up", F.coalesce(F.lead("agree").over(by_id), F.lit(0)))
    clear = ranked.where((F.col("place") == 1) & (F.col("agree") >= least) & (F.col("agree") >= MARGIN * F.col("runner_up")))
    claims = F.count("*").over(Window.partitionBy("airport"))
    return clear.withColumn("claims", claims).where("claims = 1").select("id", "airport", "agree", "runner_up")


def match_ids(unknown: DataFrame, known: DataFrame, airports: DataFrame) -> DataFrame:
    """id, airport, agree and runner_up of every id told apart, from its routes and those between listed airports.

    ``unknown`` and ``known`` are routes as :func:`distinct_routes` gives them;
    ``unknown`` starts at an id and may end at an id or a listed airport.
    """
    shared = unknown.join(known.select(F.col("here").alias("airport"), "distance").distinct(), "distance")
    anchors = _clear_winners(
        shared.groupBy(F.col("here").alias("id"), "airport").agg(F.count("*").alias("agree")), FIRST_ROUTES
    ).checkpoint()
    places = airports.select("iata_code", "latitude", "longitude")
    one, two = places.toDF("airport", "lat1", "lon1"), places.toDF("anchor", "lat2", "lon2")
    found = anchors.count()
    while True:
        # Routes to anchors, with listed airports as anchors of themselves.
        fixed = anchors.select(F.col("id").alias("there"), F.col("airport").alias("anchor")).union(places.select("iata_code", "iata_code"))
        open_ids = unknown.join(anchors.select(F.col("id").alias("here")), "here", "left_anti").join(fixed, "there")
        taken = anchors.select("airport")
        flown = known.select(F.col("there").alias("anchor"), F.col("here").alias("airport"), "distance")
        pairs = open_ids.join(flown, ["anchor", "distance"]).join(taken, "airport", "left_anti").select("here", "airport").distinct()
        apart = F.abs(great_circle("lat1", "lon1", "lat2", "lon2") - F.col("distance"))
        judged = pairs.join(open_ids, "here").join(one, "airport").join(two, "anchor").groupBy(F.col("here").alias("id"), "airport").agg(
            F.count_if(apart <= TOLERANCE).alias("agree"), F.count_if(apart > TOLERANCE).alias("against")
        )
        sound = judged.where(F.col("agree") >= AGREEING * (F.col("agree") + F.col("against"))).drop("against")
        anchors = anchors.union(_clear_winners(sound, ANCHOR_ROUTES)).checkpoint()
        total = anchors.count()
        if total == found:
            return anchors
        found = total


def recover_codes(wh: FlightWarehouse) -> DataFrame:
    """id, airport, agree and runner_up of every numeric id that could be told from the rejected flights' distances."""
    numeric = lambda c: F.col(c).rlike(NUMERIC_ID)
    rejected = wh.rejected.where(numeric("origin_airport") | numeric("destination_airport"))
    unknown = distinct_routes(rejected).where(numeric("here")).checkpoint()
    return match_ids(unknown, distinct_routes(wh.loaded).checkpoint(), wh.airports)


def recovered_flights(wh: FlightWarehouse, codes: DataFrame) -> DataFrame:
    """Rejected flights that load once their ids are replaced by ``codes(id, airport)``, with all record columns.

    A flight that is also loaded under its proper codes isn't added again.
    """
    origin = codes.select(F.col("id").alias("origin_airport"), F.col("airport").alias("_origin"))
    destination = codes.select(F.col("id").alias("destination_airport"), F.col("airport").alias("_destination"))
    recoded = wh.rejected.join(origin, "origin_airport", "left").join(destination, "destination_airport", "left").withColumns({
        "origin_airport": F.coalesce("_origin", "origin_airport"),
        "destination_airport": F.coalesce("_destination", "destination_airport"),
    })
    added = FlightWarehouse(recoded.select(*S.FLIGHT_RECORD_NAMES), wh.carriers, wh.airfields).loaded
    present = wh.loaded.select(*[F.col(c).alias(f"_{c}") for c in S.FLIGHT_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in S.FLIGHT_KEY]
    return added.join(present, same, "left_anti")


def recover_numeric_airport_codes(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Match numeric airport ids to listed airports and store the flights that load with them.

    One row per numeric id in the rejected flights: ``airport_id``; ``iata_code``
    and ``airport_name``, null if in doubt; ``routes``, its distinct routes;
    ``agreeing_routes``, those that spoke for the airport, and
    ``runner_up_routes``, those for the second-best; ``rejected_flights`` and
    ``recovered_flights``, the flights from or to it before and now. The
    flights themselves are in table ``recovered_flights`` under ``target_dir``.
    """
    wh = FlightWarehouse.from_dir(spark, source_dir)
    codes = recover_codes(wh)
    path = join_path(target_dir or scratch_dir(spark, "recovered"), "recovered_flights")
    write_table(recovered_flights(wh, codes), path)

    def flights(df: DataFrame, name: str) -> DataFrame:
        """Flights per airport that they touch."""
        ends = F.explode(F.array_distinct(F.array("origin_airport", "destination_airport")))
        return df.select(ends.alias("code")).groupBy("code").agg(F.count("*").alias(name))

    routes = distinct_routes(wh.rejected).groupBy(F.col("here").alias("code")).agg(F.count("*").alias("routes"))
    loaded = flights(spark.read.parquet(path), "recovered_flights").withColumnRenamed("code", "airport")
    ids = flights(wh.rejected, "rejected_flights").where(F.col("code").rlike(NUMERIC_ID))
    named = codes.join(wh.airports.select(F.col("iata_code").alias("airport"), "airport_name"), "airport")
    return ids.join(routes, "code", "left").join(named, F.col("code") == F.col("id"), "left").join(loaded, "airport", "left").select(
        F.col("code").alias("airport_id"), F.col("airport").alias("iata_code"), "airport_name",
        F.coalesce("routes", F.lit(0)).alias("routes"), F.col("agree").alias("agreeing_routes"),
        F.col("runner_up").alias("runner_up_routes"), "rejected_flights",
        F.coalesce("recovered_flights", F.lit(0)).alias("recovered_flights"),
    )
