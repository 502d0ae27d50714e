"""Delays seen in context: against peers, as known before the flight, and as full dates and times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot.functions import calendar as C
from stardepot.plans.flights import FlightWarehouse

DAY = 1440  # minutes


def delay_against_peers(loaded: DataFrame) -> DataFrame:
    """Per carrier, its mean departure delay and that of others at the same airports and months.

    Flights are first added up by carrier, airport and month. The peers of a
    cell are then all others of its airport and month, and count as often as the
    carrier flies there. Cells without peers are left out.
    """
    cells = loaded.where("cancelled = 0").groupBy("airline_code", "origin_airport", "year", "month").agg(
        F.count("*").alias("flights"), F.sum("departure_delay").alias("delay")
    )
    place = Window.partitionBy("origin_airport", "year", "month")
    others = cells.withColumn("peers", F.sum("flights").over(place) - F.col("flights")).withColumn(
        "peer_delay", F.sum("delay").over(place) - F.col("delay")
    )
    weighted = F.sum(F.col("flights") * F.col("peer_delay") / F.col("peers"))
    return others.where("peers > 0").groupBy(F.col("airline_code").alias("iata_code")).agg(
        F.sum("flights").alias("flights"),
        (F.sum("delay") / F.sum("flights")).alias("avg_departure_delay"),
        (weighted / F.sum("flights")).alias("peer_avg_departure_delay"),
    )


def airline_delay_against_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers beside the other carriers of the airports and months they fly in."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    names = wh.sized(wh.dim_airlines.select("iata_code", "airline_name"), "airlines")
    return delay_against_peers(wh.loaded).join(names, "iata_code").select(
        "iata_code", "airline_name", "flights", "avg_departure_delay", "peer_avg_departure_delay"
    )


def _clock_minutes(clock: str) -> Column:
    """Minutes after midnight of an hhmm value; null unless it is a clock time (2400 ends the day)."""
    value = F.col(clock)
    return F.when(value.between(0, 2400) & (value % 100 < 60), F.floor(value / 100) * 60 + value % 100)


def with_timestamps(records: DataFrame) -> DataFrame:
    """record_id with the flight's planned and actual departure and arrival as local dates and times.

    The planned arrival is the moment with the reported clock time nearest to
    the departure plus the scheduled minutes, the earlier of two equally near.
    Time zones make up the difference. Cancelled flights have no actual times.
    """
    midnight = C.date_from_parts("year", "month", "day").cast("timestamp_ntz")
    departure, arrival = _clock_minutes("scheduled_departure"), _clock_minutes("scheduled_arrival")
    days = F.ceil((departure + F.col("scheduled_time") - arrival) / DAY - 0.5)
    planned = {"scheduled_departure_at": departure, "scheduled_arrival_at": arrival + days * DAY}
    flown = F.col("cancelled") != 1
    actual = {
        "departed_at": F.when(flown, planned["scheduled_departure_at"] + F.col("departure_delay")),
        "arrived_at": F.when(flown, planned["scheduled_arrival_at"] + F.col("arrival_delay")),
    }
    at = lambda minutes: midnight + F.make_dt_interval(secs=(minutes * 60).cast("decimal(18,6)"))
    return records.select("record_id", *[at(minutes).alias(name) for name, minutes in (planned | actual).items()])


def flight_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local departure and arrival times of every loaded record."""
    return with_timestamps(FlightWarehouse.from_dir(spark, source_dir).valid)


HISTORY_GROUPS = {
    "airline": ("airline_code",),
    "origin": ("origin_airport",),
    "route": ("origin_airport", "destination_airport"),
}


def delays_known_before(loaded: DataFrame, n: int = 28) -> DataFrame:
    """record_id with the number and mean departure delay of earlier flights of its airline, origin and route.

    A flight counts for later dates up to ``n`` days after its own, from the
    day after it landed as a record. So it is added to its group's total on one
    date and taken off on another, and running totals by date give what was
    known at the start of each day.
    """
    date = C.date_from_parts("year", "month", "day")
    dated = loaded.withColumn("date", F.unix_date(date).cast("long"))
    landed = F.floor(F.unix_seconds("received_at") / 86400)
    flown = dated.where("cancelled = 0").withColumn("start", F.greatest("date", landed) + 1).where(F.col("start") <= F.col("date") + n)
    out = dated.select("record_id", "date", "airline_code", "origin_airport", "destination_airport")
    for name, keys in HISTORY_GROUPS.items():
        spans = flown.groupBy(*keys, "start", "date").agg(
            F.count("*").alias("flights"), F.count("departure_delay").alias("delays"), F.sum("departure_delay").alias("delay"))
        ends = F.explode(F.array(
            F.struct(F.col("start").alias("date"), F.lit(1).alias("sign")),
            F.struct((F.col("date") + n + 1).alias("date"), F.lit(-1).alias("sign")),
        ))
        sums = ("flights", "delays", "delay")
        changes = spans.withColumn("end", ends).select(*keys, "end.date", *[(F.coalesce(c, F.lit(0)) * F.col("end.sign")).alias(c) for c in sums])
        # Dates with flights but no change of the total need a row too.
        asked = dated.select(*keys, "date", *[F.lit(0).alias(c) for c in sums]).distinct()
        daily = changes.unionByName(asked).groupBy(*keys, "date").agg(*[F.sum(c).alias(c) for c in sums])
        upto = Window.partitionBy(*keys).orderBy("date")
        totals = daily.select(*keys, "date", *[F.sum(c).over(upto).alias(c) for c in sums])
        known = totals.select(
            *keys, "date", F.col("flights").cast("long").alias(f"{name}_flights"),
            F.when(F.col("delays") > 0, F.col("delay") / F.col("delays")).alias(f"{name}_avg_delay"))
        out = out.join(known, [*keys, "date"])
    return out.select("record_id", *[f"{name}_{part}" for name in HISTORY_GROUPS for part in ("flights", "avg_delay")])


def known_delay_history(spark: SparkSession, source_dir: str, n: int = 28) -> DataFrame:
    """Recent delays around every loaded record, as known before its flight date."""
    return delays_known_before(FlightWarehouse.from_dir(spark, source_dir).loaded, n)
