"""Profiling and cleaning reports over the landed flight records.

Each public function of the form ``name(spark, source_dir)`` reads the landed
tables under ``source_dir`` and returns one report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.functions import calendar as C
from stardepot.functions.numeric import percent, ratio
from stardepot.operators.quality import missing_profile
from stardepot.plans.flights import FlightWarehouse


def conform_flight_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed record, typed and normalised (see :func:`conform_records`)."""
    return FlightWarehouse.from_dir(spark, source_dir).conformed


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and percent of each of the 31 source columns that has any."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    return missing_profile(wh.conformed, S.FLIGHT_SOURCE_NAMES)


def duplicate_flight_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record dropped by deduplication, with the record kept in its place."""
    return FlightWarehouse.from_dir(spark, source_dir).dropped


def rejected_flight_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept records excluded for an unknown carrier or airport code, and which codes failed."""
    wh = FlightWarehouse.from_dir(spark, source_dir)
    return wh.rejected.select(
        "record_id", "airline_code", "origin_airport", "destination_airport",
        "bad_airline", "bad_origin", "bad_destination",
    )


def unknown_codes(rejected: DataFrame) -> DataFrame:
    """Per (role, unknown code): rejected records carrying it and its first flight month."""
    roles = F.array(
        F.struct(F.lit("airline").alias("role"), F.col("airline_code").alias("code"), F.col("bad_airline").alias("bad")),
        F.struct(F.lit("origin").alias("role"), F.col("origin_airport").alias("code"), F.col("bad_origin").alias("bad")),
        F.struct(F.lit("destination").alias("role"), F.col("destination_airport").alias("code"), F.col("bad_destination").alias("bad")),
    )
    per_role = rejected.select("year", "month", F.explode(roles).alias("r")).where("r.bad")
    grouped = per_role.groupBy(F.col("r.role").alias("role"), F.col("r.code").alias("code")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct("year", "month")).alias("first"),
    )
    return grouped.select(
        "role", "code", F.col("records").cast("long"),
        F.col("first.year").alias("first_year"), F.col("first.month").alias("first_month"),
    )


def unknown_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnose code mismatches: per unknown code and role, its rejected records and first month."""
    return unknown_codes(FlightWarehouse.from_dir(spark, source_dir).rejected)


def audit(wh: FlightWarehouse, fact: DataFrame | None = None, source_rows: int | None = None) -> DataFrame:
    """One row: source_rows, duplicates, invalid, loaded and invalid_pct.

    ``loaded`` is counted from the rows of ``fact`` (default: the loaded
    records), apart from the other figures. So source_rows = duplicates +
    invalid + loaded holds only when the load lost or added no row. A caller
    that has already counted the source rows passes ``source_rows``.
    """
    names, rows = ("source_rows", "kept", "invalid", "loaded"), F.count(F.lit(1))

    def part(df: DataFrame, **counts) -> DataFrame:
        return df.agg(*[counts.get(c, F.lit(0)).cast("long").alias(c) for c in names])

    bad = F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination")
    stacked = part(wh.marked, kept=rows, invalid=F.count_if(bad)).unionByName(
        part(wh.loaded if fact is None else fact, loaded=rows)
    )
    if source_rows is None:
        stacked = stacked.unionByName(part(wh.conformed, source_rows=rows))
    total = stacked.agg(*[F.sum(c).alias(c) for c in names])
    if source_rows is not None:
        total = total.withColumn("source_rows", F.lit(source_rows).cast("long"))
    return total.select(
        "source_rows", (F.col("source_rows") - F.col("kept")).alias("duplicates"), "invalid", "loaded",
        percent("invalid", "source_rows").alias("invalid_pct"),
    )


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the load: source rows = duplicates + invalid + loaded."""
    return audit(FlightWarehouse.from_dir(spark, source_dir))


def airports_missing_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports, those without a latitude (the staging figure) and those missing either coordinate."""
    airports = FlightWarehouse.from_dir(spark, source_dir).airports
    return airports.agg(
        F.count(F.lit(1)).cast("long").alias("airports"),
        F.count_if(F.col("latitude").isNull()).cast("long").alias("missing_latitude"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).cast("long").alias("missing_any"),
    )


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days inside the flight date span on which no record at all was flown."""
    conformed = FlightWarehouse.from_dir(spark, source_dir).conformed
    dates = conformed.select(C.try_date_from_parts("year", "month", "day").alias("d")).where("d IS NOT NULL").distinct()
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    # The span is one row; the calendar it expands to is bounded by its length in days.
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("gap_date"))
    return days.join(dates, days["gap_date"] == dates["d"], "left_anti")


def weekday_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose reported weekday disagrees with the calendar, or whose date does not exist."""
    return mismatched_weekdays(FlightWarehouse.from_dir(spark, source_dir).conformed)


def mismatched_weekdays(conformed: DataFrame) -> DataFrame:
    """Per (date, reported weekday) that disagrees with the calendar or names no real date: the records."""
    grouped = conformed.groupBy("year", "month", "day", "day_of_week").agg(F.count(F.lit(1)).cast("long").alias("records"))
    with_cal = grouped.withColumn(
        "calendar_weekday", C.calendar_weekday(C.try_date_from_parts("year", "month", "day"))
    )
    bad = with_cal.where(
        F.col("calendar_weekday").isNull() | ~F.col("calendar_weekday").eqNullSafe(F.col("day_of_week"))
    )
    return bad.select("year", "month", "day", "day_of_week", "calendar_weekday", "records")


def late_records(conformed: DataFrame, threshold_days: int = 7) -> DataFrame:
    """How late records land after their flight date, per flight month.

    The lag is received_at minus midnight UTC of the flight date, in seconds;
    a date that does not exist has no lag (it is neither late nor the worst).
    """
    midnight = F.unix_date(C.try_date_from_parts("year", "month", "day")).cast("long") * 86400
    lag_seconds = F.unix_micros(F.col("received_at")) / 1_000_000 - midnight
    rows = conformed.select("year", "month", lag_seconds.alias("lag"))
    grouped = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.col("lag") > threshold_days * 86400).cast("long").alias("late_records"),
        F.max("lag").alias("_max_lag"),
    )
    return grouped.select(
        "year", "month", "records", "late_records",
        ratio("late_records", "records").alias("late_share"),
        F.floor(F.col("_max_lag") / 86400).cast("int").alias("max_lag_days"),
    )


def late_record_report(spark: SparkSession, source_dir: str, threshold_days: int = 7) -> DataFrame:
    """Per flight month: records, those landing more than ``threshold_days`` late, and the worst lag."""
    return late_records(FlightWarehouse.from_dir(spark, source_dir).conformed, threshold_days)


def loaded_flight_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned records behind the fact, with every source column."""
    return FlightWarehouse.from_dir(spark, source_dir).loaded


def resent_changes(conformed: DataFrame) -> DataFrame:
    """Per source column outside the natural key, how many re-sent flights differ there between first and last record.

    Exact repeats of one record don't make a flight re-sent. One aggregation
    keeps both records of each flight.
    """
    columns = [c for c in S.FLIGHT_SOURCE_NAMES if c not in S.FLIGHT_KEY]
    record = F.struct("record_id", *columns)
    flights = conformed.groupBy(*S.FLIGHT_KEY).agg(F.min_by(record, "record_id").alias("first"), F.max_by(record, "record_id").alias("last"))
    resent = flights.where("first.record_id < last.record_id")

    def counts(c: str) -> dict[str, Column]:
        first, last = F.col(f"first.{c}"), F.col(f"last.{c}")
        return {
            "changed": F.count_if(~first.eqNullSafe(last)),
            "filled_later": F.count_if(first.isNull() & last.isNotNull()),
            "emptied_later": F.count_if(first.isNotNull() & last.isNull()),
        }

    one_row = resent.agg(F.count("*").alias("resent_flights"), *[
        F.struct(F.lit(c).alias("column_name"), *[n.alias(kind) for kind, n in counts(c).items()]).alias(c) for c in columns
    ])
    listed = one_row.select("resent_flights", F.explode(F.array(*columns)).alias("c"))
    return listed.select("c.column_name", "resent_flights", "c.changed", "c.filled_later", "c.emptied_later")


def resent_record_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What keeping the first record of a re-sent flight discards, column by column."""
    return resent_changes(FlightWarehouse.from_dir(spark, source_dir).conformed)


def quality_alerts(wh: FlightWarehouse, rise: float = 0.05, days: int = 28) -> DataFrame:
    """Per landing day and check, the share of records it marks against the share over the ``days`` before.

    An alert is raised when the share exceeds the usual one by more than ``rise``.
    """
    first = F.min("record_id").over(Window.partitionBy(*S.FLIGHT_KEY))  # a key has a few records
    records = wh.mark(wh.conformed.withColumn("first_id", first))
    checks = {
        "unknown_code": F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination"),
        "missing_delay": (F.col("cancelled") == 0) & F.col("departure_delay").isNull(),
        "resent": F.col("record_id") > F.col("first_id"),
    }
    day = F.floor(F.unix_seconds("received_at") / 86400).cast("int").alias("day")
    daily = records.groupBy(day).agg(F.count("*").alias("records"), *[F.count_if(marks).alias(name) for name, marks in checks.items()])
    listed = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("marked")) for name in checks]))
    before = Window.partitionBy("check_name").orderBy("day").rangeBetween(-days, -1)  # bounded by the calendar
    shares = daily.select("day", "records", listed.alias("c")).select(
        "day", "c.check_name", "records", "c.marked", ratio("c.marked", "records").alias("share")
    ).withColumn("usual_share", ratio(F.sum("marked").over(before), F.sum("records").over(before)))
    alert = F.coalesce(F.col("share") > F.col("usual_share") + rise, F.lit(False))
    return shares.select(F.date_from_unix_date("day").alias("landing_day"), "check_name", "records", "marked", "share", "usual_share", alert.alias("alert"))


def landing_quality_alerts(spark: SparkSession, source_dir: str, rise: float = 0.05) -> DataFrame:
    """Days on which landed records suddenly got worse."""
    return quality_alerts(FlightWarehouse.from_dir(spark, source_dir), rise)
