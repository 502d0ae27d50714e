"""Versions of the warehouse that a loading job publishes, and removal of those nobody needs.

A job that publishes the warehouse again and again leaves one full set of tables
behind each time. :class:`WarehouseVersions` keeps a job's versions in a fresh
folder of its own and removes old ones from there. It never touches a folder it
was given or one that another job wrote.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.plans.flights import FACT_SOURCE, FlightWarehouse, read_sources
from stardepot.plans.warehouse import build_warehouse
from stardepot.sources.tables import join_path, latest_snapshot, read_published, scratch_dir

KEEP_DAYS = 365


class WarehouseVersions:
    """The versions one job published, each named by its ``version_end``: it holds what landed before that day."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = scratch_dir(spark, "warehouse-versions")
        self.snapshots: dict[date, str] = {}

    def publish(self, version_end: date, warehouse: FlightWarehouse) -> int:
        """Check and publish ``warehouse`` as the newest version; returns its number of fact rows."""
        build_warehouse(self.spark, warehouse, self.root)
        self.snapshots[version_end] = latest_snapshot(self.spark, self.root)
        return self.read(version_end, "fact_flights").count()

    def read(self, version_end: date, table: str) -> DataFrame:
        return read_published(self.spark, self.root, table, self.snapshots[version_end])

    def needed(self, keep_days: int = KEEP_DAYS, in_use: Collection[date] = ()) -> set[date]:
        """Versions at most ``keep_days`` older than the newest one, and those that readers hold."""
        newest = max(self.snapshots, default=None)
        return {end for end in self.snapshots if end in in_use or (newest - end).days <= max(keep_days, 0)}

    def remove_old(self, keep_days: int = KEEP_DAYS, in_use: Collection[date] = ()) -> set[date]:
        """Delete the stored data of versions that aren't needed; returns the versions kept.

        A version's commit goes first, so that nobody starts to read a set of
        tables that is going away. A removal stopped part-way is finished by the
        next one, and what is already gone is passed over.
        """
        kept = self.needed(keep_days, in_use)
        for end in sorted(self.snapshots.keys() - kept):
            for part in ("commits", "snapshots"):
                self._delete(join_path(self.root, part, self.snapshots[end]))
            del self.snapshots[end]
        return kept

    def _delete(self, folder: str) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def _version_end() -> Column:
    """The first day after the calendar quarter (UTC) in which a record landed."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    return F.add_months(F.trunc(day, "quarter"), 3)


def landing_quarters(records: DataFrame) -> list[date]:
    """The first day after each calendar quarter (UTC) in which records landed, in order."""
    ends = records.select(_version_end().alias("version_end")).distinct()
    return sorted(row.version_end for row in ends.collect())  # four a year


def marked_history(wh: FlightWarehouse) -> DataFrame:
    """Every record that some version keeps, marked as in the load, with the versions that keep it.

    ``since`` is the first of them. ``until`` is the first that has a smaller
    record_id of the same flight instead, if any. So the records are deduplicated
    and checked once for all versions.
    """
    records = wh.conformed.select(*FACT_SOURCE, _version_end().alias("since"))
    smaller = Window.partitionBy(*S.FLIGHT_KEY).orderBy("record_id", "since").rowsBetween(Window.unboundedPreceding, -1)
    kept = records.withColumn("until", F.min("since").over(smaller)).where("until is null or until > since")
    return wh.mark(kept)


def expire_warehouse_versions(
    spark: SparkSession, source_dir: str, keep_days: int = KEEP_DAYS, in_use: Collection[date] = ()
) -> DataFrame:
    """Publish the warehouse after each quarter of landed records, then remove the versions nobody needs.

    One row per published version: version_end, the fact rows it held, and
    whether it was kept.
    """
    sources, versions = read_sources(spark, source_dir), WarehouseVersions(spark)
    history = marked_history(FlightWarehouse(sources.records, sources.carriers, sources.airfields))
    history.persist(StorageLevel.MEMORY_AND_DISK)
    fact_rows = {}
    for end in landing_quarters(sources.records):
        midnight = datetime(end.year, end.month, end.day, tzinfo=timezone.utc)
        landed = sources.records.where(F.col("received_at") < F.lit(midnight))
        version = FlightWarehouse(landed, sources.carriers, sources.airfields)
        current = (F.col("since") <= F.lit(end)) & (F.col("until").isNull() | (F.col("until") > F.lit(end)))
        version.lean.marked = history.where(current).drop("since", "until")
        fact_rows[end] = versions.publish(end, version)
    history.unpersist()
    kept = versions.remove_old(keep_days, in_use)
    rows = [(end, count, end in kept) for end, count in fact_rows.items()]
    return spark.createDataFrame(rows, "version_end date, fact_rows long, kept boolean")
