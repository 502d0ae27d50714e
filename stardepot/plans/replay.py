"""Rejected flights kept for later: loaded once the lists know their codes, without loading everything again.

Every load publishes two tables together: the fact rows it ``added`` and all
``rejects`` that remain. The fact is what all loads added. A replay checks only
the stored rejects against the lists as they are now. Since both tables are
committed at once, a stopped replay neither loses a flight nor adds it twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.plans.flights import FlightWarehouse, fill_operated
from stardepot.plans.incremental import OUTPUT_COLUMNS
from stardepot.sources.tables import committed_snapshots, publish, read_published


def _load_marked(spark: SparkSession, marked: DataFrame, state_dir: str) -> DataFrame:
    """Publish the known flights of ``marked`` as added and the others as rejects; returns the added ones."""
    unknown = F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination")
    tables = {
        "added": fill_operated(marked.where(~unknown)).select(*OUTPUT_COLUMNS),
        "rejects": marked.where(unknown).select(*S.FLIGHT_RECORD_NAMES),
    }
    return read_published(spark, state_dir, "added", publish(spark, state_dir, tables))


def load_keeping_rejects(spark: SparkSession, wh: FlightWarehouse, state_dir: str) -> DataFrame:
    """Load the warehouse's deduplicated records into a new ``state_dir``; returns the fact rows."""
    return _load_marked(spark, wh.marked, state_dir)


def replay_rejects(spark: SparkSession, state_dir: str, carriers: DataFrame, airfields: DataFrame) -> DataFrame:
    """Load the stored rejects whose three codes are all listed now; returns the fact rows added."""
    rejects = stored_rejects(spark, state_dir)
    return _load_marked(spark, FlightWarehouse(rejects, carriers, airfields).mark(rejects), state_dir)


def stored_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """The records that are still rejected."""
    return read_published(spark, state_dir, "rejects")


def stored_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact rows that all loads and replays added."""
    return reduce(DataFrame.unionByName, [read_published(spark, state_dir, "added", s) for s in committed_snapshots(spark, state_dir)])
