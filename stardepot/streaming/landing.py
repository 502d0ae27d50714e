"""Landing counts: records per hour of landing time and carrier, as a stream.

Windows are tumbling hours of received_at (UTC, aligned to whole hours),
grouped with the carrier code. Each micro-batch is counted by itself and added
to a running table of one row per hour and carrier, so no record is dropped
for lateness and no streaming state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.sources.tables import join_path, scratch_dir
from stardepot.streaming.facts import landed_records
from stardepot.streaming.sinks import read_current, versioned_merge

_GROUP = ("window_start", "window_end", "airline_code")
_SCHEMA = "window_start timestamp, window_end timestamp, airline_code string, records long"


def _add(counts: DataFrame, more: DataFrame) -> DataFrame:
    return counts.unionByName(more).groupBy(*_GROUP).agg(F.sum("records").alias("records"))


def start_landing_counts(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    spark, counts_dir = records.sparkSession, join_path(out_dir, "counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("received_at", "1 hour").alias("w"), "airline_code").agg(
            F.count(F.lit(1)).alias("records")
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "airline_code", "records")
        versioned_merge(batch.sparkSession, counts_dir, batch_id, counts, _add)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        records.writeStream.foreachBatch(sink)
        .option("checkpointLocation", join_path(checkpoint, "landing")).trigger(**trigger).start()
    )


def current_landing_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, join_path(out_dir, "counts"), _SCHEMA)


def stream_landing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the landing-count stream over every landed record file and return the counts."""
    work = scratch_dir(spark, "stream-landing")
    q = start_landing_counts(landed_records(spark, source_dir), join_path(work, "out"), join_path(work, "checkpoint"))
    q.awaitTermination()
    return current_landing_counts(spark, join_path(work, "out"))
