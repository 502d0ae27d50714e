"""Surrogate keys: dense integers 1..N in a chosen order.

Three strategies, by table size and order:

* :func:`dimension_keys` numbers a small table with one ordered window. All
  rows meet in one task, so use it only for tables whose size is bounded by a
  reference list or the calendar (dimensions).
* :func:`number_rows` numbers a table of any size. Rows are range-partitioned
  on the order column, sorted within partitions and stored, so the partition
  bounds are fixed. No task sees more than one partition of rows.
* :func:`number_placed` numbers rows that already lie in order within groups,
  such as the lines of a file, without moving them.

The last two count each group or partition, and a broadcast table of running
offsets (one row for each) turns a row's position there into a global number.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; fails when none is set."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach)"
        )
    return path


def dimension_keys(df: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """``df`` with ``id_col`` = 1..N by ``order`` (ties broken by the remaining columns)."""
    order = list(order) + [c for c in df.columns if c not in order]
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.select(F.row_number().over(w).cast("int").alias(id_col), *df.columns)


def number_rows(df: DataFrame, order: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = 1..N (bigint) in ascending ``order``; ``order`` must be unique.

    Needs the session's checkpoint folder (``spark.checkpoint.dir``), where the
    ordered rows are stored.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(order).asc_nulls_first())
        .sortWithinPartitions(F.col(order).asc_nulls_first())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return number_placed(ranged, ["_part"], "_pos", id_col)


def number_placed(df: DataFrame, groups: Sequence[str], position: str, id_col: str) -> DataFrame:
    """``df`` with ``id_col`` = 1..N (bigint) by ``groups`` and ``position``, which are dropped.

    Within a group, ``position`` must rise by one from row to row. The rows are
    stored once in the checkpoint folder, so that positions stay as they are.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/numbered-{uuid.uuid4().hex}"
    df.write.parquet(path)
    placed = df.sparkSession.read.schema(df.schema).parquet(path)
    counts = placed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.min(position).alias("_first"))
    running = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # One row per group: bounded by the number of partitions or file splits.
    numbered = placed.join(F.broadcast(offsets), list(groups))
    return numbered.select(
        (F.col("_offset") + F.col(position) - F.col("_first") + 1).cast("long").alias(id_col),
        *[c for c in df.columns if c not in (*groups, position)],
    )
