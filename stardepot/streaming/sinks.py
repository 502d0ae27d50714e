"""Running result tables of streams, kept as numbered versions.

:func:`versioned_merge` builds each version of a small table (one row per
group) from the version before it and the changes of one micro-batch. A batch
replayed after a failure has its old number and rebuilds the same version, so
nothing counts twice. Readers take the last committed version alone, however
many batches came before it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.sources.tables import join_path


def _committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version long, committed_at long").json(join_path(root, "_commits", "*"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    commits = _committed_versions(spark, root)
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("version") < before)
    return commits.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(join_path(root, f"v={version}"))


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The last committed version, or no rows of ``schema`` before the first one."""
    version = latest_version(spark, root)
    return spark.createDataFrame([], schema) if version is None else read_version(spark, root, version)


def versioned_merge(
    spark: SparkSession,
    root: str,
    batch_id: int,
    changes: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Write version ``batch_id`` = merge(previous committed version, changes), then commit it.

    The first version is ``changes`` itself.
    """
    previous = latest_version(spark, root, before=batch_id)
    merged = changes if previous is None else merge(read_version(spark, root, previous), changes)
    merged.write.mode("overwrite").parquet(join_path(root, f"v={batch_id}"))
    marker = spark.createDataFrame([(batch_id, time.time_ns())], "version long, committed_at long")
    marker.coalesce(1).write.mode("overwrite").json(join_path(root, "_commits", f"{batch_id:012d}"))
