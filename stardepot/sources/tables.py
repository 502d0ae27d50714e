"""Parquet tables: layout on write and all-or-nothing publishing of table sets.

A load that replaces several tables writes them all into a new snapshot
folder and only then records a commit for that snapshot. Readers resolve the
latest commit, so they see either the previous set of tables or the new one,
never a mix: a load stopped part-way leaves no commit and is simply run
again. Older snapshots stay in place until the job that wrote them removes them
(see ``plans.versions``); commits that go meanwhile don't disturb a reader.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.operators.keys import checkpoint_dir


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    return join_path(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet, optionally partitioned into folders and sorted within files.

    Partition folders let a filter on those columns skip whole folders;
    sorting within files tightens the row-group min/max statistics that
    Parquet filter pushdown uses on the sort columns. Rows of a folder are
    brought together, and adaptive execution splits those of a large one, such
    as a busy month, over as many tasks as its size asks for.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_snapshot_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    root: str,
    snapshot: str,
    tables: Mapping[str, DataFrame],
    layouts: Mapping[str, dict] | None = None,
) -> None:
    """Write ``tables`` into snapshot folder ``snapshot`` under ``root``, uncommitted."""
    layouts = dict(layouts or {})
    for name, df in tables.items():
        write_table(df, snapshot_path(root, snapshot, name), **layouts.get(name, {}))


def commit_snapshot(spark: SparkSession, root: str, snapshot: str, names: Sequence[str]) -> None:
    """Record ``snapshot`` as the current set of tables under ``root``."""
    commit = spark.range(1).select(
        F.lit(snapshot).alias("snapshot"),
        F.array(*[F.lit(n) for n in sorted(names)]).alias("tables"),
        F.lit(time.time_ns()).cast("long").alias("committed_at"),
    )
    commit.coalesce(1).write.mode("overwrite").json(join_path(root, "commits", snapshot))


def snapshot_path(root: str, snapshot: str, name: str) -> str:
    return join_path(root, "snapshots", snapshot, name)


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], layouts: Mapping[str, dict] | None = None) -> str:
    """Write ``tables`` as one snapshot under ``root`` and commit it; returns the snapshot id."""
    snapshot = new_snapshot_id()
    write_snapshot(root, snapshot, tables, layouts)
    commit_snapshot(spark, root, snapshot, list(tables))
    return snapshot


def _commits(spark: SparkSession, root: str) -> DataFrame:
    reader = spark.read.schema("snapshot string, committed_at long").option("ignoreMissingFiles", True)
    return reader.json(join_path(root, "commits", "*"))


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The most recently committed snapshot id under ``root``, or None."""
    try:
        commits = _commits(spark, root)
        row = commits.orderBy(F.col("committed_at").desc(), F.col("snapshot").desc()).select("snapshot").first()
    except Exception as exc:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row[0]


def committed_snapshots(spark: SparkSession, root: str) -> list[str]:
    """All committed snapshot ids under ``root``, oldest first; one for each load that was kept."""
    if latest_snapshot(spark, root) is None:
        return []
    commits = _commits(spark, root)
    return [row["snapshot"] for row in commits.orderBy("committed_at", "snapshot").collect()]


def read_published(spark: SparkSession, root: str, name: str, snapshot: str | None = None) -> DataFrame:
    """Table ``name`` of the latest (or given) committed snapshot under ``root``."""
    snapshot = snapshot or latest_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(snapshot_path(root, snapshot, name))


def append_by_name(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append ``df`` to the Parquet table at ``path``, matching columns by name in table order.

    Extra columns are dropped and a missing one fails, as an insert with a
    column list would.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are missing from the appended rows")
    df.select(*columns).write.mode("append").parquet(path)


def register_published(spark: SparkSession, root: str, snapshot: str | None = None) -> list[str]:
    """Register every table of the latest (or given) snapshot as a temporary view for ``spark.sql``."""
    snapshot = snapshot or latest_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    row = spark.read.schema("snapshot string, tables array<string>").json(join_path(root, "commits", snapshot)).first()
    for name in row["tables"]:
        read_published(spark, root, name, snapshot).createOrReplaceTempView(name)
    return list(row["tables"])
