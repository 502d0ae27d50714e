"""Relational databases over JDBC: parallel range reads and batched writes.

Connection settings and credentials always come from the caller (a URL and a
properties mapping with ``user``, ``password``, ``driver`` and the like);
nothing is stored here. The database must be reachable from every executor,
and its JDBC driver must be on the cluster's class path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 5_000


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple:
    """(min, max) of a numeric column, computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(url=url, query=query, **properties).load().first()
    return row["lo"], row["hi"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int | None = None,
    bounds: tuple | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """Read ``table``; with ``partition_column``, in ``num_partitions`` parallel ranges of it.

    Each task issues one range query (``lower <= column < upper``), so the
    table is read by many executors at once; ``bounds`` default to the
    column's min and max.
    """
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size), **properties)
    if partition_column:
        lo, hi = bounds or column_bounds(spark, url, table, partition_column, properties)
        if lo is not None:
            parts = num_partitions or spark.sparkContext.defaultParallelism
            reader = reader.options(
                partitionColumn=partition_column, lowerBound=str(lo), upperBound=str(hi), numPartitions=str(parts)
            )
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "overwrite",
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` into ``table`` in insert batches of ``batch_size`` rows.

    With ``mode="overwrite"`` the table is truncated rather than dropped, so
    its declared keys, constraints and indexes stay in place. Where the
    database supports it, rows of tables that refer to it go as well: write
    dimensions before the fact.
    """
    writer = (
        df.write.format("jdbc").mode(mode)
        .options(url=url, dbtable=table, batchsize=str(batch_size), truncate="true", cascadeTruncate="true", **properties)
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str],
               fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """The result of a SQL query run by the database (one task; use for small or pre-aggregated results)."""
    return spark.read.format("jdbc").options(url=url, query=query, fetchsize=str(fetch_size), **properties).load()
