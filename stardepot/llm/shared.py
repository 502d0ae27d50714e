"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as filesystems
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.operators.keys import checkpoint_dir

SLICE_BYTES = 2**20  # of text that a task works on at once


def new_folder(spark: SparkSession) -> str:
    """Path of a fresh folder below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def local_or_store(folder: str) -> str:
    """``folder`` as an address that both Spark and pyarrow mean the same place by."""
    for spark_only, known in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "file:/dbfs/")):
        if folder.startswith(spark_only):
            return known + folder.removeprefix(spark_only).lstrip("/")
    return folder


def file_system(folder: str) -> tuple[filesystems.FileSystem, str]:
    """File system and path of ``folder``, for files that tasks write and read themselves."""
    folder = local_or_store(folder)
    if folder.startswith("file:"):
        return filesystems.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return filesystems.FileSystem.from_uri(folder)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps start from the files, so a lost executor never repeats the
    work that led to them.
    """
    path = new_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def partitions_for(df: DataFrame, column: str, bytes_per_partition: int) -> int:
    """Partitions of about ``bytes_per_partition`` of ``column``'s text, at least the session's shuffle width."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(total / bytes_per_partition))


def by_size(batches: Iterable[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with at most ``size`` bytes of ``column``'s text, or one row.

    Work on whole arrays of texts holds many times their size. Slices bound that,
    however many rows a batch has.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def record_batch(rows: Iterable[tuple], **types: pa.DataType) -> pa.RecordBatch:
    """Arrow batch of ``rows`` with the named columns; also for no rows."""
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))
