"""Table helpers: append by column name, month layout spread over tasks, snapshot commits."""

import os

import pytest
from pyspark.sql import functions as F

from stardepot.sources.tables import append_by_name, latest_snapshot, publish, read_published, write_table


def test_append_matches_columns_by_name(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1, "a")], "id int, code string").write.parquet(path)
    extra = spark.createDataFrame([("b", 2, 9.5)], "code string, id int, extra double")
    append_by_name(extra, path, ["id", "code"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        append_by_name(extra.drop("code"), path, ["id", "code"])


def test_partitioned_layout_spreads_a_hot_value(spark, scratch):
    path = os.path.join(scratch, "by_month")
    # one month holds nearly all rows
    df = spark.range(0, 20000).select(F.col("id"), F.when(F.col("id") < 19000, 1).otherwise(2).alias("month"))
    # These test rows are tiny, so the size from which a folder is split is too.
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4k")
    try:
        write_table(df, path, partition_by=["month"])
    finally:
        spark.conf.set(key, before)
    files = [f for f in os.listdir(os.path.join(path, "month=1")) if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(path).count() == 20000


def test_latest_commit_wins(spark, scratch):
    root = os.path.join(scratch, "root")
    first = publish(spark, root, {"t": spark.range(3)})
    second = publish(spark, root, {"t": spark.range(5)})
    assert latest_snapshot(spark, root) == second != first
    assert read_published(spark, root, "t").count() == 5
    assert read_published(spark, root, "t", first).count() == 3
