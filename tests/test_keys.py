import random

from pyspark.sql import functions as F

from stardepot.operators.keys import dimension_keys, number_placed, number_rows


def test_number_rows_is_dense_in_order(spark):
    ids = random.Random(7).sample(range(10**12), 5000)
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "k long, v string").repartition(13)
    out = number_rows(df, "k", "n").collect()
    got = sorted((r.k, r.n) for r in out)
    assert [n for _, n in got] == list(range(1, len(ids) + 1))


def test_number_rows_same_for_any_partition_count(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 + 3).alias("k"))
    a = {r.k: r.n for r in number_rows(df.repartition(3), "k", "n", partitions=2).collect()}
    b = {r.k: r.n for r in number_rows(df.repartition(11), "k", "n", partitions=9).collect()}
    assert a == b


def test_dimension_keys_order_by_natural_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "code string")
    rows = dimension_keys(df, ["code"], "id").orderBy("id").collect()
    assert [(r.id, r.code) for r in rows] == [(1, "a"), (2, "b"), (3, "c")]


def test_rows_in_place_are_numbered_without_sorting(spark):
    rows = [(1, 8, 70, "d"), (1, 8, 71, "e"), (0, 9, 5, "c"), (0, 0, 40, "a"), (0, 0, 41, "b")]
    df = spark.createDataFrame(rows, "file long, start long, line long, name string")
    out = number_placed(df, ["file", "start"], "line", "n")
    assert out.columns == ["n", "name"] and sorted(out.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
