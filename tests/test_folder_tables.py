"""Streams read tables that are folders of part files, and percentages round exact ties to even."""

from pyspark.sql import functions as F

from stardepot.functions.numeric import percent
from stardepot.sources.tables import join_path
from stardepot.streaming.landing import stream_landing_counts


def test_stream_reads_a_folder_table(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.001/flight_records.parquet")
    records.repartition(3).write.parquet(join_path(scratch, "flight_records.parquet"))
    counted = stream_landing_counts(spark, scratch).agg(F.sum("records")).first()[0]
    assert counted == records.count()


def test_percent_rounds_ties_to_even(spark):
    row = spark.range(1).select(percent(F.lit(109), F.lit(800)).alias("p"), percent(F.lit(1), F.lit(0)).alias("none")).first()
    assert row["p"] == 13.62
    assert row["none"] is None
