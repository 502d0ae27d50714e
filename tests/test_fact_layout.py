"""The fact in parts: the same rows, and filters that leave parts out."""

from pyspark.sql import functions as F

from stardepot import schema as S
from stardepot.plans import fact_layout
from stardepot.plans.fact_layout import FILTER_KEYS, fact_filter_layout, read_layout, read_where, rows_read, write_filter_layout
from stardepot.plans.flights import FlightWarehouse


def test_single_filters_read_less_than_half(spark, scratch):
    # Made-up fact rows with some busy airports; one flight in fifty is cancelled.
    pick = lambda n, seed: F.floor(F.pow(F.rand(seed), 2) * n).cast("int") + 1
    fact = spark.range(60_000).select(
        (F.col("id") + 1).alias("flight_id"), pick(300, 1).alias("date_id"), pick(200, 2).alias("airport_dep_id"),
        pick(200, 3).alias("airport_arr_id"), pick(15, 4).alias("airline_id"), *[F.lit(1.0).alias(m) for m in S.FACT_MEASURES],
        (F.rand(5) < 0.02).cast("int").alias("cancelled"), F.lit(1).alias("nb_vols"),
    ).checkpoint()
    write_filter_layout(fact, scratch)
    assert read_layout(spark, scratch).drop("part").exceptAll(fact).count() == 0
    report = rows_read(spark, scratch)
    shares = {r[0]: r[1] for r in report.where("filter_name <> 'cancelled' or key = 1").groupBy("filter_name").agg(F.avg("rows_read") / 60_000).collect()}
    assert shares.keys() == FILTER_KEYS.keys() and max(shares.values()) < 0.5
    for name, key in (("airline", 3), ("origin", 150), ("cancelled", 1)):
        row = report.where((F.col("filter_name") == name) & (F.col("key") == key)).first()
        found = read_where(spark, scratch, name, key)
        assert found.exceptAll(fact.where(F.col(FILTER_KEYS[name]) == key)).count() == 0 and found.count() == row["flights"]
        assert "PartitionFilters: [part" in found._jdf.queryExecution().executedPlan().toString()


def test_layout_report_covers_the_fact(spark, data_root, monkeypatch):
    monkeypatch.setattr(fact_layout, "FEWEST_RANGES", 2)
    folder = f"{data_root}/sf0.001"
    rows = fact_filter_layout(spark, folder).collect()
    total = FlightWarehouse.from_dir(spark, folder).loaded.count()
    for name in FILTER_KEYS:
        assert sum(r.flights for r in rows if r.filter_name == name) == total
    assert all(r.flights <= r.rows_read <= total for r in rows)
    assert {r.member for r in rows if r.filter_name == "cancelled"} == {"0", "1"}


def test_empty_fact(spark, scratch):
    write_filter_layout(spark.createDataFrame([], S.FACT_SCHEMA), scratch)
    assert read_layout(spark, scratch).count() == 0 and rows_read(spark, scratch).count() == 0
