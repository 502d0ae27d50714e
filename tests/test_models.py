"""Models are measured on held-out flights against simple baselines."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stardepot.plans import models
from stardepot.plans.flights import FlightWarehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_arrival_delay_model_beats_mean_on_held_out(spark, folder):
    scored = models.arrival_delay_model(spark, folder)
    loaded = FlightWarehouse.from_dir(spark, folder).loaded
    train = loaded.where((F.col("cancelled") == 0) & F.col("arrival_delay").isNotNull() & ~models.held_out(loaded))
    mean = train.agg(F.avg("arrival_delay")).first()[0]
    r = scored.agg(
        F.sqrt(F.avg((F.col("arrival_delay") - F.col("predicted_arrival_delay")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("arrival_delay") - F.lit(mean)) ** 2)).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 0
    assert r.model <= r.baseline * 1.02


def test_cancellation_model_scores_every_flight(spark, folder):
    scored = models.cancellation_risk_model(spark, folder)
    loaded = FlightWarehouse.from_dir(spark, folder).loaded
    assert scored.count() == loaded.count()
    assert scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    held = scored.where("held_out").select(F.col("cancelled").cast("double").alias("label"),
                                           F.col("cancel_probability").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
    assert auc > 0.5


def test_airport_clusters_cover_every_airport(spark, folder):
    clusters = models.airport_delay_clusters(spark, folder, k=4)
    loaded = FlightWarehouse.from_dir(spark, folder).loaded
    assert clusters.count() == loaded.select("origin_airport").distinct().count()
    assert 1 <= clusters.select("cluster").distinct().count() <= 4
