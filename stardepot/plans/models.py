"""Models over the loaded flights, trained and scored with Spark ML.

* :func:`arrival_delay_model` -- linear regression of arrival delay on what is
  known before departure (carrier, route, month, weekday, scheduled hour,
  distance, scheduled block time), scored on held-out flights.
* :func:`cancellation_risk_model` -- logistic regression of the cancellation
  flag on carrier, route (its origin and destination), month, weekday and
  hour, scoring every loaded flight.
* :func:`airport_delay_clusters` -- k-means over per-airport delay,
  cancellation and traffic profiles.

Flights are split into training and held-out sets by a hash of record_id, so
the split is the same on every run and at any partitioning. Categorical
columns are indexed and one-hot encoded; fitting is distributed (the
optimisers aggregate gradients across tasks), and scoring is a per-row
transformation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.plans.flights import FlightWarehouse

CATEGORICAL = ("airline_code", "origin_airport", "destination_airport", "month", "day_of_week", "hour")
HELD_OUT_PERCENT = 20


def _features(df: DataFrame) -> DataFrame:
    hour = F.expr("CAST((scheduled_departure div 100) % 24 AS INT)")
    return df.withColumn("hour", F.coalesce(hour, F.lit(-1))).withColumn(
        "route", F.concat_ws("-", "origin_airport", "destination_airport")
    )


def held_out(df: DataFrame) -> F.Column:
    """True for the held-out share of flights, fixed by record_id."""
    return F.pmod(F.xxhash64("record_id"), F.lit(100)) < HELD_OUT_PERCENT


def _encoder_stages(categorical, numeric):
    indexer = StringIndexer(inputCols=list(categorical), outputCols=[f"{c}_ix" for c in categorical],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features",
                                handleInvalid="keep")
    return [indexer, encoder, assembler]


def arrival_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out operated flights with their arrival delay and the model's prediction."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    rows = _features(loaded.where((F.col("cancelled") == 0) & F.col("arrival_delay").isNotNull())).select(
        "record_id", *CATEGORICAL[:3], "month", "day_of_week", "hour",
        F.coalesce("distance", F.lit(0.0)).alias("distance"),
        F.coalesce("scheduled_time", F.lit(0.0)).alias("scheduled_time"),
        "arrival_delay",
    ).withColumn("_held_out", held_out(loaded))
    stages = _encoder_stages(CATEGORICAL, ["distance", "scheduled_time"])
    stages.append(LinearRegression(featuresCol="features", labelCol="arrival_delay", regParam=0.1,
                                   elasticNetParam=0.0, maxIter=50))
    model = Pipeline(stages=stages).fit(rows.where(~F.col("_held_out")))
    scored = model.transform(rows.where(F.col("_held_out")))
    return scored.select("record_id", "airline_code", "origin_airport", "destination_airport", "arrival_delay",
                         F.col("prediction").alias("predicted_arrival_delay"))


def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded flight with the learned probability that it is cancelled."""
    loaded = FlightWarehouse.from_dir(spark, source_dir).loaded
    rows = _features(loaded).select(
        "record_id", "airline_code", "route", "origin_airport", "destination_airport", "month", "day_of_week", "hour",
        F.col("cancelled").cast("double").alias("label"),
    ).withColumn("_held_out", held_out(loaded))
    # The route enters as its two ends: the feature vector grows with the airports, not with airport pairs.
    categorical = ("airline_code", "origin_airport", "destination_airport", "month", "day_of_week", "hour")
    stages = _encoder_stages(categorical, [])
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(rows.where(~F.col("_held_out")))
    scored = model.transform(rows)
    return scored.select(
        "record_id", "airline_code", "route", F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"), "_held_out",
    ).withColumnRenamed("_held_out", "held_out")


def airport_profiles(loaded: DataFrame) -> DataFrame:
    """Per departure airport: mean delays, cancellation rate and log traffic."""
    return loaded.groupBy(F.col("origin_airport").alias("airport")).agg(
        F.count(F.lit(1)).cast("long").alias("departures"),
        F.coalesce(F.avg("departure_delay"), F.lit(0.0)).alias("avg_departure_delay"),
        F.coalesce(F.avg("arrival_delay"), F.lit(0.0)).alias("avg_arrival_delay"),
        F.avg("cancelled").alias("cancellation_rate"),
    ).withColumn("log_departures", F.log1p("departures"))


def airport_delay_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Airports grouped into ``k`` clusters by delay, cancellation and traffic profile."""
    profiles = airport_profiles(FlightWarehouse.from_dir(spark, source_dir).loaded)
    cols = ["avg_departure_delay", "avg_arrival_delay", "cancellation_rate", "log_departures"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=42, maxIter=50),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("airport", F.col("cluster").cast("int"), "departures",
                                            "avg_departure_delay", "avg_arrival_delay", "cancellation_rate")
