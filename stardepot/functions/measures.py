"""The warehouse measures as additive partial sums and their finished values.

Averages are never averaged: every grouping first collects additive parts
(sums and counts of non-null values), which can be summed again at any
coarser level, and only then divides. This is what lets roll-ups aggregate a
small pre-aggregated table instead of the whole fact.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardepot.functions.numeric import ratio

# The "group measures": flights, the two average delays, cancelled flights and
# the cancellation rate.
GROUP_MEASURES = (
    "flights",
    "avg_departure_delay",
    "avg_arrival_delay",
    "cancelled",
    "cancellation_rate",
)


def partial_aggs(averaged: Iterable[str] = ("departure_delay", "arrival_delay")) -> list[Column]:
    """Additive parts: row count, cancelled sum and sum/count of each averaged column."""
    parts = [F.count(F.lit(1)).alias("flights"), F.sum("cancelled").cast("long").alias("cancelled")]
    for c in averaged:
        parts.append(F.sum(c).alias(f"sum_{c}"))
        parts.append(F.count(c).alias(f"n_{c}"))
    return parts


def merge_aggs(averaged: Iterable[str] = ("departure_delay", "arrival_delay")) -> list[Column]:
    """Sum additive parts again at a coarser level."""
    parts = [F.sum("flights").cast("long").alias("flights"), F.sum("cancelled").cast("long").alias("cancelled")]
    for c in averaged:
        parts.append(F.sum(f"sum_{c}").alias(f"sum_{c}"))
        parts.append(F.sum(f"n_{c}").cast("long").alias(f"n_{c}"))
    return parts


def finish(df: DataFrame, keys: Sequence[str], averaged: Iterable[str] = ("departure_delay", "arrival_delay")) -> DataFrame:
    """Turn additive parts into the group measures, keeping ``keys`` in front."""
    cols = [F.col(k) for k in keys] + [F.col("flights")]
    for c in averaged:
        cols.append(ratio(f"sum_{c}", f"n_{c}").alias(f"avg_{c}"))
    cols.append(F.col("cancelled"))
    cols.append(ratio("cancelled", "flights").alias("cancellation_rate"))
    return df.select(*cols)


def group_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The group measures of ``df`` per ``keys``, computed from its rows."""
    return finish(df.groupBy(*keys).agg(*partial_aggs()), keys)
