"""Runs in ordered sequences, computed without gathering an entity's whole history.

The longest run of flagged events per entity is found in two steps: each
(entity, chunk) is summarised by its length, flagged count, leading run,
trailing run and longest inner run; then the chunk summaries of an entity are
combined in order, carrying the run that is still open at each chunk's end.
Only summaries (one row per chunk) meet per entity, so an entity with a very
long history does not end up as one large sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(
    df: DataFrame,
    entity: str,
    chunk: Sequence[str],
    order: Sequence[str],
    flagged: Column,
) -> DataFrame:
    """Per ``entity``: events, flagged events and the longest run of consecutive flagged events.

    Events are ordered by ``chunk`` columns (coarse, e.g. a date) and then by
    ``order`` columns within a chunk, all ascending with nulls first.
    """
    keys = [entity, *chunk]
    ev = df.select(*keys, *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], flagged.alias("_flag"))
    o_cols = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order))]
    in_chunk = Window.partitionBy(*keys)
    ranked = (
        ev.withColumn("_rn", F.row_number().over(in_chunk.orderBy(*o_cols)))
        .withColumn("_rf", F.row_number().over(Window.partitionBy(*keys, "_flag").orderBy(*o_cols)))
        .withColumn("n", F.count(F.lit(1)).over(in_chunk))
    )
    # Consecutive rows with the same flag share rn - rf: each group is one run (an island).
    islands = ranked.groupBy(*keys, "_flag", (F.col("_rn") - F.col("_rf")).alias("_island")).agg(
        F.count(F.lit(1)).alias("_len"), F.min("_rn").alias("_first"), F.max("_rn").alias("_last"),
        F.max("n").alias("n"),
    )
    flagged_len = F.when(F.col("_flag"), F.col("_len"))
    chunks = islands.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.coalesce(F.sum(flagged_len), F.lit(0)).alias("flagged"),
        F.coalesce(F.max(flagged_len), F.lit(0)).alias("best"),
        F.coalesce(F.max(F.when(F.col("_first") == 1, flagged_len)), F.lit(0)).alias("prefix"),
        F.coalesce(F.max(F.when(F.col("_last") == F.col("n"), flagged_len)), F.lit(0)).alias("suffix"),
    ).withColumn("all_flagged", F.col("flagged") == F.col("n"))

    w = Window.partitionBy(entity).orderBy(*chunk)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn("cum_n", F.sum("n").over(upto))
    chunks = chunks.withColumn("_brk_cum", F.last(F.when(~F.col("all_flagged"), F.col("cum_n")), ignorenulls=True).over(upto))
    chunks = chunks.withColumn("_brk_suffix", F.last(F.when(~F.col("all_flagged"), F.col("suffix")), ignorenulls=True).over(upto))
    chunks = chunks.withColumn(
        "run_end",
        F.when(F.col("_brk_cum").isNull(), F.col("cum_n")).otherwise(F.col("_brk_suffix") + F.col("cum_n") - F.col("_brk_cum")),
    )
    chunks = chunks.withColumn(
        "candidate",
        F.greatest(F.col("best"), F.coalesce(F.lag("run_end").over(w), F.lit(0)) + F.col("prefix")),
    )
    return chunks.groupBy(entity).agg(
        F.sum("n").cast("long").alias("events"),
        F.sum("flagged").cast("long").alias("flagged_events"),
        F.max("candidate").cast("long").alias("longest_run"),
    )


def carry_forward(
    df: DataFrame, entity: str, chunk: Sequence[str], order: Sequence[str], value: Column, name: str, own: bool = False
) -> DataFrame:
    """``df`` with column ``name``: the last non-null ``value`` among the entity's rows before each row.

    With ``own``, the row's own value counts too. Rows are ordered by ``chunk``
    and then by ``order``, and no key is null. Values are carried within a chunk
    first. Then the last value of each chunk is carried on over later chunks,
    one row per chunk.
    """
    keys = [entity, *chunk]
    valued = df.withColumn("_value", value)
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    inside = valued.withColumn("_inside", F.last("_value", ignorenulls=True).over(before))
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    ends = valued.groupBy(*keys).agg(F.max_by("_value", place).alias("_end"))
    earlier = Window.partitionBy(entity).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(earlier)).drop("_end")
    return inside.join(carried, keys).withColumn(name, F.coalesce("_inside", "_carried")).drop("_value", "_inside", "_carried")
