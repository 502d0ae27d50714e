"""Typing, normalisation, deduplication and reference checks of raw rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardepot.functions.nulls import fill_when, flag, nan_to_null
from stardepot.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


class MissingColumnError(ValueError):
    """A declared column is absent from the input and has no default."""


def conform(
    df: DataFrame,
    schema: T.StructType,
    flags: Iterable[str] = (),
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select ``schema``'s columns in order with their declared types.

    Doubles lose NaN (it becomes null); ``flags`` become 0/1 integers with null
    as 0. A declared column missing from ``df`` takes its value from
    ``defaults`` or fails the job. Extra columns are dropped. Strings are
    neither trimmed nor recased.
    """
    defaults = dict(defaults or {})
    flags = set(flags)
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        name, dtype = field.name, field.dataType
        if name in present:
            c = F.col(name)
            if name in flags:
                c = flag(c.cast("double") if df.schema[name].dataType == T.StringType() else c)
            elif df.schema[name].dataType != dtype:
                c = c.cast(dtype)
            if isinstance(dtype, T.DoubleType):
                c = nan_to_null(c)
        elif name in defaults:
            c = F.lit(defaults[name])
        else:
            raise MissingColumnError(f"column {name!r} is declared but absent from the input")
        cols.append(c.cast(dtype).alias(name))
    return df.select(*cols)


def deduplicate(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``key`` group, the first row by ``order``; null keys equal each other.

    Planned as row_number() = 1, which Spark trims with a partial
    WindowGroupLimit before the shuffle, so a hot key sends at most one row
    per input partition across the network.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dropped_duplicates(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    kept_name: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every row that :func:`deduplicate` drops, beside the ``order`` value of the kept row.

    Rows are told apart by their position in the input, so extra copies of an
    exact repeat are listed once each. ``df`` must be a deterministic scan
    (a table or file read), because the position is taken twice.

    The winners come from a partial-aggregated min per key, so a hot key costs
    one row per input partition; the join back is a plain equi-join that
    adaptive execution splits when one key is skewed.
    """
    tagged = df.withColumn("_pos", F.monotonically_increasing_id())
    # Fixed-width buffers (two longs), so this is a hash aggregation with map-side combine.
    # Among exact copies of the winner (equal order values) min_by keeps one position.
    winners = tagged.groupBy(*key).agg(
        F.min(order).alias("_kept"), F.min_by("_pos", F.col(order)).alias("_kept_pos")
    )
    winners = winners.select(*[F.col(k).alias(f"_k_{k}") for k in key], "_kept", "_kept_pos")
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key]
    joined = tagged.join(winners, on=cond, how="inner")
    dropped = joined.where(~((F.col("_pos") == F.col("_kept_pos")) & (F.col(order) == F.col("_kept"))))
    return dropped.select(F.col(order), F.col("_kept").alias(kept_name), *[F.col(k) for k in key], *[F.col(c) for c in keep])


def mark_unknown(
    df: DataFrame,
    checks: Sequence[tuple],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add a boolean column per check, true where the value is not in the reference.

    Each check is ``(column, reference, reference_column, flag_name)``, with
    an optional fifth element: a known upper bound on the reference's rows,
    which saves counting it. Matching is exact: case and white space count.
    A null value is unknown. References are broadcast when their size
    allows, else joined by shuffle.
    """
    out = df
    for i, check in enumerate(checks):
        column, ref, ref_col, flag_name = check[:4]
        marker = f"_known_{i}"
        known = ref.select(F.col(ref_col).alias(f"_ref_{i}")).distinct().withColumn(marker, F.lit(True))
        if len(check) > 4 and check[4] is not None:
            known = F.broadcast(known) if check[4] <= max_broadcast_rows else known
        else:
            known = bounded_broadcast(known, max_broadcast_rows)
        out = out.join(known, out[column] == known[f"_ref_{i}"], "left").drop(f"_ref_{i}")
        out = out.withColumn(flag_name, F.col(marker).isNull()).drop(marker)
    return out


def fill_where(df: DataFrame, condition: Column, columns: Iterable[str], value=0.0) -> DataFrame:
    """Replace nulls in ``columns`` by ``value`` on rows meeting ``condition``."""
    return df.withColumns({c: fill_when(condition, c, value) for c in columns})
