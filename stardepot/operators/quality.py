"""Data-quality reports: missing values, integrity rules, keys, orphans, counts.

Database constraints become checks that return rows instead of aborting an
insert, so a load can look at all of them first and refuse to publish when
any count is above zero. Each report reads its table once: all the rules of a
table are one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.functions.numeric import percent
from stardepot.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def _rows(df: DataFrame, entries: list[tuple[list[Column], Column]], names: list[str]) -> DataFrame:
    """One aggregation over ``df``, then one output row per entry."""
    aggs = [agg.alias(f"_v{i}") for i, (_, agg) in enumerate(entries)]
    wide = df.agg(*aggs)
    structs = [F.struct(*[lit.alias(n) for lit, n in zip(labels, names)], F.col(f"_v{i}").cast("long").alias("_value"))
               for i, (labels, _) in enumerate(entries)]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column with any null: column_name, position (1-based), missing_count, missing_pct.

    missing_pct = 100 * missing_count / rows, rounded to two decimals with
    ties to even. Columns without nulls are left out. One aggregation pass.
    """
    wide = df.agg(F.count(F.lit(1)).alias("_total"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)])
    entries = F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_m{i}").alias("n"))
        for i, c in enumerate(columns)
    ])
    long = wide.select("_total", F.explode(entries).alias("_e")).select("_total", "_e.*")
    return long.where(F.col("n") > 0).select(
        "column_name",
        F.col("position").cast("int"),
        F.col("n").cast("long").alias("missing_count"),
        percent("n", "_total").alias("missing_pct"),
    )


def rule_violations(
    table_name: str,
    df: DataFrame,
    not_null: Sequence[str] = (),
    ranges: Mapping[str, tuple] | None = None,
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """(table_name, rule, column_name, violations) for each rule, zeros included.

    ``ranges`` maps a column to ``(low, high)`` inclusive, or to a tuple of
    allowed values when given as ``("in", values)``. Null passes range and
    length rules, as in SQL CHECK constraints.
    """
    entries = []
    for c in not_null:
        entries.append(([F.lit(table_name), F.lit("not_null"), F.lit(c)], F.count_if(F.col(c).isNull())))
    for c, spec in (ranges or {}).items():
        if spec[0] == "in":
            ok = F.col(c).isin(*spec[1])
        else:
            ok = F.col(c).between(spec[0], spec[1])
        entries.append(([F.lit(table_name), F.lit("range"), F.lit(c)], F.count_if(~ok)))
    for c, n in (max_lengths or {}).items():
        entries.append(([F.lit(table_name), F.lit("max_length"), F.lit(c)], F.count_if(F.char_length(F.col(c)) > n)))
    out = _rows(df, entries, ["table_name", "rule", "column_name"])
    return out.withColumnRenamed("_value", "violations")


def duplicate_keys(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values found in two or more rows: table_name, key_columns, key_value, occurrences.

    key_value joins the values as text with '|'. Rows with a null key part
    are not compared (a null is reported by the not-null rules instead).
    """
    complete_cond = F.col(key[0]).isNotNull()
    for k in key[1:]:
        complete_cond = complete_cond & F.col(k).isNotNull()
    complete = df.where(complete_cond)
    counted = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
        F.col("occurrences").cast("long"),
    )


def orphan_keys(
    fact: DataFrame,
    fk_col: str,
    dim: DataFrame,
    dim_key: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dim_rows: int | None = None,
) -> DataFrame:
    """Fact key values that are null or absent from the dimension: fk_column, id_value, fact_rows.

    ``dim_rows``, when known, bounds the dimension's size and saves counting it.
    """
    keys = dim.select(F.col(dim_key).alias("_dim_key")).distinct()
    if dim_rows is None:
        keys = bounded_broadcast(keys, max_broadcast_rows)
    elif dim_rows <= max_broadcast_rows:
        keys = F.broadcast(keys)
    missing = fact.join(keys, fact[fk_col] == keys["_dim_key"], "left_anti")
    return missing.groupBy(fk_col).agg(F.count(F.lit(1)).alias("fact_rows")).select(
        F.lit(fk_col).alias("fk_column"),
        F.col(fk_col).cast("long").alias("id_value"),
        F.col("fact_rows").cast("long"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count; a union of single-row counts."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def total_violations(report: DataFrame, column: str) -> int:
    """Sum of a violation count column of a report (0 when the report is empty)."""
    value = report.agg(F.sum(column)).first()[0]
    return int(value or 0)


def table_counters(
    df: DataFrame,
    columns: Sequence[str] = (),
    not_null: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
) -> dict:
    """Row count, null count per column and over-length count per column, in one pass.

    Several reports read the same counters (the missing-value profile, the
    required-column and length rules, the source row count), so a load
    computes them in a single scan and derives each report from the one row.
    """
    null_cols = list(dict.fromkeys([*columns, *not_null]))
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(null_cols)]
    lengths = list((max_lengths or {}).items())
    aggs += [F.count_if(F.char_length(F.col(c)) > n).alias(f"long_{i}") for i, (c, n) in enumerate(lengths)]
    row = df.agg(*aggs).first()
    return {
        "rows": int(row["rows"]),
        "null": {c: int(row[f"null_{i}"]) for i, c in enumerate(null_cols)},
        "long": {c: int(row[f"long_{i}"]) for i, (c, _) in enumerate(lengths)},
    }


def _half_even_percent(n: int, total: int) -> float | None:
    if not total:
        return None
    return float(np.rint(10_000 * n / total) / 100.0)


def profile_from_counters(spark: SparkSession, counters: dict, columns: Sequence[str]) -> DataFrame:
    """The missing-value profile (as :func:`missing_profile`) from precomputed counters."""
    rows = [
        (c.lower(), i + 1, counters["null"][c], _half_even_percent(counters["null"][c], counters["rows"]))
        for i, c in enumerate(columns) if counters["null"][c] > 0
    ]
    return spark.createDataFrame(rows, "column_name string, position int, missing_count bigint, missing_pct double")


def rules_from_counters(
    spark: SparkSession,
    table_name: str,
    counters: dict,
    not_null: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Required-column and length rules (as :func:`rule_violations`) from precomputed counters."""
    rows = [(table_name, "not_null", c, counters["null"][c]) for c in not_null]
    rows += [(table_name, "max_length", c, counters["long"][c]) for c in (max_lengths or {})]
    return spark.createDataFrame(rows, "table_name string, rule string, column_name string, violations bigint")
