"""Compare a Spark DataFrame with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    def one(v):
        if v is None:
            return (1, 0, 0.0, "")
        if isinstance(v, bool):
            return (0, 0, float(v), "")
        if isinstance(v, (int, float)):
            return (0, 0, round(float(v), 6), "")
        return (0, 1, 0.0, str(v))

    return tuple(one(v) for v in row)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a = sorted(rows_of(spark_pdf), key=_key)
    b = sorted(rows_of(duck_pdf), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            elif isinstance(u, dt.date) or isinstance(v, dt.date):
                assert pd.Timestamp(u) == pd.Timestamp(v), (x, y)
            else:
                assert u == v, (x, y)
