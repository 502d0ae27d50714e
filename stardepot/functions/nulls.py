"""Missing-value handling shared by the cleaning operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c) -> Column:
    """A double column with NaN turned into null; other values unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def flag(c) -> Column:
    """A 0/1 flag with null turned into 0, as an integer."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("int"), F.lit(0))


def fill_when(condition: Column, c, value) -> Column:
    """``c`` with nulls replaced by ``value`` on rows meeting ``condition``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(condition, F.coalesce(c, F.lit(value))).otherwise(c)
