"""Broadcast joins behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every task by default. Reference lists and
# dimensions are far below it; anything larger joins by shuffle instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The count runs once, on the (small) side itself. Beyond the bound the
    DataFrame is returned unhinted, so the planner falls back to a shuffled
    join (or adaptive execution picks a broadcast at run time).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
