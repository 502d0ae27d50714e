"""Numeric helpers: exact-tie rounding and null-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled double."""
    scale = float(10**digits)
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * scale) / scale


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def percent(numerator, denominator, digits: int = 2) -> Column:
    """100 * numerator / denominator rounded half to even; one division, so that ties stay exact."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.rint(ratio(n.cast("double") * 10.0 ** (digits + 2), denominator)) / 10.0**digits
