"""Calendar attributes of the date dimension, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Full English day names, Monday first (day_of_week 1 = Monday).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

SHORT_DAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year, month, day) -> Column:
    """The date of (year, month, day); raises on an impossible date under ANSI mode."""
    return F.make_date(_col(year), _col(month), _col(day))


def try_date_from_parts(year, month, day) -> Column:
    """The date of (year, month, day), or null when that date does not exist."""
    text = F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def quarter_of_month(month) -> Column:
    """(month - 1) div 3 + 1."""
    return (F.floor((_col(month) - 1) / 3) + 1).cast("int")


def month_name(month) -> Column:
    """Full English name of a month number 1..12; null outside that range."""
    return F.get(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month) - 1)


def day_name(day_of_week) -> Column:
    """Full English name of a weekday 1..7 (1 = Monday); null outside that range."""
    return F.get(F.array(*[F.lit(n) for n in DAY_NAMES]), _col(day_of_week) - 1)


def iso_week(date) -> Column:
    """ISO-8601 week number of a date (2024-12-30 is week 1)."""
    return F.weekofyear(_col(date)).cast("int")


def iso_week_year(date) -> Column:
    """ISO-8601 week-based year of a date (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def calendar_weekday(date) -> Column:
    """Weekday of a date counting 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def is_weekend(day_of_week) -> Column:
    return _col(day_of_week).isin(6, 7)


def year_month_label(year, month) -> Column:
    """'YYYY-MM'."""
    return F.format_string("%04d-%02d", _col(year), _col(month))
