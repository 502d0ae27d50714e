"""Plain-SQL statements of what the flight queries return, used to test them.

Each ``sql/<query>.sql`` file holds the final statement of one query; the
shared steps of the load (conformed, kept, marked and loaded records, the
dimensions and the fact) are in ``sql/loaded_records.sql`` and are prefixed as
common table expressions. The statements run on DuckDB over tables named
carriers, airfields and flight_records.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_STEPS = "loaded_records"


def reference_sql(name: str) -> str:
    """The full statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    return (SQL_DIR / f"{SHARED_STEPS}.sql").read_text() + body


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED_STEPS)
