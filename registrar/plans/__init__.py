"""Queries over the academic tables, each a function returning a DataFrame.

Where a query's result can be stated in plain SQL, ``sql/<query>.sql`` holds
that statement over the stored tables (registered as views under their own
names); the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The plain-SQL statement of query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
