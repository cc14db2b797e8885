"""DuckDB reference SQL for the queries, one file per query, named after it.

Each statement reads the raw tables registered as views under their own
names and states, independently of the Spark plan, what the query returns.
The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
