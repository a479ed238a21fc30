"""Structured Streaming versions of the feed jobs.

The final results of the stream queries have reference SQL beside them (``<query>.sql``,
DuckDB dialect over tables registered under their own names).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
