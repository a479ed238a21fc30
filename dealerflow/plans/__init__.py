"""Feed jobs, targets and reports, one module per feed or concern.

Some queries have a reference SQL statement beside them (``<query>.sql``,
DuckDB dialect over tables registered under their own names); the tests run
both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
