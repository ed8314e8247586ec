"""Reference SQL (DuckDB dialect) stating what each report returns with its default parameters.

The tables are expected as views named after them (``transactions``, ``partners``, ...). The
test suite runs these statements in DuckDB and compares them with the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference statement for ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
