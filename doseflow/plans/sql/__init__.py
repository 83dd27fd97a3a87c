"""Reference SQL for the queries that plain SQL can state, one file per query.

The files are written for DuckDB over the raw tables registered as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()
