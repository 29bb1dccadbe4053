"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each ``<query>.sql`` reads the input tables as views under their own names.
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
