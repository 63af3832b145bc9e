"""Reference SQL of the queries, one file per query, for checking results with an embedded engine.

Each file states in DuckDB SQL what the query of the same name returns, over
the raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every query that has reference SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
