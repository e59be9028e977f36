"""Reference SQL shipped with the operators: each ``operators/sql/<query>.sql`` states in
DuckDB SQL, over the tables registered as views under their names, what the query of
that name returns. Used to test the Spark jobs against an independent engine."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
