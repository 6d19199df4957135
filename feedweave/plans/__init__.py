"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

`reference_sql()` returns the DuckDB statements, kept as .sql files in
`plans/sql/`, that state some query results independently of Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Map query name -> DuckDB SQL over views named like the tables."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
