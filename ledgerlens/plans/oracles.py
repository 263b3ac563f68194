"""DuckDB SQL that states what a query returns, one ``.sql`` file per query in ``sql/``.

Each file reads the input tables as views named after them. Tests run a file in DuckDB and
compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
