"""SQL statements of what the jobs return, for checking them with an independent engine.

Each ``rollcall/sql/<job>.sql`` states, in DuckDB SQL over views named after
the tables, the rows that ``rollcall.jobs.<job>`` returns with its default
parameters. Tests run both and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """job name -> SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
