"""Reference SQL for jobs whose result can be stated as one query.

Each ``sql/<job>.sql`` file, in ``plans/sql`` or ``sources/sql`` (DuckDB dialect, default parameters, tables
registered as views under their own names) states what the job returns; the
test suite compares the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).with_name("sql"), Path(__file__).parents[1] / "sources" / "sql"]


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text (files beside the jobs' modules)."""
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
