"""Reference SQL (DuckDB dialect) stating the expected result of some queries.

Each statement is stored as ``sql/<query>.sql`` beside the query code and reads
the raw tables as views named after them. Tests run it with DuckDB and compare
with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}


ORACLE_SQL = load()
