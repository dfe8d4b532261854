"""SQL twins of the queries, for checking them against an independent engine.

Each ``<query>.sql`` file states what the query of the same name returns, in
plain SQL over views named after the tables (DuckDB dialect, NULL ordering
spelled out). The tests run both and compare the rows. ``{query}`` stands for the
SQL of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have a SQL twin."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_text(name: str) -> str:
    """The SQL twin of query ``name``."""
    return re.sub(r"\{([a-z_]+)\}", lambda other: sql_text(other[1]), (_HERE / f"{name}.sql").read_text(encoding="utf-8"))
