"""Access to the reference SQL kept beside the queries.

Each ``<name>.sql`` file states, in DuckDB's dialect over the input tables
registered under their own names, what the query of the same name returns.
Tests run it to check the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """All reference SQL texts of the package, by query name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.glob("*/sql/*.sql"))}
