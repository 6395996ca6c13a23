"""DuckDB SQL stating what some of the queries return.

Each ``<name>.sql`` file beside this module is a query over the tables,
registered as views under their names.  The tests compare the Spark result
of the query of the same name with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
