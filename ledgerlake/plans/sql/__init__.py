"""Reference SQL for some reports, written for DuckDB over the landing tables.

Each ``<report>.sql`` file states what the report of the same name returns,
independently of the Spark plan; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
