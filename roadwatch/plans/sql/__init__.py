"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per
query, over views named after the input tables.  The test suite compares
every query with its SQL."""

from __future__ import annotations

from importlib import resources


def query_sql() -> dict[str, str]:
    """SQL text per query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
