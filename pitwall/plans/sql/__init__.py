"""DuckDB restatements of the queries, one ``<query>.sql`` file each.

Each file states, over the raw tables registered as views under their names,
what the query of the same name returns.  The tests compare the Spark jobs
with them.
"""

from __future__ import annotations

from importlib import resources


def sql_restatements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for f in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
