"""Reference SQL of the queries, for checking them against an independent engine.

Each ``<query>.sql`` states in plain SQL (DuckDB dialect, over views named
after the tables) what the query of the same name computes, with exact
distinct counts where the query estimates them.  Sketch columns are left out:
their bytes are open, only their estimates are comparable.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The SQL stating what one query computes."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
