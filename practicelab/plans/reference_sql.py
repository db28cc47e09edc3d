"""Reference SQL kept beside the queries: a statement of what a query returns.

Each ``<name>.sql`` file in this folder is standard SQL over the raw tables
(written for DuckDB), used by the tests to check the Spark plan of the query
of the same name on small data.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
