"""DuckDB statements that state what some jobs return, used to test the Spark jobs.

Each ``<name>.sql`` reads the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The DuckDB statement named ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
