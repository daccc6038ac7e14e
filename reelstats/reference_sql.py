"""Reference results written as DuckDB SQL, kept beside the code they check.

Each ``<query>.sql`` file states a query's result over the tables registered
as views under their own names (``ratings``, ``movies``, ``genre_vocab``, ...).
Tests run them on DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("reelstats.operators", "reelstats.plans", "reelstats.streaming")


def reference_sql(name: str) -> str | None:
    """The SQL file named ``name`` in one of the library packages, or None."""
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL file of the library, by query name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return found
