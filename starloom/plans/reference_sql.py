"""Reference SQL for the builders, as DuckDB-dialect text.

Each ``sql/<name>.sql`` file states in plain SQL what the builder of the same
name returns, over views named after the input tables.  The test suite runs
them with DuckDB on small tables and compares the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for ``name``."""
    return resources.files("starloom.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("starloom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
