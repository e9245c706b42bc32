"""Jobs a data team runs, each taking a SparkSession and the input folder.

Some jobs have a DuckDB statement of what they return, kept beside their
code as ``<job>.sql``; tests compare the Spark job against it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
