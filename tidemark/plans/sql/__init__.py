"""DuckDB reference SQL, one file per query, over views named like the tables.

Each file states what its query returns in plain SQL. The tests run it in
DuckDB over the same Parquet tables and compare the rows with the Spark job.
Queries whose results cannot be stated exactly in SQL have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
