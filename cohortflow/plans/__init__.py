"""Query plans: one function per query, taking ``(spark, root)``.

Beside the plan modules lie ``<query>.sql`` files: DuckDB SQL that states what the
query returns over the same tables, used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
