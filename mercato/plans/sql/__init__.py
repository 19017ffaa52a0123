"""Reference SQL (DuckDB dialect) stating what a query returns, over the raw
tables registered as views under their source names. Used by the tests to
check each Spark job against an independent formulation."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``; ``{star_tables}`` in it stands for their definitions."""
    folder = resources.files(__package__)
    text = folder.joinpath(f"{name}.sql").read_text()
    return text.replace("{star_tables}", folder.joinpath("star_tables.cte").read_text().rstrip())


def reference_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
