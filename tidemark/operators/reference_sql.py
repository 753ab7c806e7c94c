"""Reference SQL (DuckDB dialect) stating what some catalog queries return.

Each ``sql/<query>.sql`` file is a plain relational statement of one query over
the catalog tables registered as views under their own names. Tests run it on
DuckDB and compare the result with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have a reference statement."""
    folder = resources.files("tidemark.operators") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement of one query."""
    return (resources.files("tidemark.operators") / "sql" / f"{name}.sql").read_text()
