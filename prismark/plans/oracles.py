"""Reference SQL (DuckDB dialect) that states what the exact jobs return.

Each ``sql/<job>.sql`` file reads the raw tables as views named after them and
returns the same columns as the job; the test-suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("prismark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    return resources.files("prismark.plans").joinpath("sql", f"{name}.sql").read_text()
