"""The shop's reports as DataFrame functions, one module per subject.

Each report also has a reference SQL text in ``sql/<report>.sql``: the same
question written in its direct form (distinct rows, left joins and distinct
counts) over views named after the tables, used to check the DataFrame
version on small data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports that have a reference SQL text."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
