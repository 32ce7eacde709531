"""The analytic jobs, each a lazy DataFrame plan over CRM tables.

``sql/`` holds, for jobs whose result can be stated in plain SQL, a DuckDB
query over the same tables (registered as views under their table names)
that the tests compare each job with.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
