"""Reference SQL for queries whose result plain SQL can state.

Each `sql/<query>.sql` file computes, in DuckDB's dialect over views
named after the tables, what the Spark job of the same name returns; the
test suite runs both and compares the rows.  The SQL states results the
simple way (whole-group windows, self-contained CTEs); it is a check,
not the way the jobs run.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("pulsegrid.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return (resources.files("pulsegrid.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
