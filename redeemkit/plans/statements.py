"""Query SQL: what each job returns, stated in plain SQL.

Each ``sql/NAME.sql`` file computes the result of the job ``NAME`` over the
raw tables, registered as views under their table names.  It is written for
DuckDB and serves as an independent statement of the job's semantics in
tests; the jobs themselves never run it.
"""

from __future__ import annotations

from importlib import resources


def query_sql_names() -> list[str]:
    folder = resources.files("redeemkit.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def query_sql(name: str) -> str:
    return (resources.files("redeemkit.plans") / "sql" / f"{name}.sql").read_text()
