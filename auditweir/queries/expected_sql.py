"""Load the DuckDB reference queries in `sql/`, which define each job's expected result."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query exists for `name`. Estimates, samples and models have none under their job name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return a self-contained query over the input tables, with the shared views it uses prepended as CTEs."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    views = {
        view.name.removesuffix(".sql"): view.read_text(encoding="utf-8")
        for view in (_SQL_DIR / "views").iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for view in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if view in views and view not in ctes:
                collect_ctes(views[view])
                ctes[view] = f"{view} AS (\n{views[view]})"

    collect_ctes(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
