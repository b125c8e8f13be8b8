"""Reference SQL definitions for validating the queries against another engine (DuckDB).

A definition is a `.sql` file in the `sql` folder next to the query's code. It selects from raw
tables and other definitions, declared as dependencies with lines such as
`-- uses: dim_time, sales_rows`.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_definition_sql(name: str, *extra_roots: Path) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    files = _find_sql_files(extra_roots)
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in sql_by_name:
            return
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names(*extra_roots: Path) -> set[str]:
    """Return the names of all definitions in this package and under `extra_roots`."""
    return set(_find_sql_files(extra_roots))


def _find_sql_files(extra_roots: tuple[Path, ...]) -> dict[str, Path]:
    roots = (Path(__file__).parent, *extra_roots)
    return {file.stem: file for root in roots for file in root.glob("*/sql/*.sql")}
