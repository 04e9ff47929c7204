"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package stores them in its ``sql`` folder, one file per result. They favour readability over
performance, and the tests compare the Spark jobs against them. A file may reference raw tables and
other definitions by name.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SOURCE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the SQL definition ``name``, with its transitive dependencies included as CTEs."""
    paths = {
        path.stem: path
        for folder in (PACKAGE_DIR, *extra_dirs)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for source in SOURCE_NAME_PATTERN.findall(sql):
            if source in paths and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
