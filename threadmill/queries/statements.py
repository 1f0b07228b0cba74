"""DuckDB reference SQL for selected queries, stored in this package's ``.sql`` files.

The statements define expected results over the input tables for documentation and tests; Spark never runs them. A file
declares its dependencies in a ``-- uses:`` line, where ``table=file`` substitutes a file's query for a table.
"""

from __future__ import annotations

import re
from importlib import resources


def build_statement(name: str, package: str = __package__) -> str:
    """Build the full statement for ``<name>.sql``, with its dependencies as common table expressions."""
    *dependencies, (_, body) = _load_with_dependencies(name, package).items()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if dependencies else body


def _load_with_dependencies(name: str, package: str) -> dict[str, str]:
    table, _, name = name.rpartition("=")
    files = (
        resources.files(search_package).joinpath(f"{name}.sql")
        for search_package in (package, __package__)
    )
    sql = next(file for file in files if file.is_file()).read_text(encoding="utf-8")
    dependencies = {}
    for dependency_name in " ".join(
        re.findall(r"^-- uses: (.*)", sql, re.MULTILINE)
    ).split():
        dependencies |= _load_with_dependencies(dependency_name, package)
    return {**dependencies, table or name: sql}
