"""Independent reference implementations of the queries, written in DuckDB SQL over the input tables.

Each `.sql` file is named after its result and may reference the other files as tables.
`${name}` inlines that file's full statement, so the including file can apply it to its own inputs.
These statements favour readability over performance; the tests compare Spark's results against them.
"""

import re
from importlib.resources import files

_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    query_names, ctes = set(names()), {}

    def add_cte(table: str) -> None:
        sql = (files(__name__) / f"{table}.sql").read_text(encoding="utf-8")
        for dependency in _TABLE_PATTERN.findall(sql):
            if dependency in query_names and dependency not in ctes:
                add_cte(dependency)
        sql = _INCLUDE_PATTERN.sub(
            lambda include: f"({build_statement(include[1])})", sql
        )
        ctes[table] = f"{table} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
