"""Reference SQL definitions of the library's results, in the DuckDB dialect.

Each package keeps `sql/NAME.sql` files next to its queries. They define NAME as simply as possible
and are not optimised for scale. A definition may select from input tables and other definitions.
The tests compare every query against its definition.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def get_definition_sql(name: str) -> str:
    """Return a self-contained query that computes the named result from the input tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend a CTE for each definition the statement depends on, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
