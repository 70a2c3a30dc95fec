"""Reference SQL definitions for the named queries.

Each ``sql/<name>.sql`` next to a package's queries defines one expected result in DuckDB SQL,
written for clarity rather than scale. The tests compare the Spark jobs against them. A file
can reference other files as tables by declaring them in a line ``-- uses: table_a, table_b``.
"""

import functools
import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Queries with learned or estimated results don't."""
    return name in _load_sql_definitions()


def definition(name: str) -> str:
    """Return a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name`` itself."""
    direct_deps = [
        dep
        for line in USES_PATTERN.findall(_load_sql_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
