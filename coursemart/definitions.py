"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each package stores them in its ``sql`` folder, one ``<result>.sql`` per output. They specify the
expected result without regard for scale, and the tests validate the Spark code against them. A
``-- uses: a, b`` directive lists the other definitions that a file references as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for dependencies in _USES_DIRECTIVE.findall(sql):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
