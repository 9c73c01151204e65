"""Portable SQL equivalents of the queries, which the tests run in DuckDB and compare with Spark.

Each statement is stored in the `sql` directory of its query's package. A `-- uses: a, b` directive
declares dependencies on other statements, which can then be read as tables. A `{{a}}` placeholder
inlines the full text of statement `a`, so that it can be applied to different input.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_EMBED_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the direct and transitive dependencies of `sql` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    )
    return list(dict.fromkeys(ordered_deps))


def expand_sql(sql: str) -> str:
    """Return `sql` with its dependencies prepended as CTEs and its placeholders expanded."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    full_sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return _EMBED_PATTERN.sub(lambda match: f"\n{get_statement(match[1])}", full_sql)


def has_statement(name: str) -> bool:
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return the self-contained SQL for a query."""
    return expand_sql(_load_statements()[name])
