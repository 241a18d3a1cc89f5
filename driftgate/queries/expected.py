"""Reference implementations of the reports in DuckDB SQL, using the same table names.

The queries in ``sql/`` are used to test the Spark plans and favour readability over performance.
A query declares its dependencies with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).resolve().parent / "sql"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of all transitive dependencies of ``statement`` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )


def build_standalone_sql(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_text(name)})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def expected_sql(name: str) -> str:
    """Return a self-contained DuckDB query for the report ``name``."""
    return build_standalone_sql(_text(name))
