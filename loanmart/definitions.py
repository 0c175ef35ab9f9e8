"""Reference SQL definitions of the queries.

Each ``sql/NAME.sql`` in the package defines one result in DuckDB SQL, written for clarity rather
than scale. Tests compare the Spark jobs against these definitions. A first line such as
``-- uses: silver_loans, label_store`` declares the other definitions that a file reads as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        *dict.fromkeys(
            cte
            for dependency in dependencies
            for cte in _resolve_dependencies(dependency.strip())
        ),
        name,
    ]


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a reference SQL definition. Models and sketches have none."""
    return name in _files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
