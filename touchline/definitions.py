"""Reference implementations of the jobs in plain DuckDB SQL, over the same input tables.

Each definition is stored in ``sql/<job>.sql`` next to the job's code. Definitions favour clarity over
performance and share no code with the Spark implementation, so the tests compare the two. They may
reference the shared views in ``plans/sql/views``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEW_PATHS = {path.stem: path for path in _PACKAGE_DIR.glob("plans/sql/views/*.sql")}
_DEFINITION_PATHS = {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def list_defined_jobs() -> list[str]:
    return sorted(_DEFINITION_PATHS)


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views a query reads, directly or transitively, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in _VIEW_PATHS and name not in views:
            body = _VIEW_PATHS[name].read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(body) | {name: body}
    return views


def prepend_view_ctes(sql: str) -> str:
    """Make a query self-contained by prepending the shared views it references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def definition(job: str) -> str:
    """Return a job's SQL definition as a single self-contained query."""
    return prepend_view_ctes(_DEFINITION_PATHS[job].read_text(encoding="utf-8"))
