"""Reference queries in DuckDB SQL, used by the tests to verify each Spark job's output.

A job's definition is ``sql/<job>.sql`` next to its code and reads the snapshot's tables by name.
It may also read the shared views in ``sql/views/<view>.sql`` of any package.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_definitions(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the definitions under ``root`` as self-contained SQL statements, keyed by job name."""
    views = _read(_PACKAGE_DIR, "*/sql/views/*.sql")
    return {
        job: _inline_views(sql, views)
        for job, sql in _read(root, "*/sql/*.sql").items()
    }


def _read(root: Path, pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(root.glob(pattern))
    }


def _inline_views(sql: str, views: dict[str, str]) -> str:
    ctes = [
        f"{name} AS MATERIALIZED (\n{views[name]})"
        for name in _resolve_view_dependencies(sql, views)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return the query's direct and transitive view dependencies in topological order."""
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in views
    ]
    all_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_view_dependencies(views[name], views), name)
    )
    return list(dict.fromkeys(all_deps))
