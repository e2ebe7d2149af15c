"""Reference query definitions in plain DuckDB SQL, used as test oracles and not designed to scale.

Each statement is stored in ``sql/NAME.sql`` next to the code it describes. A ``-- uses: a, b`` line declares
dependencies on other statements, which it reads as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    return {
        file.stem: file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }


def list_definition_names(*extra_roots: Path) -> set[str]:
    """Return the names of all SQL definitions in this package and in any ``extra_roots`` with the same layout."""
    return set(_find_sql_files(*extra_roots))


def definition_sql(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query for ``name``, with its dependencies as CTEs in topological order."""
    files = _find_sql_files(*extra_roots)
    statements: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        statements[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = re.findall(
            r"\w+",
            " ".join(re.findall("^-- uses:(.*)", statements[current], re.MULTILINE)),
        )
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in statements
        )
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
