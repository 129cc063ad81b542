"""Reference SQL for the plans' results, written for DuckDB as an independent implementation."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(*folders: Path) -> dict[str, str]:
    """Load each .sql file in `folders` with its shared CTEs, keyed by file stem."""
    files = sorted(file for folder in folders for file in folder.glob("*.sql"))
    return {file.stem: add_shared_ctes(file.read_text("utf-8")) for file in files}


def add_shared_ctes(statement: str) -> str:
    """Prepend the `sql/shared` CTEs that `statement` uses, so it depends only on base tables."""
    ctes = ", ".join(
        f"{name} AS (\n{_load_shared_ctes()[name]})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _load_shared_ctes() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8") for file in SQL_FOLDER.glob("shared/*.sql")
    }


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the shared CTEs that `statement` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement)
        if name in _load_shared_ctes()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_shared_ctes()[name]), name)
        )
    )
