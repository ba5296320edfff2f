"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each package keeps these statements in its ``sql`` directory. They are written for clarity rather than scale,
define each metric precisely, and provide the expected results when testing the Spark jobs. A statement
declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Load the named statement with its dependencies inlined. It expects the shop's tables to be registered by name."""
    return inline_dependencies(_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    definitions = {}
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            sql = _FILES[name].read_text(encoding="utf-8")
            definitions |= {**_resolve_dependencies(sql), name: sql}
    return definitions
