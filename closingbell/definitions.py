"""Reference SQL for the queries, in DuckDB's dialect, used as documentation and in tests.

Each statement is stored in the `sql` folder next to its query's code. An optional first line `-- uses: a, b`
declares dependencies on other statements, which it can then reference as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"\A-- uses: (.+)\n")


def names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load a SQL statement by name, with its dependencies expanded."""
    return expand_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_dependencies(sql: str) -> str:
    """Prepend the statements that `sql` depends on as common table expressions."""
    header_match = _USES_PATTERN.match(sql)
    if not header_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_statement(name)})" for name in header_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[header_match.end() :]})\n"
