"""Reference implementations of the jobs as plain DuckDB SQL over the input tables.

Each ``sql/<job>.sql`` next to a job's module defines the expected output, favoring simplicity over
scalability; the tests compare the two. A statement can select from any other statement by name.
"""

import re
from functools import cache
from pathlib import Path

_SOURCE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies resolved."""
    return with_dependencies(_read_statement(name))


def with_dependencies(query: str) -> str:
    """Prepend the statements that the query depends on, directly or transitively, as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _SOURCE_NAME.findall(sql):
            if name in statement_files() and name not in dependencies:
                collect_dependencies(_read_statement(name))
                dependencies[name] = _read_statement(name)

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


def _read_statement(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")
