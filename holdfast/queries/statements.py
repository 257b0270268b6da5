"""Reference SQL for the queries, in the DuckDB dialect.

The statements define each query's expected output, favouring clarity over scalability. Tests
compare the Spark queries against them. They reference input tables and other statements by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("holdfast.queries") / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def statement(name: str) -> str:
    """Return the named SQL statement, ready to run against views of the input tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(sql: str) -> str:
    """Prepend the statements that a ``SELECT`` depends on as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(query):
            sql_file = _SQL_DIR / f"{name}.sql"
            if name not in ctes and sql_file.is_file():
                body = sql_file.read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(sql)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {definitions}\n{sql}" if ctes else sql
