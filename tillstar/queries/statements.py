"""DuckDB reference SQL for the queries, written against views named after the input tables.

In a SQL file, ``{{name}}`` expands to the statement or shared fragment with that name. ``{{name argument}}``
also substitutes ``argument`` for each ``@`` in the included SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (\w+))?\}\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def statement(name: str, argument: str | None = None) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    query_path = _SQL_DIR / f"{name}.sql"
    sql = (
        query_path if query_path.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    if argument:
        sql = sql.replace("@", argument)
    return _INCLUDE_PATTERN.sub(lambda match: f"({statement(*match.groups())})", sql)
