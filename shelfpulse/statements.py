"""Reference SQL that defines the expected query results.

A query's statement is in the ``.sql`` file of the same name next to its module. Statements run on
DuckDB against the input tables and favour readability over performance. The tests compare the
Spark results against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_statement(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None for approximate or model-based queries."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
