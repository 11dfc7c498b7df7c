"""Reference DuckDB SQL that defines the expected result of each query.

Each SQL file is named after its query and stored in the ``sql`` directory next to the query's
module. It is written for clarity rather than scale, and the tests compare the query against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_CLEANED_TABLES_SQL_PATH = (
    Path(__file__).parent / "operators" / "sql" / "cleaned_tables.sql"
)


def get_query_sql(query: Callable) -> str | None:
    """Return a query's complete reference SQL, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_cleaned_tables(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_cleaned_tables(sql: str) -> str:
    """Prepend the shared CTEs (``zones``, ``fact``, ``trips``, etc.) to a SQL statement."""
    shared_ctes = _CLEANED_TABLES_SQL_PATH.read_text(encoding="utf-8").rstrip()
    if sql.startswith("WITH "):
        return f"{shared_ctes},\n{sql.removeprefix('WITH ')}"
    return f"{shared_ctes}\n{sql}"
