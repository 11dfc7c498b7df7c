"""Helpers for building SQL expressions from Python values and applying them to DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Value = str | int | float | date | datetime


def literal(value: Value | None) -> str:
    """Format a value as a SQL literal. Floats map to DOUBLE and datetimes to TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"No SQL literal for {value!r}")


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    values_sql = ", ".join(map(literal, values))
    return f"({expression} IN ({values_sql}))" if values_sql else "false"


def all_of(*conditions: str) -> str:
    """Combine conditions with ``AND``."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(*conditions: str) -> str:
    """Combine conditions with ``OR``."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column name to expression."""
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def stack_expr(column_names: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` call that unpivots each input row into one row per tuple of expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(column_names)})"


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, alias_exprs(measures)))


def over(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause for the whole partition, or a cumulative frame with ``order_by``."""
    frame = f" ORDER BY {order_by} ROWS UNBOUNDED PRECEDING" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{frame})"
