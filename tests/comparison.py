"""Helpers for comparing DataFrames with reference SQL run in DuckDB on the same tables."""

import math
import re
from collections.abc import Callable, Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flagfall.session import side_by_side
from flagfall.sources.dataset import table_path
from flagfall.statements import get_query_sql, with_cleaned_tables

TABLES = (
    "trips_raw",
    "trips_late",
    "trips_restated",
    "yellow_tripdata",
    "green_tripdata",
    "zone_lookup",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that there are no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, sql: str) -> list[dict]:
    """Run a query that can reference the cleaned tables, such as ``trips``, and return its rows."""
    return run_sql(data_dir, with_cleaned_tables(sql)).to_pylist()


def run_checks_concurrently(
    spark: SparkSession, check: Callable[[str], None], names: Iterable[str]
) -> None:
    """Run ``check`` concurrently for each name, annotating any exception with that name."""

    def run_check(name: str) -> None:
        try:
            check(name)
        except Exception as exc:
            exc.add_note(f"while checking {name}")
            raise

    side_by_side(spark, run_check, names)


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that schema and rows match the reference SQL, in order if it has a final ORDER BY."""
    sql = get_query_sql(query)
    check_order = re.search(r"^ORDER BY", sql, re.MULTILINE) is not None
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, sql), check_order
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, check_order: bool = False
) -> None:
    """Assert that two Arrow tables match within float tolerance, distinguishing null from NaN."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not check_order:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_within_rank_error(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    """Assert that the estimate's normalized rank is within ``rank_error`` of ``quantile``."""
    sorted_values, n = sorted(values), len(values)
    lower_bound = sorted_values[max(math.floor((quantile - rank_error) * n), 1) - 1]
    upper_bound = sorted_values[min(math.ceil((quantile + rank_error) * n) + 1, n) - 1]
    assert lower_bound <= estimate <= upper_bound


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols, rounded_cols = {}, {}
    for name in table.column_names:
        if pa.types.is_floating(table[name].type):
            rounded_cols[name] = pc.round(table[name], 6)
        else:
            exact_cols[name] = table[name]
    sort_keys = pa.table({**exact_cols, **rounded_cols})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
