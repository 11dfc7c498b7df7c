"""Helpers for aligning DataFrames to a common schema."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.functions.expressions import alias_exprs, quoted


def cast_to_schema(
    df: DataFrame, schema: StructType, source_expr: Callable[[str], str] = quoted
) -> DataFrame:
    """Select and cast columns to match ``schema``.

    ``source_expr`` maps a field name to its SQL expression, by default the column of the same name.
    """
    casts = {
        f.name: f"CAST({source_expr(f.name)} AS {f.dataType.simpleString()})"
        for f in schema
    }
    return df.selectExpr(*alias_exprs(casts))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return cast_to_schema(spark.range(0).limit(0), schema, lambda name: "NULL")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if not dfs:
        raise ValueError("There is nothing to read")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
