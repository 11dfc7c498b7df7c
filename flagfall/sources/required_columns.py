"""Fail reads of Parquet files that are missing a required column.

Spark reads a missing column as null, which cleaning would turn into 0. Instead, the reader fills in
a sentinel value that raises an error when used. The check therefore runs on the executors, covers
exactly the files and columns that a job reads, and opens no additional files.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from flagfall.functions.expressions import with_columns, literal, quoted
from flagfall.schemas import DATE, DOUBLE, INT, TIMESTAMP_NTZ, LONG, TEXT

# One sentinel per type, chosen not to collide with known meter readings, bad data or fill values.
_MISSING_COLUMN_SENTINELS = {
    TEXT: literal("absent column 7c41d09e5b"),
    INT: literal(-(2**31) + 7919),
    LONG: literal(-(2**63) + 7919),
    DOUBLE: literal(-7.919e307),
    DATE: literal(date(1, 7, 9)),
    TIMESTAMP_NTZ: literal(datetime(1, 7, 9, microsecond=7919)),
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema in which missing columns default to their type's sentinel, if any."""

    def add_sentinel_default(field: StructField) -> StructField:
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType)
        metadata = {"EXISTS_DEFAULT": sentinel} if sentinel else {}
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType([add_sentinel_default(field) for field in schema])


def fail_on_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Make a DataFrame read with sentinel defaults raise when a missing column is evaluated."""

    def build_check_expr(field: StructField) -> str:
        column = quoted(field.name)
        message = literal(f" lacks the column {field.name}")
        error_expr = f"raise_error(concat(_metadata.file_path, {message}))"
        return f"if({column} = {_MISSING_COLUMN_SENTINELS[field.dataType]}, {error_expr}, {column})"

    return with_columns(
        df,
        **{
            f.name: build_check_expr(f)
            for f in schema
            if f.dataType in _MISSING_COLUMN_SENTINELS
        },
    )
