"""Readers for trip files, the zone CSV, daily source extracts and the fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.expressions import with_columns
from flagfall.operators.cleaning import MISSING_TEXT
from flagfall.operators.frames import union_by_name
from flagfall.schemas import (
    DOUBLE,
    FACT_TRIPS_SCHEMA,
    RAW_TRIPS_SCHEMA,
    ZONE_FILE_SCHEMA,
)
from flagfall.sources.folders import DatePartitionedTable
from flagfall.sources.locations import Location
from flagfall.sources.parquet_files import list_part_files, read_grouped_by_schema
from flagfall.sources.trip_source import RawTripsInput, as_trip_source


def scan_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each Parquet file with its own schema and union the results.

    Monthly files gain columns and change numeric types over time. Columns are matched by name,
    types are widened, and missing columns are filled with null. There is one scan per schema.
    """
    return union_by_name(
        read_grouped_by_schema(list_part_files(Location(spark, path) for path in paths))
    )


def scan_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV (a header and four columns with quoted text), failing on malformed rows."""
    return spark.read.csv(
        str(path),
        schema=ZONE_FILE_SCHEMA,
        header=True,
        escape='"',
        multiLine=True,
        nullValue=MISSING_TEXT,
        mode="FAILFAST",
    )


def extract_day(source: RawTripsInput, day: date) -> DataFrame:
    """Extract all raw columns for one pickup date, converting NaN to null.

    The date filter is pushed down to a database source and prunes the partitions of a raw table.
    """
    double_columns = [
        field.name for field in RAW_TRIPS_SCHEMA if field.dataType == DOUBLE
    ]
    return with_columns(
        as_trip_source(source).read_dates([day]),
        **{c: f"nanvl({c}, NULL)" for c in double_columns},
    )


def open_fact_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the fact table at ``path``, partitioned by pickup date."""
    return DatePartitionedTable(spark, path, FACT_TRIPS_SCHEMA, "pickup_date")


def scan_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table at ``path``. The result is empty before the first load."""
    return open_fact_table(spark, path).read()
