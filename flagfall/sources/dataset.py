"""Readers for a dataset directory, which stores each input table as ``<name>.parquet``.

Each package's ``queries`` module runs directly on a dataset directory, without requiring a
loaded warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.codes import FLEETS
from flagfall.operators.cleaning import clean_trips, clean_zones
from flagfall.schemas import RAW_TRIPS_SCHEMA, ZONE_FILE_SCHEMA


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, table_name: str = "trips_raw"
) -> DataFrame:
    """Read the raw trips table, or another table with the same schema such as ``trips_late``."""
    return spark.read.schema(RAW_TRIPS_SCHEMA).parquet(table_path(data_dir, table_name))


def read_fact(
    spark: SparkSession, data_dir: str, table_name: str = "trips_raw"
) -> DataFrame:
    """Read and clean a raw table, returning the fact rows a full load would write."""
    return clean_trips(read_raw(spark, data_dir, table_name))


def read_zone_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone lookup file."""
    return spark.read.schema(ZONE_FILE_SCHEMA).parquet(
        table_path(data_dir, "zone_lookup")
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the zone lookup, returning the location dimension."""
    return clean_zones(read_zone_file(spark, data_dir))


def read_fleet_trips(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each fleet's trips with that fleet's source schema."""
    return {
        fleet: spark.read.parquet(table_path(data_dir, f"{fleet}_tripdata"))
        for fleet in FLEETS
    }
