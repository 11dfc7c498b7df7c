"""Queries that run the scans and sinks on a dataset directory. Sinks use a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.codes import FLEETS
from flagfall.plans.ledgers import summarize_fact_by_date
from flagfall.schemas import RAW_TRIPS_SCHEMA
from flagfall.sources import scans, sinks
from flagfall.sources.dataset import read_fact, table_path
from flagfall.sources.tables import Table, open_table
from flagfall.sources.warehouse import Warehouse


def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both fleets' trip files and merge their schemas."""
    paths = [table_path(data_dir, f"{fleet}_tripdata") for fleet in FLEETS]
    return scans.scan_trip_files(spark, paths)


def extract_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 4, 15)
) -> DataFrame:
    """Extract the raw trips for one pickup date, with all columns."""
    return scans.extract_day(_open_raw_trips(spark, data_dir).read(), day)


def copy_raw_sample(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Overwrite the replica ``runs`` times with up to 100,000 raw trips and return its rows."""
    replica = Warehouse.scratch(spark).raw_copy
    for _ in range(runs):
        sinks.copy_sample(_open_raw_trips(spark, data_dir), replica)
    return replica.read()


def append_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source trips, then late-arriving trips, and summarize the fact table by date."""
    fact_table = Warehouse.scratch(spark).fact
    for name in ("trips_raw", "trips_late"):
        sinks.append_fact(read_fact(spark, data_dir, name), fact_table)
    return summarize_fact_by_date(scans.scan_fact(spark, fact_table.folder.path))


def _open_raw_trips(spark: SparkSession, data_dir: str) -> Table:
    return open_table(spark, table_path(data_dir, "trips_raw"), RAW_TRIPS_SCHEMA)
