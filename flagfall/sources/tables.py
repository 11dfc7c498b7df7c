"""A common interface for Parquet and JDBC sources and targets."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.schemas import RAW_TRIPS_SCHEMA
from flagfall.sources.folders import ParquetTable
from flagfall.sources.jdbc import JdbcTable
from flagfall.sources.locations import Location
from flagfall.sources.trip_source import RawTable


class Table(Protocol):
    """A storage-independent interface for reading and writing a table."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_at_least(self, min_rows: int) -> DataFrame:
        """Read a subset of at least ``min_rows`` rows, or the whole table if it has fewer."""

    def append(self, df: DataFrame, batch_size: int | None = None) -> None:
        """Append rows. ``batch_size`` is the number of rows per insert, where applicable."""

    def overwrite(self, df: DataFrame, batch_size: int | None = None) -> None:
        """Replace all rows."""


def open_table(
    spark: SparkSession,
    uri: str,
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> Table:
    """Open the table at a directory path or a URI of the form ``jdbc:...#table``.

    Raw trips partitioned by pickup date are detected and opened as a :class:`RawTable`.
    """
    if not str(uri).startswith("jdbc:"):
        table_dir = Location(spark, uri)
        partition_prefix = f"{table_dir.path}/{RawTable.DATE_COLUMN}="
        if schema == RAW_TRIPS_SCHEMA and next(
            table_dir.files(), table_dir
        ).path.startswith(partition_prefix):
            return RawTable(spark, uri, required=True)
        return ParquetTable(spark, uri, schema, required=True)
    jdbc_url, _, table_name = uri.rpartition("#")
    if not jdbc_url or not table_name:
        raise ValueError("A relational address must end in '#' and the table's name")
    return JdbcTable(spark, jdbc_url, table_name, schema, options)
