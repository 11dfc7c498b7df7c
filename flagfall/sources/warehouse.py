"""The warehouse layout: one root directory containing every table that the jobs maintain."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flagfall.schemas import (
    CYCLE_LOG_SCHEMA,
    FACT_TRIPS_SCHEMA,
    METRICS_SUMMARY_SCHEMA,
    PRICE_SKETCHES_SCHEMA,
    QUALITY_LOG_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_TRIPS_SCHEMA,
    RULE_COUNTS_SCHEMA,
    ZONES_SCHEMA,
)
from flagfall.session import new_scratch_path
from flagfall.sources.folders import DatePartitionedTable, ParquetTable
from flagfall.sources.locations import Location
from flagfall.sources.scans import open_fact_table
from flagfall.sources.staging import StagingTable
from flagfall.sources.trip_source import RawTable


class Warehouse:
    """A stateless catalog of the tables under a root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self.staging_path = f"{path}/staging"
        self.raw = RawTable(spark, f"{path}/trips_raw")
        self.raw_copy = ParquetTable(spark, f"{path}/trips_raw_copy", RAW_TRIPS_SCHEMA)
        self.zones = ParquetTable(
            spark, f"{path}/dim_location", ZONES_SCHEMA, required=True
        )
        self.fact = open_fact_table(spark, f"{path}/fact_trips")
        self.quality_log = ParquetTable(
            spark, f"{path}/dq_check_log", QUALITY_LOG_SCHEMA
        )
        self.rule_tally = ParquetTable(spark, f"{path}/rule_tally", RULE_COUNTS_SCHEMA)
        self.metrics = ParquetTable(
            spark, f"{path}/metrics_summary", METRICS_SUMMARY_SCHEMA
        )
        self.cycle_log = ParquetTable(spark, f"{path}/cycle_log", CYCLE_LOG_SCHEMA)
        self.sound = ParquetTable(spark, f"{path}/sound_trips", FACT_TRIPS_SCHEMA)
        self.quarantine = ParquetTable(
            spark, f"{path}/quarantined_trips", QUARANTINE_SCHEMA
        )
        self.price_summaries = DatePartitionedTable(
            spark, f"{path}/price_summaries", PRICE_SKETCHES_SCHEMA, "pickup_date"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def register_views(self) -> None:
        """Register each existing table as a temporary view named after its directory."""
        for table in vars(self).values():
            if isinstance(table, ParquetTable) and table.folder.exists():
                table.read().createOrReplaceTempView(table.folder.name)

    def staging(self, name: str) -> StagingTable:
        """Return a fleet's staging table."""
        return StagingTable(self.spark, f"{self.staging_path}/{name}")

    def report(self, name: str) -> ParquetTable:
        """Return the table for a published report, which is always overwritten in full."""
        return ParquetTable(self.spark, (self.folder / "reports" / name).path)

    def live_table(self, name: str, schema: StructType) -> ParquetTable:
        """Return a small, unpartitioned streaming output table."""
        return ParquetTable(self.spark, (self.folder / "live" / name).path, schema)

    def live_dated_table(
        self, name: str, schema: StructType, partition_column: str
    ) -> DatePartitionedTable:
        """Return a streaming output table in which only changed date partitions are rewritten."""
        return DatePartitionedTable(
            self.spark, (self.folder / "live" / name).path, schema, partition_column
        )

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return (self.folder / "stream_checkpoints" / name).path
