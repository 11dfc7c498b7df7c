"""Writers for the location dimension, fact table, replica, metrics summary and quality log."""

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate
from flagfall.operators.ordering import SAMPLE_ROWS, take_sample
from flagfall.schemas import (
    FACT_TRIPS_SCHEMA,
    METRICS_SUMMARY_SCHEMA,
    QUALITY_LOG_SCHEMA,
    ZONES_SCHEMA,
)
from flagfall.sources.folders import DatePartitionedTable, ParquetTable
from flagfall.sources.jdbc import JDBC_BATCH_SIZE
from flagfall.sources.tables import Table

COPY_BATCH_SIZE = 10_000


def load_zone_dimension(zones: DataFrame, target: Table) -> None:
    """Overwrite the location dimension, rejecting null IDs and duplicates, which fan out joins."""
    id_counts = aggregate(zones, ["location_id"], copies="count(*)")
    invalid_row = id_counts.filter("copies > 1 OR location_id IS NULL").first()
    if invalid_row:
        raise ValueError(
            f"Location id {invalid_row.location_id} is missing or repeated"
        )
    target.overwrite(zones.select(*ZONES_SCHEMA.names))


def append_fact(
    fact_df: DataFrame, target: Table, batch_size: int = JDBC_BATCH_SIZE
) -> None:
    """Append cleaned trips to a Parquet or JDBC table."""
    target.append(fact_df.select(*FACT_TRIPS_SCHEMA.names), batch_size)


def overwrite_date_partitions(fact_df: DataFrame, target: DatePartitionedTable) -> None:
    """Overwrite the pickup date partitions present in ``fact_df``. Empty input is a no-op."""
    target.replace_dates(fact_df.filter("pickup_date IS NOT NULL"))


def copy_sample(source: Table, target: Table, n: int = SAMPLE_ROWS) -> None:
    """Overwrite the target with up to ``n`` arbitrary source rows, reading few extra rows."""
    target.overwrite(take_sample(source.read_at_least(n), n), COPY_BATCH_SIZE)


def append_metrics_summary(
    metrics: DataFrame, target: ParquetTable, idempotency_key: str | None = None
) -> None:
    """Append a run's window metrics to the summary, once per idempotency key if one is given."""
    _append(metrics.select(*METRICS_SUMMARY_SCHEMA.names), target, idempotency_key)


def append_quality_log(
    results: DataFrame, target: ParquetTable, idempotency_key: str | None = None
) -> None:
    """Append a run's check results to the log, once per idempotency key if one is given."""
    _append(results.select(*QUALITY_LOG_SCHEMA.names), target, idempotency_key)


def _append(df: DataFrame, target: ParquetTable, idempotency_key: str | None) -> None:
    if idempotency_key is None:
        target.append(df)
    else:
        target.append_once(df, idempotency_key)
