"""Streaming ingestion of trips with exactly-once writes.

Batches are appended with idempotency keys rather than through Spark's file sink, whose metadata log
would hide any files that batch jobs write to the same table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.expressions import aggregate, with_columns, literal
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.fleets import FLEET_RENAMES, ColumnMappings, unify_fleets
from flagfall.operators.frames import union_by_name
from flagfall.sources.scans import scan_trip_files
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming.runner import start_stream


def stream_fleet_files(
    fleet_streams: Mapping[str, DataFrame],
    warehouse: Warehouse,
    column_mappings: ColumnMappings = FLEET_RENAMES,
    every: str | None = None,
) -> StreamingQuery:
    """Append the files from each fleet's ``watch_landing`` stream to the raw table, uncleaned.

    Each file is read with its own schema, so numeric type drift is tolerated, as in staging.
    """

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        fleet_paths = aggregate(
            batch_df, ["fleet"], paths="collect_list(path)"
        ).collect()
        if fleet_dfs := {
            fleet: scan_trip_files(warehouse.spark, paths)
            for fleet, paths in fleet_paths
        }:
            warehouse.raw.append_once(
                unify_fleets(fleet_dfs, column_mappings), idempotency_key
            )

    files_df = union_by_name(
        [with_columns(df, fleet=literal(fleet)) for fleet, df in fleet_streams.items()]
    )
    return start_stream(
        files_df, "append", write_batch, warehouse.stream_checkpoint("trips_raw"), every
    )


def stream_load_fact(
    trips: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean raw trips and append them to the fact table by pickup date, including late arrivals."""
    checkpoint_path = warehouse.stream_checkpoint("fact_trips")
    return start_stream(
        clean_trips(trips), "append", warehouse.fact.append_once, checkpoint_path, every
    )
