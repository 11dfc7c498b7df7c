"""Ingest fleet trip files and the zone lookup into the warehouse, then run quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame

from flagfall.functions.calendar import to_utc
from flagfall.operators.cleaning import clean_zones
from flagfall.operators.fleets import FLEET_RENAMES, ColumnMappings, unify_fleets
from flagfall.plans.corrections import repair_late_days
from flagfall.plans.monitoring import run_quality_checks, run_window_metrics
from flagfall.quality.rules import RULES
from flagfall.reports.revenue import (
    MONTHLY_KEYS,
    round_totals,
    aggregate_totals_by_location,
)
from flagfall.sources.locations import Location
from flagfall.sources.scans import scan_zone_csv
from flagfall.sources.sinks import load_zone_dimension
from flagfall.sources.staging import ManifestEntry, append_staging
from flagfall.sources.warehouse import Warehouse

ZONE_FILE_NAME = "zone_lookup.csv"
MONTHLY_REPORT = "revenue_by_month_and_borough"


def staging_table_of(fleet: str) -> str:
    """Return a fleet's staging table name, which is also the prefix of its file names."""
    return f"{fleet}_tripdata"


def find_trip_files(
    folder: Location, renames: ColumnMappings = FLEET_RENAMES
) -> list[ManifestEntry]:
    """Build a manifest of the folder's files named like ``yellow_tripdata_2024-01.parquet``."""
    return [
        ManifestEntry(file.path, table)
        for file in folder.children()
        for table in map(staging_table_of, renames)
        if file.name.startswith(table) and file.name.endswith(".parquet")
    ]


def load_zone_file(path: str, warehouse: Warehouse) -> None:
    """Overwrite the location dimension from the zone CSV file."""
    load_zone_dimension(
        clean_zones(scan_zone_csv(warehouse.spark, path)), warehouse.zones
    )


def stage_folder(
    input_folder: str, warehouse: Warehouse, renames: ColumnMappings = FLEET_RENAMES
) -> None:
    """Stage a folder's new files and append any staged runs missing from the raw table."""
    manifest = find_trip_files(Location(warehouse.spark, input_folder), renames)
    append_staging(warehouse.spark, manifest, warehouse.staging_path)
    for fleet in renames:
        staging = warehouse.staging(staging_table_of(fleet))
        for run_no in staging.runs():
            idempotency_key = f"staged-{fleet}-{run_no}"
            if not warehouse.raw.has_receipt(idempotency_key):
                trips_df = unify_fleets({fleet: staging.read_run(run_no)}, renames)
                warehouse.raw.append_once(trips_df, idempotency_key)


def build_warehouse(
    input_folder: str,
    warehouse: Warehouse,
    renames: ColumnMappings = FLEET_RENAMES,
    run_at: datetime | None = None,
) -> DataFrame:
    """Stage, union, load, check and aggregate a folder's files; return the stored monthly report.

    Only new files are staged and only the affected dates are loaded, so the job is safe to
    rerun after an interruption or when more files arrive.
    """
    run_at = to_utc(run_at)
    load_zone_file(f"{input_folder}/{ZONE_FILE_NAME}", warehouse)
    stage_folder(input_folder, warehouse, renames)

    repair_late_days(warehouse.raw, warehouse.fact)
    run_quality_checks(warehouse.raw, warehouse, checked_at=run_at)
    run_window_metrics(warehouse.raw, warehouse, computed_at=run_at.date())

    report = warehouse.report(MONTHLY_REPORT)
    report.overwrite(
        _build_monthly_report(warehouse.fact.read(), warehouse.zones.read())
    )
    return report.read()


def _build_monthly_report(fact: DataFrame, zones: DataFrame) -> DataFrame:
    failure_conditions = {"invalid_durations": RULES["invalid_duration"]}
    return round_totals(
        aggregate_totals_by_location(
            fact, zones, MONTHLY_KEYS, "borough", **failure_conditions
        )
    )
