"""Dry runs of the warehouse jobs.

Each runs a job on a dataset folder, writes to a scratch warehouse and returns the result. This
previews the effect of a batch before it is applied to production tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.expressions import literal, is_in, stack_expr
from flagfall.operators import fleets
from flagfall.operators.aggregates import sum_by_group, collect_pickup_dates
from flagfall.operators.cleaning import filter_loadable_trips
from flagfall.plans import corrections, loading, monitoring, publishing
from flagfall.plans.ledgers import (
    ChangeTracker,
    summarize_compaction,
    summarize_fact_by_date,
)
from flagfall.sources.dataset import read_fact, read_fleet_trips, read_raw, read_zones
from flagfall.sources.sinks import append_fact, load_zone_dimension
from flagfall.sources.trip_source import as_trip_source
from flagfall.sources.warehouse import Warehouse


def unify_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both fleets' tables into the raw table and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.overwrite(fleets.unify_fleets(read_fleet_trips(spark, data_dir)))
    return warehouse.raw.read()


def backfill_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table from the entire source and return it."""
    return _create_loaded_warehouse(spark, data_dir).fact.read()


def catch_up_load(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int | None] = (10, 40, None, None),
) -> DataFrame:
    """Run one catch-up load per day limit and return each date's totals and the run that loaded it."""
    raw = read_raw(spark, data_dir)
    fact = Warehouse.scratch(spark).fact
    # List the source's dates only once. Each run still reads its cursor from the target table.
    source = as_trip_source(raw)
    runs = [loading.load_pending(source, fact, max_days) for max_days in limits]
    when_clauses = (
        f"WHEN {is_in('pickup_date', run.days)} THEN {n}"
        for n, run in enumerate(runs, start=1)
    )
    return summarize_fact_by_date(fact.read()).selectExpr(
        "pickup_date",
        f"CASE {' '.join(when_clauses)} END AS run_no",
        "trips_count",
        "total_revenue",
    )


def replace_restated_days(
    spark: SparkSession, data_dir: str, attempts: int = 2
) -> DataFrame:
    """Compare each date before and after applying the restated batch, including retries."""
    fact = _create_loaded_warehouse(spark, data_dir).fact
    tracker = ChangeTracker(fact)
    batch_df = read_raw(spark, data_dir, "trips_restated")
    for _ in range(attempts):
        corrections.replace_restated_days(batch_df, fact)
    return _flag_dates(
        tracker.compare(),
        "replaced",
        collect_pickup_dates(filter_loadable_trips(batch_df)),
    )


def repair_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late-arriving trips to the source and compare each date before and after the repair."""
    fact = _create_loaded_warehouse(spark, data_dir).fact
    tracker = ChangeTracker(fact)
    source_df = read_raw(spark, data_dir).unionByName(
        read_raw(spark, data_dir, "trips_late")
    )
    reloaded_dates = corrections.repair_late_days(source_df, fact)
    return _flag_dates(tracker.compare(), "reloaded", reloaded_dates).drop(
        "missing_pickup_zones"
    )


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving trips and compare each date's file count before and after compaction."""
    fact = _create_loaded_warehouse(spark, data_dir).fact
    append_fact(read_fact(spark, data_dir, "trips_late"), fact)
    usage_before = fact.file_usage()
    fact.compact()
    return summarize_compaction(fact, usage_before)


def refresh_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue report after applying restated days, then late-arriving trips."""
    report = corrections.DailyRevenueReport(
        Warehouse.scratch(spark), read_zones(spark, data_dir)
    )
    report.rebuild(read_fact(spark, data_dir))
    report.restate(read_raw(spark, data_dir, "trips_restated"), name="trips_restated")
    report.add_late(read_raw(spark, data_dir, "trips_late"), name="trips_late")
    return report.read()


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and revenue for valid and quarantined trips, grouped by the rules violated."""
    warehouse = Warehouse.scratch(spark)
    monitoring.quarantine_bad_trips(read_fact(spark, data_dir), warehouse)
    valid_df = warehouse.sound.read().selectExpr("''", "'sound'", "total_amount")
    quarantined_df = warehouse.quarantine.read().selectExpr(
        "broken_rules", "'quarantine'", "total_amount"
    )
    keys = ["broken_rules", "destination"]
    combined_df = valid_df.union(quarantined_df).toDF(*keys, "total_amount")
    return sum_by_group(combined_df, keys, {"total_revenue": "total_amount"})


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables and return their row counts with the fact table's size and latest date."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    load_zone_dimension(read_zones(spark, data_dir), warehouse.zones)
    row_counts = publishing.publish_reports(warehouse)
    stack_rows = [(literal(name), f"{count}L") for name, count in row_counts.items()]
    fact_stats_df = warehouse.fact.read().selectExpr(
        "count(*) AS fact_rows", "max(pickup_date) AS loaded_through"
    )
    return fact_stats_df.selectExpr(
        stack_expr(["report", "row_count"], stack_rows), "*"
    )


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    loading.backfill_fact_trips(read_raw(spark, data_dir), warehouse.fact)
    return warehouse


def _flag_dates(dates: DataFrame, flag_col: str, days: Sequence[date]) -> DataFrame:
    date_col, *metric_cols = dates.columns
    return dates.selectExpr(
        date_col, f"{is_in(date_col, days)} AS {flag_col}", *metric_cols
    )
