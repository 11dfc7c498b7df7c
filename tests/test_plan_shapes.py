"""Tests for physical plan properties that affect scalability: scans, shuffles and broadcasts."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from flagfall.catalog import QUERIES, collect_queries
from flagfall.functions.expressions import with_columns
from flagfall.network import queries as network
from flagfall.operators import sizing
from flagfall.plans.cycle import run_daily_cycle
from flagfall.plans.ledgers import summarize_cycles
from flagfall.plans.loading import backfill_fact_trips, load_next_day, load_pending
from flagfall.plans.publishing import publish_reports
from flagfall.plans.queries import catch_up_load
from flagfall.quality import matching
from flagfall.quality import queries as quality
from flagfall.reports import migration, windows
from flagfall.reports import queries as reports
from flagfall.schemas import RAW_TRIPS_SCHEMA
from flagfall.session import get_checkpoint_dir
from flagfall.sources.dataset import read_raw, read_zones
from flagfall.sources.scans import extract_day
from flagfall.sources.sinks import load_zone_dimension
from flagfall.sources.tables import open_table
from flagfall.sources.trip_source import as_trip_source
from tests.builders import make_raw_df, route, collect_rows, trip, write_parquet_file
from tests.comparison import assert_matches_sql, run_checks_concurrently
from tests.plans import get_formatted_plan, measure_max_shuffle_rows, scans_of

SINGLE_SCAN_QUERIES = (
    "quality_report",
    "quality_log_backfill",
    "profile_raw_columns",
    "fleet_migration",
    "migrated_signatures",
    "report_filter_coverage",
    "revenue_rollup",
    "load_status",
    "zone_net_flow",
    "peak_trips_in_progress",
    "wait_for_next_pickup",
    "approx_fleet_earnings",
    "approx_signature_counts",
    "approx_busiest_routes",
)


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_plans_avoid_python_udfs_cross_joins_and_unbounded_aggregates(
    spark, awkward_dir
):
    def check_plan(name):
        plan = get_formatted_plan(QUERIES[name](spark, awkward_dir))
        assert not re.search(
            r"Python|Pandas|Cartesian|NestedLoop|percentile\(|collect_list", plan
        )

    run_checks_concurrently(spark, check_plan, collect_queries(reports, quality))


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_trips_are_scanned_once(spark, small_dir, name):
    plan = get_formatted_plan(QUERIES[name](spark, small_dir))
    assert plan.count("trips_raw.parquet") == 1
    assert "ExistingRDD" not in plan


def test_scan_uses_column_pruning_and_date_predicate_pushdown(spark, small_dir):
    plan = get_formatted_plan(reports.fleet_migration(spark, small_dir))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert re.findall(r"(\w+):", read_schema) == [
        "taxi_type",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type",
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(pickup_datetime,2024-07-01", plan
    )


def test_daily_cycle_reads_only_target_raw_partition(spark, warehouse):
    days = ["2024-01-10", "2024-01-11", "2024-01-20", None]
    warehouse.raw.append(make_raw_df(spark, map(trip, days)))
    assert warehouse.raw.read().count() == 4
    source = open_table(spark, warehouse.raw.folder.path, RAW_TRIPS_SCHEMA)
    load_next_day(source, warehouse.fact)
    for file in Path(warehouse.raw.folder.path).glob("*/*.parquet"):
        if file.parent.name != "pickup_date=2024-01-11":
            file.write_text("Damage made up for the test: opening this file fails.")

    assert run_daily_cycle(source, warehouse) == date(2024, 1, 11)
    assert collect_rows(summarize_cycles(warehouse), "table_rows", "lag_days") == [
        (2, 9)
    ]
    assert extract_day(source, date(2024, 1, 11)).columns == RAW_TRIPS_SCHEMA.names


def test_daily_cycle_scans_unpartitioned_source_twice(spark, small_dir, warehouse):
    for _ in range(2):
        with scans_of(spark, "trips_raw.parquet") as scans:
            run_daily_cycle(read_raw(spark, small_dir), warehouse)
        assert len(scans) == 2


def test_daily_cycles_prune_source_files_by_date(spark, tmp_path, warehouse):
    source_dir = tmp_path / "cab's 100% trips"
    pickups_by_file = {
        "earlier": ["2024-01-10", None],
        "due": ["2024-01-11", "2024-01-11", "2024-01-12", "2010-01-01"],
        "late & stray": ["2024-01-10", "2024-01-11", "2024-01-19"],
        "later": ["2024-01-20", "2010-01-01"],
        "undated": [None],
    }
    for name, pickups in pickups_by_file.items():
        write_parquet_file(source_dir / f"{name}.parquet", map(trip, pickups))
    source = as_trip_source(open_table(spark, str(source_dir), RAW_TRIPS_SCHEMA).read())
    load_next_day(source, warehouse.fact)
    for name in ("earlier", "later", "undated"):
        (source_dir / f"{name}.parquet").write_text(
            "Damage made up for the test: opening this fails."
        )

    for _ in range(2):
        run_daily_cycle(source, warehouse)
    assert sorted(
        collect_rows(summarize_cycles(warehouse), "table_rows", "lag_days")
    ) == [(5, 9), (6, 8)]


def test_catch_up_discovers_source_dates_once_across_runs(spark, tmp_path):
    pickups = [
        None,
        "2023-12-31",
        "2024-01-01",
        "2024-01-01",
        "2024-01-05",
        "2024-04-01",
    ]
    missing_amount_trips = [
        trip("2024-04-02", total_amount=amount) for amount in (None, float("nan"))
    ]
    write_parquet_file(
        tmp_path / "trips_raw.parquet", [*map(trip, pickups), *missing_amount_trips]
    )
    with scans_of(spark, "trips_raw.parquet") as scans:
        summary_df = catch_up_load(spark, str(tmp_path), (1, 2, None, None))
    assert sorted(collect_rows(summary_df)) == [
        (date(2024, 1, 1), 1, 2, 20.0),
        (date(2024, 1, 5), 2, 1, 10.0),
        (date(2024, 4, 1), 2, 1, 10.0),
        (date(2024, 4, 2), 3, 2, 0.0),
    ]
    # One scan to discover the dates, plus one for each run with pending data.
    assert len(scans) == 4


def test_publishing_shares_scans_across_reports(spark, small_dir, warehouse):
    load_pending(read_raw(spark, small_dir), warehouse.fact, max_days=20)
    load_zone_dimension(read_zones(spark, small_dir), warehouse.zones)
    with scans_of(spark, "fact_trips") as scans:
        publish_reports(warehouse)
    assert 9 <= len(scans) <= 14


@pytest.mark.parametrize("name", ["match_refunds", "repeated_trips"])
def test_matching_shuffles_few_full_rows(spark, typical_dir, name):
    trip_count = read_raw(spark, typical_dir).count()
    assert measure_max_shuffle_rows(QUERIES[name](spark, typical_dir)) < trip_count / 20


@pytest.mark.parametrize("name", ["match_refunds", "repeated_trips"])
@pytest.mark.parametrize("broadcast_bytes", [0, sizing.BROADCAST_BYTES])
def test_hash_collisions_do_not_affect_matches(
    spark, awkward_dir, monkeypatch, name, broadcast_bytes
):
    def hash_with_collisions(trips, values, original_hash_fn=matching._hashed):
        return with_columns(original_hash_fn(trips, values), row_hash="row_hash % 999")

    monkeypatch.setattr(matching, "_hashed", hash_with_collisions)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    assert_matches_sql(spark, QUERIES[name], awkward_dir)


def test_reports_prune_fact_table_partitions(spark, awkward_dir, warehouse):
    raw_df = read_raw(spark, awkward_dir)
    backfill_fact_trips(raw_df, warehouse.fact)
    fact_df = warehouse.fact.read()
    window_metrics_df = windows.window_metrics(raw_df, fact_df, anchor=date(2024, 7, 1))
    for report_df in (migration.fleet_migration(fact_df), window_metrics_df):
        assert re.search(
            r"PartitionFilters: .*>= 2024-07-01", get_formatted_plan(report_df)
        )


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_zone_lookup_uses_broadcast_join_without_shuffle(spark, small_dir):
    plan = get_formatted_plan(reports.enrich_trips(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize(
    "name", ["top_zone_hours", "congestion_delay", "route_fare_outliers"]
)
def test_no_broadcast_above_size_threshold(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    assert "Broadcast" not in get_formatted_plan(QUERIES[name](spark, awkward_dir))
    assert_matches_sql(spark, QUERIES[name], awkward_dir)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_shifts_checkpoint_and_join_segments_instead_of_trips(
    spark, tmp_path, no_automatic_broadcast
):
    # Simulate 50 cabs making back-to-back trips for one day.
    trips = [
        trip(
            str(datetime(2024, 1, 10) + timedelta(minutes=5 * i)),
            240,
            **route(cab, cab),
        )
        for cab in range(1, 51)
        for i in range(288)
    ]
    write_parquet_file(tmp_path / "trips_raw.parquet", trips)
    checkpoint_path = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_path.glob("rdd-*"))
    with scans_of(spark, "trips_raw") as scans:
        shifts_df = network.estimate_driver_shifts(spark, str(tmp_path))
    parts = [
        part
        for rdd_dir in set(checkpoint_path.glob("rdd-*")) - existing_dirs
        for part in rdd_dir.glob("part-*")
    ]

    assert sum(part.stat().st_size for part in parts) < 8 * len(trips)
    assert measure_max_shuffle_rows(shifts_df) < len(trips) / 10
    assert len(scans) == 1
    assert collect_rows(shifts_df, "trips_count") == [(288,)] * 50
