"""Compare streaming output with batch results across micro-batches, restarts and replays."""

import os
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from flagfall.operators.fleets import FLEET_RENAMES
from flagfall.plans.loading import backfill_fact_trips
from flagfall.schemas import DOUBLE
from flagfall.sources.dataset import read_fact, read_zones, table_path
from flagfall.sources.folders import DatePartitionedTable, ParquetTable
from flagfall.sources.locations import Location
from flagfall.streaming import loading, reports
from flagfall.streaming.runner import read_landing, watch_landing
from tests.builders import (
    make_raw_df,
    collect_rows,
    trip,
    count_trips_per_day,
    write_parquet_file,
    write_fleet_file,
    make_zones_df,
)
from tests.comparison import assert_within_rank_error, assert_same_rows, select
from tests.faults import stopped_at


class LandingDirectory:
    """A streaming source directory that receives one trip file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, *batches):
        for trips in batches:
            self.files += 1
            temp_file = self.folder / "_arriving"
            write_parquet_file(temp_file, trips)
            temp_file.rename(self.folder / f"{self.files}.parquet")
        return read_landing(self.spark, self.folder, files_per_batch=1)

    def replay(self, data_dir, start_query):
        """Stream all raw trips in three micro-batches, restarting the query before the last."""
        trips = pq.read_table(table_path(data_dir, "trips_raw")).to_pylist()
        start_query(self.deliver(trips[:40], trips[40:-900])).awaitTermination()
        start_query(self.deliver(trips[-900:])).awaitTermination()


def backdate_file(path):
    """Set a file's timestamps to 100 days ago to simulate a restore from an old backup."""
    old_timestamp = time.time() - 100 * 86_400
    os.utime(path, (old_timestamp, old_timestamp))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "landing")


@pytest.fixture
def zones(spark):
    return make_zones_df(spark, {1: ("North", "Mill")})


@pytest.mark.parametrize(
    "kind, needs_zones",
    [
        (reports.LiveQuality, False),
        (reports.LiveDailyRevenue, True),
        (reports.LiveBoroughDemand, True),
        (reports.LiveRollingMetrics, False),
        (reports.LiveSourceGaps, False),
        (reports.LiveFleetMigration, True),
    ],
)
def test_streaming_report_matches_batch_result(
    spark, awkward_dir, warehouse, landing, kind, needs_zones
):
    report = (
        kind(warehouse, read_zones(spark, awkward_dir))
        if needs_zones
        else kind(warehouse)
    )
    assert report.read().isEmpty()
    landing.replay(awkward_dir, report.start)
    assert_same_rows(
        report.read(), report.rows(report.state(read_fact(spark, awkward_dir)))
    )


def test_streaming_median_earnings_are_within_rank_error(
    typical_dir, warehouse, landing
):
    report = reports.LiveHourlyEarnings(warehouse, accuracy=200)
    landing.replay(typical_dir, report.start)
    expected_rows = select(
        typical_dir,
        "SELECT list(revenue_per_hour) AS rates FROM trips WHERE secs >= 60"
        " GROUP BY pickup_hour ORDER BY pickup_hour",
    )
    for row, expected in zip(
        sorted(report.read().collect()), expected_rows, strict=True
    ):
        assert row.trips_count == len(expected["rates"])
        assert_within_rank_error(
            row.median_revenue_per_hour, expected["rates"], 0.5, 1 / 200
        )


def test_streamed_fact_table_matches_backfill(spark, awkward_dir, warehouse, landing):
    landing.replay(
        awkward_dir, lambda stream_df: loading.stream_load_fact(stream_df, warehouse)
    )
    assert_same_rows(warehouse.fact.read(), read_fact(spark, awkward_dir))


def test_replayed_batch_appends_late_trips_to_backfilled_partition_once(
    spark, warehouse, landing
):
    backfill_fact_trips(make_raw_df(spark, [trip("2024-01-10")]), warehouse.fact)
    stream_df = landing.deliver([trip("2024-01-10"), trip("2024-01-11")])
    with stopped_at(Location, "move_to", call=2):
        loading.stream_load_fact(stream_df, warehouse).awaitTermination()
    query = loading.stream_load_fact(stream_df, warehouse)
    query.awaitTermination()
    assert count_trips_per_day(warehouse.fact.read()) == {
        "2024-01-10": 2,
        "2024-01-11": 1,
    }
    assert warehouse.fact.has_receipt(f"stream-{query.id}-0")


def test_backdated_file_arriving_between_runs_is_processed_once(warehouse, landing):
    report = reports.LiveRollingMetrics(warehouse, n_days=0)
    stream_df = landing.deliver([trip()])
    for run in range(3):
        if run == 1:
            backdate_file(
                write_parquet_file(landing.folder / "restored.parquet", [trip()] * 2)
            )
        loading.stream_load_fact(stream_df, warehouse).awaitTermination()
        report.start(stream_df).awaitTermination()
    assert count_trips_per_day(warehouse.fact.read()) == {"2024-01-10": 3}
    assert collect_rows(report.read(), "trips_count") == [(3,)]


def test_streaming_reports_match_hand_computed_values(warehouse, landing, zones):
    stream_df = landing.deliver(
        [trip("2024-01-10 08:05", 600, tip_amount=2.0, total_amount=12.5)],
        [trip("2024-01-10 08:55", 1800, trip_distance=5.0, total_amount=600.0)],
    )

    def run_report(report):
        report.start(stream_df, state_partitions=2).awaitTermination()
        return sorted(collect_rows(report.read()))

    previous_day, day, next_day = (
        date(2024, 1, day_of_month) for day_of_month in (9, 10, 11)
    )
    hour = datetime(2024, 1, 10, 8)
    assert run_report(reports.LiveDailyRevenue(warehouse, zones)) == [
        (day, "yellow", "Mill", 2, 612.5, 20.0, 2.0)
    ]
    assert run_report(reports.LiveBoroughDemand(warehouse, zones)) == [
        ("North", hour, 2, 3.5, 20.0)
    ]
    assert run_report(reports.LiveRollingMetrics(warehouse, n_days=1)) == [
        (previous_day, day, "yellow", 2, 612.5, 306.25),
        (day, next_day, "yellow", 2, 612.5, 306.25),
    ]
    check_results = run_report(reports.LiveQuality(warehouse))
    violations = [row for row in check_results if "OK" not in row]
    assert len(check_results) == 7 and violations == [
        (hour, "extreme_amount", 2, 1, 0.5, "FAIL")
    ]


def test_detects_gaps_within_and_across_time_slot_ranges(warehouse, landing):
    times = [
        datetime(2024, month, day, 8) for month in (1, 4) for day in (1, 2, 3, 14, 29)
    ]
    report = reports.LiveSourceGaps(warehouse)
    report.start(
        landing.deliver([trip(str(pickup)) for pickup in times])
    ).awaitTermination()
    assert sorted(collect_rows(report.read(), "gap_start", "gap_end")) == list(
        zip(times, times[1:])
    )


def test_fleet_files_arriving_between_runs_are_ingested_once(
    spark, warehouse, tmp_path
):
    def run_ingestion():
        streams = {
            fleet: watch_landing(spark, tmp_path / fleet) for fleet in FLEET_RENAMES
        }
        loading.stream_fleet_files(streams, warehouse).awaitTermination()

    yellow = trip(None, airport_fee=1.75)
    green = trip(taxi_type="green", trip_type=2.0)
    write_fleet_file(tmp_path / "yellow", "yellow", "2024-01", [yellow, yellow])
    write_fleet_file(tmp_path / "green", "green", "2024-01", [green])
    run_ingestion()
    backdate_file(
        write_fleet_file(
            tmp_path / "green", "green", "a b", [green], passenger_count=DOUBLE
        )
    )
    run_ingestion()
    run_ingestion()
    assert_same_rows(
        warehouse.raw.read(), make_raw_df(spark, [yellow, yellow, green, green])
    )


def test_replayed_upsert_is_idempotent_and_does_not_rewrite_other_months(
    warehouse, landing, zones
):
    report = reports.LiveDailyRevenue(warehouse, zones)
    first_batch = [
        trip("2024-01-10"),
        trip("2024-04-01"),
        trip("2024-04-02", taxi_type=None),
    ]
    report.start(landing.deliver(first_batch, [trip("2010-01-01")])).awaitTermination()
    january_files = [
        file for file in report.read().inputFiles() if "month=2024-01-01" in file
    ]
    stream_df = landing.deliver([trip("2024-04-02", taxi_type=None)])
    with stopped_at(DatePartitionedTable, "_write_dates"):
        report.start(stream_df).awaitTermination()
    report.start(stream_df).awaitTermination()
    assert collect_rows(report.read().orderBy("trip_date"), "trips_count") == [
        (1,),
        (1,),
        (2,),
    ]
    assert january_files and set(january_files) <= set(report.read().inputFiles())


def test_late_trips_split_then_close_gap(warehouse, landing):
    report = reports.LiveSourceGaps(warehouse)

    def ingest_and_collect_gaps(*times):
        report.start(
            landing.deliver([trip(f"2024-01-10 {t}") for t in times])
        ).awaitTermination()
        return collect_rows(report.read(), "gap_start", "gap_seconds")

    assert ingest_and_collect_gaps("08:00:00.9", "11:00") == [
        (datetime(2024, 1, 10, 8), 10_800)
    ]
    assert ingest_and_collect_gaps("09:00:00.1") == [(datetime(2024, 1, 10, 9), 7200)]
    assert ingest_and_collect_gaps("10:00") == []


def test_migration_is_retracted_when_signature_reappears_in_original_fleet(
    warehouse, landing, zones
):
    report = reports.LiveFleetMigration(warehouse, zones)
    migrated_df = landing.deliver(
        [trip("2024-07-03", taxi_type="green")], [trip("2024-01-10")]
    )
    report.start(migrated_df).awaitTermination()
    assert collect_rows(report.read()) == [("North", 1, 1, 0, 1)]
    reappeared_df = landing.deliver([trip("2024-07-09")])
    with stopped_at(ParquetTable, "overwrite"):
        report.start(reappeared_df).awaitTermination()
    report.start(reappeared_df).awaitTermination()
    assert collect_rows(report.read()) == [("North", 1, 1, 1, 0)]


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, warehouse, landing
):
    report = reports.LiveSourceGaps(warehouse)
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 5000)
    try:
        report.start(landing.deliver([trip()]), state_partitions=3).awaitTermination()
        assert spark.conf.get(conf_key) == "5000"
    finally:
        spark.conf.set(conf_key, original_value)
    state_dir = (
        Location(spark, warehouse.stream_checkpoint(report.name)) / "state" / "0"
    )
    assert len(state_dir.children()) == 3


def test_running_stream_processes_files_as_they_arrive(warehouse, landing):
    report = reports.LiveRollingMetrics(warehouse, n_days=1)
    query = report.start(
        landing.deliver([trip("2024-01-10")]), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        landing.deliver([trip("2024-01-11")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(report.read().orderBy("window_start"), "trips_count") == [
        (1,),
        (2,),
        (1,),
    ]
