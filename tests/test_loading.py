"""Tests for fact table loads and corrections, including recovery from interrupted runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flagfall.operators.cleaning import clean_trips
from flagfall.operators.filters import filter_days
from flagfall.plans import corrections, loading, queries
from flagfall.plans.ledgers import summarize_fact_by_date
from flagfall.reports.revenue import revenue_daily
from flagfall.sources.dataset import read_fact, read_raw
from flagfall.sources.folders import DatePartitionedTable
from flagfall.sources.locations import Location
from flagfall.sources.scans import open_fact_table
from flagfall.sources.trip_source import as_trip_source
from tests.builders import (
    make_fact_df,
    make_raw_df,
    route,
    collect_rows,
    trip,
    count_trips_per_day,
    write_parquet_file,
    make_zones_df,
)
from tests.comparison import assert_same_rows
from tests.faults import stopped_at

DAYS = {"2024-01-01": 2, "2024-01-02": 1, "2024-04-01": 3, "2024-04-03": 1}
TRIPS = [
    trip(f"{day} 23:59:59.5")
    for day, trip_count in DAYS.items()
    for _ in range(trip_count)
]


@pytest.fixture
def raw(spark):
    return make_raw_df(spark, [*TRIPS, trip(None), trip("2023-12-31 23:59")])


@pytest.fixture
def raw_files(spark, tmp_path):
    """Return the ``raw`` trips split across files with overlapping dates, plus one empty file."""
    trips_per_file = [
        TRIPS[:1],
        TRIPS[1:4],
        [*TRIPS[4:], trip("2023-12-31 23:59")],
        [trip(None)],
        [],
    ]
    for index, trips in enumerate(trips_per_file):
        write_parquet_file(tmp_path / "trips_raw.parquet" / f"{index}.parquet", trips)
    return read_raw(spark, str(tmp_path))


def get_input_files(table, *days):
    return sorted(table.read_dates(map(date.fromisoformat, days)).inputFiles())


def test_daily_loads_skip_missing_dates_and_stop_when_caught_up(raw, warehouse):
    runs = [loading.load_next_day(raw, warehouse.fact) for _ in range(5)]
    dates = [date.fromisoformat(day) for day in DAYS]
    assert [run.cursor for run in runs] == [None, *dates]
    assert [run.days for run in runs] == [[day] for day in dates] + [[]]
    assert_same_rows(warehouse.fact.read(), clean_trips(raw))


def test_catch_up_matches_consecutive_daily_loads(spark, raw, warehouse, tmp_path):
    daily_table = open_fact_table(spark, tmp_path / "daily")
    for _ in range(3):
        loading.load_next_day(raw, daily_table)
    assert loading.load_pending(raw, warehouse.fact, max_days=0).days == []
    assert len(loading.load_pending(raw, warehouse.fact, max_days=3).days) == 3
    assert_same_rows(warehouse.fact.read(), daily_table.read())


@pytest.mark.parametrize("published", [0, 1, 3])
def test_interrupted_catch_up_commits_complete_partitions_in_order(
    raw, warehouse, published
):
    with stopped_at(Location, "move_to", call=published + 1):
        loading.load_pending(raw, warehouse.fact)
    assert count_trips_per_day(warehouse.fact.read()) == dict(
        list(DAYS.items())[:published]
    )
    loading.load_pending(raw, warehouse.fact)
    assert count_trips_per_day(warehouse.fact.read()) == DAYS


def test_catch_up_from_multiple_files_loads_all_trips(raw, raw_files, warehouse):
    source = as_trip_source(raw_files)
    runs = [
        loading.load_pending(source, warehouse.fact, limit)
        for limit in (1, 2, None, None)
    ]
    assert [len(run.days) for run in runs] == [1, 2, 1, 0]
    assert loading.load_pending(raw_files.filter("false"), warehouse.fact).days == []
    assert_same_rows(warehouse.fact.read(), clean_trips(raw))


@pytest.mark.parametrize(
    "derived",
    [
        lambda df: df,
        lambda df: df.union(df),
        lambda df: df.distinct(),
        lambda df: df.withColumn("_metadata", F.lit(1)),
        lambda df: df.withColumn("pickup_datetime", F.col("dropoff_datetime")),
    ],
    ids=["plain", "twice", "distinct", "own metadata", "other times"],
)
def test_file_pruning_preserves_matching_trips(raw_files, derived):
    trips_df = derived(raw_files)
    source = as_trip_source(trips_df)
    source_dates = source.dates(date(2024, 4, 1))
    for days in (
        [],
        source_dates[:1],
        source_dates[1:],
        [date(2024, 1, 1), *source_dates],
        [date(2025, 1, 1)],
    ):
        assert_same_rows(source.read_dates(iter(days)), filter_days(trips_df, days))


def test_backfill_is_idempotent(raw, warehouse):
    loading.backfill_fact_trips(raw, warehouse.fact)
    loading.backfill_fact_trips(raw, warehouse.fact)
    assert_same_rows(warehouse.fact.read(), clean_trips(raw))


def test_reload_overwrites_only_target_partition(spark, raw, warehouse):
    loading.backfill_fact_trips(make_raw_df(spark, TRIPS[1:]), warehouse.fact)
    unaffected_files = get_input_files(warehouse.fact, "2024-01-02", "2024-04-01")
    for _ in range(2):
        loading.load_day(raw, warehouse.fact, date(2024, 1, 1))
    loading.load_day(raw.limit(0), warehouse.fact, date(2024, 1, 2))
    assert count_trips_per_day(warehouse.fact.read()) == DAYS
    assert (
        get_input_files(warehouse.fact, "2024-01-02", "2024-04-01") == unaffected_files
    )


def test_reload_preserves_existing_partition_on_task_failure(raw, warehouse):
    loading.backfill_fact_trips(raw, warehouse.fact)
    failing_df = raw.repartition(2).withColumn(
        "extra", F.raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        loading.load_day(failing_df, warehouse.fact, date(2024, 4, 1))
    assert count_trips_per_day(warehouse.fact.read()) == DAYS


def test_restatement_overwrites_all_fleets_on_restated_dates(spark, raw, warehouse):
    loading.backfill_fact_trips(raw, warehouse.fact)
    unaffected_files = get_input_files(warehouse.fact, "2024-01-01", "2024-04-03")
    pickups = ("2024-04-01", "2024-04-02", "2023-10-01", None)
    restated_df = make_raw_df(
        spark, [trip(pickup, taxi_type="green") for pickup in pickups]
    )
    corrections.replace_restated_days(restated_df, warehouse.fact)
    assert count_trips_per_day(warehouse.fact.read()) == {
        **DAYS,
        "2024-04-01": 1,
        "2024-04-02": 1,
    }
    assert (
        get_input_files(warehouse.fact, "2024-01-01", "2024-04-03") == unaffected_files
    )


def test_repair_reloads_only_partitions_with_late_arriving_trips(spark, raw, warehouse):
    loading.backfill_fact_trips(raw, warehouse.fact)
    unaffected_files = get_input_files(warehouse.fact, "2024-01-02", "2024-04-01")
    source_df = raw.union(make_raw_df(spark, [TRIPS[0], trip("2024-04-02")]))
    assert loading.load_pending(source_df, warehouse.fact).days == []
    repaired_dates = corrections.repair_late_days(source_df, warehouse.fact)
    assert repaired_dates == [date(2024, 1, 1), date(2024, 4, 2)]
    assert corrections.repair_late_days(source_df, warehouse.fact) == []
    assert_same_rows(warehouse.fact.read(), clean_trips(source_df))
    assert (
        get_input_files(warehouse.fact, "2024-01-02", "2024-04-01") == unaffected_files
    )


def test_repair_by_content_detects_updates_with_unchanged_row_count(
    spark, raw, warehouse
):
    loading.backfill_fact_trips(raw, warehouse.fact)
    updated_trips = [{**row, "tip_amount": 1.0} for row in TRIPS[:2]]
    source_df = make_raw_df(spark, (updated_trips + TRIPS[2:])[::-1])
    assert corrections.repair_late_days(source_df, warehouse.fact) == []
    for expected in ([date(2024, 1, 1)], []):
        assert (
            corrections.repair_late_days(source_df, warehouse.fact, by_content=True)
            == expected
        )
    assert_same_rows(warehouse.fact.read(), clean_trips(source_df))


def test_interrupted_compaction_recovers_without_data_loss(spark, raw, warehouse):
    loading.backfill_fact_trips(raw, warehouse.fact)
    unaffected_files = get_input_files(warehouse.fact, "2024-01-02")
    for batch_id in "ab":
        warehouse.fact.append_once(make_fact_df(spark, TRIPS[:1]), batch_id)
    with stopped_at(DatePartitionedTable, "_write_dates"):
        warehouse.fact.compact()
    assert warehouse.fact.compact() == []
    assert len(get_input_files(warehouse.fact, "2024-01-01")) == 1
    assert get_input_files(warehouse.fact, "2024-01-02") == unaffected_files
    assert count_trips_per_day(warehouse.fact.read()) == {**DAYS, "2024-01-01": 4}


def test_interrupted_compaction_does_not_revert_later_restatement(
    spark, raw, warehouse
):
    loading.backfill_fact_trips(raw, warehouse.fact)
    warehouse.fact.append(make_fact_df(spark, TRIPS[:1]))
    with stopped_at(DatePartitionedTable, "_write_dates"):
        warehouse.fact.compact()
    corrections.replace_restated_days(make_raw_df(spark, TRIPS[:1]), warehouse.fact)
    warehouse.fact.append_once(make_fact_df(spark, TRIPS[-1:]), "late")
    assert warehouse.fact.compact() == [date(2024, 4, 3)]
    assert count_trips_per_day(warehouse.fact.read()) == {
        **DAYS,
        "2024-01-01": 1,
        "2024-04-03": 2,
    }


def test_large_partition_is_compacted_to_target_file_size(spark, warehouse):
    trips_df = make_fact_df(spark, [trip()] * 100)
    for _ in range(5):
        warehouse.fact.append(trips_df)
    [(file_count, total_bytes)] = warehouse.fact.file_usage().values()
    warehouse.fact.compact(target_bytes=total_bytes // 3 + 1)
    assert file_count == 5 and len(warehouse.fact.read().inputFiles()) <= 3
    assert warehouse.fact.read().count() == 500


def test_compacting_late_arriving_trips_preserves_totals(spark, awkward_dir):
    summary_df = queries.compact_fact_table(spark, awkward_dir)
    trips_df = read_fact(spark, awkward_dir).union(
        read_fact(spark, awkward_dir, "trips_late")
    )
    expected_df = summarize_fact_by_date(trips_df).drop("missing_pickup_zones")
    assert_same_rows(summary_df.select(*expected_df.columns), expected_df)
    file_counts = collect_rows(summary_df, "files_before", "files_after")
    assert (2, 1) in file_counts and {after for _, after in file_counts} == {1}


class TestDailyRevenueReport:
    RESTATED = [trip("2024-04-01", **route(2, 1), total_amount=0.004)]
    LATE = [*RESTATED, trip("2024-01-01", taxi_type=None), trip("2024-05-05")]

    @pytest.fixture
    def zones(self, spark):
        return make_zones_df(spark, {1: ("North", "Mill"), 2: ("North", "Quay")})

    @pytest.fixture
    def report(self, raw, warehouse, zones):
        report = corrections.DailyRevenueReport(warehouse, zones)
        report.rebuild(clean_trips(raw))
        return report

    def test_incremental_updates_match_rebuild_and_are_idempotent(
        self, spark, report, zones
    ):
        unaffected_files = get_input_files(report.table, "2024-01-02", "2024-04-03")
        restated_df = make_raw_df(spark, self.RESTATED)
        late_df = make_raw_df(spark, self.LATE)
        for is_first_attempt in (True, False):
            assert report.restate(restated_df, "restated") is is_first_attempt
            assert report.add_late(late_df, "late") is is_first_attempt
        expected_fact_df = make_fact_df(
            spark, TRIPS[:3] + TRIPS[6:] + self.RESTATED + self.LATE
        )
        assert_same_rows(report.read(), revenue_daily(expected_fact_df, zones))
        assert (
            get_input_files(report.table, "2024-01-02", "2024-04-03")
            == unaffected_files
        )

    @pytest.mark.parametrize(
        "owner, step",
        [
            (Location, "touch"),
            (DatePartitionedTable, "_write_dates"),
            (Location, "move_to"),
        ],
    )
    def test_interrupted_batch_is_applied_exactly_once(
        self, spark, report, zones, owner, step
    ):
        late_df = make_raw_df(spark, self.LATE)
        with stopped_at(owner, step):
            report.add_late(late_df, "first")
        report.add_late(late_df, "second")
        report.add_late(late_df, "first")
        expected_fact_df = make_fact_df(spark, TRIPS + self.LATE * 2)
        assert_same_rows(report.read(), revenue_daily(expected_fact_df, zones))
