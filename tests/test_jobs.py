"""The monitoring, cycle, ingestion and publishing jobs on a stored warehouse."""

from datetime import date, datetime

import pytest

from flagfall.operators.cleaning import clean_trips
from flagfall.plans import cycle, ingestion, ledgers, loading, monitoring, publishing
from flagfall.quality.rules import RULES, count_failures
from flagfall.quality.tally import count_failures_incrementally
from flagfall.reports import migration
from flagfall.session import side_by_side
from flagfall.sources.dataset import read_fact
from flagfall.sources.sinks import load_zone_dimension
from tests.builders import (
    make_fact_df,
    make_raw_df,
    collect_rows,
    trip,
    count_trips_per_day,
    write_fleet_file,
    write_zone_file,
    make_zones_df,
)
from tests.comparison import assert_same_rows
from tests.faults import stopped_at


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark, [trip("2024-01-01"), trip("2024-01-02", seconds=0), trip("2024-01-20")]
    )


def test_checks_and_metrics_run_before_the_first_load(raw, warehouse):
    assert monitoring.run_quality_checks(raw, warehouse) == (0, 7)
    monitoring.run_window_metrics(raw, warehouse)
    assert (
        collect_rows(warehouse.quality_log.read(), "total_rows", "status")
        == [(0, "OK")] * 7
    )
    assert warehouse.metrics.read().isEmpty()


def test_a_failing_rule_is_logged_each_run_and_removes_nothing(raw, warehouse):
    loading.load_pending(raw, warehouse.fact, max_days=2)
    for full_scan in (False, True):
        assert (
            monitoring.run_quality_checks(
                raw, warehouse, full_scan=full_scan
            ).rules_not_ok
            == 1
        )
    failures = collect_rows(
        warehouse.quality_log.read().filter("status = 'FAIL'"), "check_name"
    )
    assert (
        sorted(failures)
        == [("invalid_duration",)] * 2 + [("source_target_lag_days",)] * 2
    )
    assert warehouse.fact.read().count() == 2


def test_checks_recount_only_changed_dates_and_still_equal_a_full_scan(
    spark, raw, warehouse
):
    def dates_recounted(rules=RULES):
        before = warehouse.rule_tally.read().count()
        counts = count_failures_incrementally(
            warehouse.fact, warehouse.rule_tally, rules
        )
        assert_same_rows(counts, count_failures(warehouse.fact.read(), [], rules))
        return (warehouse.rule_tally.read().count() - before) / len(rules)

    loading.load_pending(raw, warehouse.fact, max_days=2)
    assert [dates_recounted(), dates_recounted()] == [2, 0]
    loading.load_next_day(raw, warehouse.fact)
    assert dates_recounted() == 1
    warehouse.fact.replace_dates(make_fact_df(spark, [trip("2024-01-02")]))
    warehouse.fact.append_once(
        make_fact_df(spark, [trip("2024-01-01", fare_amount=-1.0)]), "late"
    )
    assert dates_recounted() == 2
    assert dates_recounted({**RULES, "extreme_distance": "trip_distance > 1"}) == 3


def test_metrics_runs_add_to_the_summary(raw, warehouse):
    loading.load_pending(raw, warehouse.fact, max_days=2)
    monitoring.run_window_metrics(raw, warehouse, computed_at=date(2024, 2, 1))
    monitoring.run_window_metrics(
        raw, warehouse, 30, date(2024, 1, 1), date(2024, 2, 2)
    )
    assert sorted(collect_rows(warehouse.metrics.read())) == [
        (date(2024, 2, 1), date(2024, 1, 2), date(2024, 1, 9), "yellow", 1, 10.0, 10.0),
        (
            date(2024, 2, 2),
            date(2024, 1, 1),
            date(2024, 1, 20),
            "yellow",
            2,
            20.0,
            10.0,
        ),
    ]


def test_the_quarantine_holds_every_other_trip_and_a_rerun_replaces_it(
    spark, awkward_dir, warehouse
):
    fact = read_fact(spark, awkward_dir)
    monitoring.quarantine_bad_trips(fact, warehouse)
    held = warehouse.quarantine.read().drop("broken_rules")
    assert_same_rows(warehouse.sound.read().union(held), fact)
    monitoring.quarantine_bad_trips(
        make_fact_df(spark, [trip(seconds=None)]), warehouse
    )
    assert (warehouse.sound.read().count(), warehouse.quarantine.read().count()) == (
        1,
        0,
    )


@pytest.mark.parametrize(
    "step", ["load_day", "run_quality_checks", "run_window_metrics"]
)
def test_a_stopped_cycle_is_finished_before_the_next_begins(raw, warehouse, step):
    loading.load_next_day(raw, warehouse.fact)
    with stopped_at(cycle, step):
        cycle.run_daily_cycle(raw, warehouse)
    days = [cycle.run_daily_cycle(raw, warehouse) for _ in range(3)]
    assert days == [date(2024, 1, 2), date(2024, 1, 20), None]
    assert sorted(collect_rows(warehouse.metrics.read(), "window_start")) == [
        (days[0],),
        (days[1],),
    ]
    assert warehouse.quality_log.read().count() == 16
    assert sorted(collect_rows(ledgers.summarize_cycles(warehouse))) == [
        (days[0], 1, 2, 18, 10.0, 1),
        (days[1], 2, 3, 0, 10.0, 1),
    ]
    assert_same_rows(warehouse.fact.read(), clean_trips(raw))


@pytest.mark.parametrize("step", ["unify_fleets", "run_quality_checks"])
def test_a_restarted_build_doubles_no_trips_and_takes_new_files(
    warehouse, tmp_path, step
):
    folder = tmp_path / "input"
    write_zone_file(folder / "zone_lookup.csv")
    write_fleet_file(folder, "yellow", "2024-01", [trip(), trip(), trip(None)])
    with stopped_at(ingestion, step):
        ingestion.build_warehouse(folder, warehouse)
    write_fleet_file(
        folder, "green", "2024-01", [trip("2024-02-01", 0, pickup_location_id=9)]
    )
    report = ingestion.build_warehouse(folder, warehouse, run_at=datetime(2024, 3, 1))
    assert sorted(collect_rows(report)) == [
        (date(2024, 1, 1), "yellow", "North", 2, 20.0, 20.0, 0.0, 0),
        (date(2024, 2, 1), "green", "", 1, 10.0, 10.0, 0.0, 1),
    ]
    assert warehouse.raw.read().count() == 4
    assert count_trips_per_day(warehouse.fact.read()) == {
        "2024-01-10": 2,
        "2024-02-01": 1,
    }
    assert (warehouse.quality_log.read().count(), warehouse.metrics.read().count()) == (
        8,
        1,
    )


def test_a_second_build_rewrites_only_the_dates_of_new_files(warehouse, tmp_path):
    write_zone_file(tmp_path / "zone_lookup.csv")
    write_fleet_file(
        tmp_path, "yellow", "2024-01", [trip("2024-01-10"), trip("2024-01-31")]
    )
    ingestion.build_warehouse(tmp_path, warehouse)
    untouched = warehouse.fact.read_dates([date(2024, 1, 10)]).inputFiles()
    write_fleet_file(tmp_path, "yellow", "2024-02", [trip("2024-01-31")])
    assert collect_rows(
        ingestion.build_warehouse(tmp_path, warehouse), "trips_count"
    ) == [(3,)]
    assert warehouse.fact.read_dates([date(2024, 1, 10)]).inputFiles() == untouched


class TestPublishing:

    def test_a_day_loaded_meanwhile_is_in_none_of_the_tables(
        self, spark, raw, warehouse, monkeypatch
    ):
        load_zone_dimension(make_zones_df(spark, {}), warehouse.zones)
        loading.load_next_day(raw, warehouse.fact)

        def after_a_load(*arguments):
            loading.load_next_day(raw, warehouse.fact)
            return side_by_side(*arguments)

        monkeypatch.setattr(publishing, "side_by_side", after_a_load)
        for name in publishing.publish_reports(
            warehouse, ["revenue_monthly", "earnings_by_hour"]
        ):
            assert collect_rows(warehouse.report(name).read(), "trips_count") == [(1,)]
        assert warehouse.fact.read().count() == 3

    def test_a_failure_leaves_all_tables_as_they_were(self, spark, raw, warehouse):
        names = ["revenue_monthly", "fleet_migration"]
        load_zone_dimension(make_zones_df(spark, {}), warehouse.zones)
        loading.load_next_day(raw, warehouse.fact)
        publishing.publish_reports(warehouse, names)
        loading.load_pending(raw, warehouse.fact)
        with stopped_at(migration, "fleet_migration"):
            publishing.publish_reports(warehouse, names)
        assert collect_rows(
            warehouse.report("revenue_monthly").read(), "trips_count"
        ) == [(1,)]
        publishing.publish_reports(warehouse, names)
        assert collect_rows(
            warehouse.report("revenue_monthly").read(), "trips_count"
        ) == [(3,)]
