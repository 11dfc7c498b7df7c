"""Tests for report boundary conditions against hand-computed values."""

from datetime import date

import pytest

from flagfall.functions.expressions import aggregate
from flagfall.functions.money import money_total
from flagfall.operators.filters import filter_cohort
from flagfall.operators.joins import (
    SIGNATURE_KEYS,
    anti_join_signatures,
    semi_join_signatures,
)
from flagfall.reports import (
    earnings,
    migration,
    pricing,
    progress,
    revenue,
    speed,
    trips,
    windows,
)
from flagfall.reports.dashboard import get_report_groups
from flagfall.sources.dataset import read_fact, read_zones
from tests.builders import (
    make_fact_df,
    make_raw_df,
    route,
    collect_rows,
    trip,
    make_zones_df,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def zones(spark):
    return make_zones_df(
        spark, {1: ("North", "Mill"), 2: ("North", "Mill"), 3: ("South", "Quay")}
    )


@pytest.mark.parametrize(
    "values, dropped_by",
    [
        ({"seconds": None}, {"positive_duration", "timed", "speed", "demand"}),
        ({"seconds": 0}, {"positive_duration", "timed", "speed", "demand"}),
        ({"seconds": 59}, {"timed", "speed"}),
        ({"seconds": 60}, set()),
        ({"pickup": "2024-01-10 00:00:00.9", "seconds": 59.2}, set()),
        ({"trip_distance": 0.0}, {"per_mile", "borough_price", "speed"}),
        ({"trip_distance": 0.05}, {"per_mile", "borough_price"}),
        ({"trip_distance": 0.1}, set()),
        ({"trip_distance": 100.0}, {"borough_price"}),
        ({"trip_distance": 100.01}, {"borough_price", "demand"}),
        ({"fare_amount": 0.0}, {"tips", "borough_price"}),
        ({"fare_amount": 2.49}, {"tips"}),
        ({"fare_amount": 2.5}, set()),
        ({"payment_type": 2}, {"signature"}),
        ({"payment_type": None}, {"signature"}),
    ],
    ids=str,
)
def test_filter_coverage_at_boundary_values(spark, values, dropped_by):
    coverage_df = trips.report_filter_coverage(make_fact_df(spark, [trip(**values)]))
    assert {
        row.filter_name for row in coverage_df.collect() if not row.kept_trips
    } == dropped_by


def test_week_starts_on_sunday_but_day_of_week_starts_on_monday(spark, zones):
    fact_df = make_fact_df(spark, [trip(f"2024-01-0{day}") for day in (6, 7, 8)])
    assert collect_rows(
        trips.enrich_trips(fact_df, zones), "day_of_week", "day_type", "week"
    ) == [
        (6, "weekend", date(2023, 12, 31)),
        (7, "weekend", date(2024, 1, 7)),
        (1, "weekday", date(2024, 1, 7)),
    ]


def test_median_revenue_per_hour_uses_per_trip_rates(spark):
    fact_df = make_fact_df(
        spark, [trip(total_amount=10.0), trip(seconds=3600, total_amount=30.0)]
    )
    assert collect_rows(earnings.fleet_revenue_per_hour(fact_df)) == [
        ("yellow", 45.0, 2)
    ]


def test_zone_ranking_groups_by_name_and_breaks_ties_by_key(spark, zones):
    fares = [
        (1, "yellow", 10.0),
        (2, "yellow", 30.0),
        (3, None, 20.0),
        (99, "yellow", 20.0000001),
    ]
    rows = [
        trip(**route(zone_id, 1), taxi_type=fleet, fare_amount=fare)
        for zone_id, fleet, fare in fares
    ]
    ranking_df = earnings.top_zones_per_mile(make_fact_df(spark, rows), zones)
    assert collect_rows(ranking_df, "taxi_type", "pickup_zone", "trips_count") == [
        ("yellow", "", 1),
        ("yellow", "Mill", 2),
        (None, "Quay", 1),
    ]


def test_zone_ranking_requires_more_than_1000_trips(spark, zones):
    fact_df = make_fact_df(
        spark, [trip(**route(3, 1), total_amount=99.0)] * 1000 + [trip()] * 1001
    )
    assert collect_rows(earnings.top_zones_per_hour(fact_df, zones)) == [
        ("Mill", 60.0, 1001)
    ]


def test_refunds_are_included_in_hourly_prices_but_not_borough_prices(spark, zones):
    fact_df = make_fact_df(spark, [trip(fare_amount=fare) for fare in (-5.0, 0.0, 8.0)])
    assert collect_rows(pricing.price_demand_by_hour(fact_df)) == [(8, 3, 0.0)]
    assert collect_rows(pricing.price_demand_by_borough(fact_df, zones)) == [
        ("North", 8, 1, 4.0)
    ]


def test_duration_percentiles_interpolate(spark, zones):
    fact_df = make_fact_df(spark, [trip(seconds=seconds) for seconds in (0, 30, 630)])
    assert speed.duration_percentiles(fact_df, zones).first()[1:] == pytest.approx(
        (5.5, 9.5, 10.4)
    )


def test_revenue_totals_reconcile_across_grains(spark, awkward_dir):
    fact_df = read_fact(spark, awkward_dir)
    zones_df = read_zones(spark, awkward_dir)
    total_exprs = {"trips": "sum(trips_count)", "revenue": money_total("total_revenue")}
    report_dfs = [
        revenue.revenue_daily(fact_df, zones_df),
        revenue.revenue_weekly(fact_df),
        revenue.revenue_monthly(fact_df.repartition(17)),
    ]
    totals = {
        tuple(aggregate(report_df, [], **total_exprs).first())
        for report_df in report_dfs
    }
    grain_totals_df = aggregate(
        revenue.revenue_rollup(fact_df, zones_df), ["grain"], **total_exprs
    )
    assert len(totals | set(collect_rows(grain_totals_df, *total_exprs))) == 1


def test_money_total_preserves_precision_for_large_sums_and_fractional_cents(spark):
    amounts_df = spark.range(100_001).selectExpr(
        "if(id = 0, 5e13D, 0.01D) AS large", "0.004D AS tiny"
    )
    totals_df = aggregate(
        amounts_df, [], large=money_total("large"), tiny=money_total("tiny")
    )
    assert collect_rows(totals_df) == [(50_000_000_001_000.0, 400.0)]


@pytest.mark.parametrize("names", get_report_groups(), ids=lambda names: names[0])
def test_approximate_reports_match_exact_when_rates_are_identical(spark, zones, names):
    fact_df = make_fact_df(
        spark, [trip(), trip("2024-01-13 09:00", taxi_type=None, **route(3, 1))]
    )
    approx_dfs, exact_dfs = (
        get_report_groups()[names](fact_df, zones, method)
        for method in ("approx", "exact")
    )
    for pair in zip(approx_dfs, exact_dfs, strict=True):
        assert_same_rows(*pair)


class TestMigration:
    @staticmethod
    def riders(fleet, day, zone_ids):
        return [
            trip(day, taxi_type=fleet, pickup_location_id=zone_id)
            for zone_id in zone_ids
        ]

    def test_counts_distinct_signatures_not_trips(self, spark):
        fact_df = make_fact_df(
            spark,
            self.riders("yellow", "2024-01-31", [1, 1, 2, 3, 4])
            + self.riders("green", "2024-07-01", [1, 2, 9])
            + self.riders("yellow", "2024-07-31", [2, 3])
            + self.riders("yellow", "2025-07-01", [1]),
        )
        assert collect_rows(migration.fleet_migration(fact_df)) == [(4, 2, 2, 1)]
        green_to_yellow = migration.Migration(
            "green", "yellow", early=202407, late=202507
        )
        assert collect_rows(migration.fleet_migration(fact_df, green_to_yellow)) == [
            (3, 1, 0, 1)
        ]

    def test_matches_semi_and_anti_join_result(self, spark, typical_dir):
        fact_df = read_fact(spark, typical_dir)
        early_yellow_df, late_green_df, late_yellow_df = (
            migration.filter_trips_with_signature(
                filter_cohort(fact_df, *cohort)
            ).select(*SIGNATURE_KEYS)
            for cohort in (("yellow", 202401), ("green", 202407), ("yellow", 202407))
        )
        expected_df = anti_join_signatures(
            semi_join_signatures(early_yellow_df.distinct(), late_green_df),
            late_yellow_df,
        )
        assert_same_rows(
            migration.migrated_signatures(fact_df).select(*SIGNATURE_KEYS), expected_df
        )


class TestWindows:
    DAYS = ("2024-01-01", "2024-01-08", "2024-01-09", "2024-01-12")

    def metrics(self, spark, loaded_days, source=DAYS, **options):
        raw_df = make_raw_df(spark, map(trip, source))
        fact_df = make_fact_df(spark, map(trip, loaded_days))
        rows = windows.window_metrics(raw_df, fact_df, **options).collect()
        return [
            (row.window_start.day, row.window_end.day, row.trips_count) for row in rows
        ]

    def test_window_starts_at_latest_loaded_date(self, spark):
        assert self.metrics(spark, self.DAYS[:1]) == [(1, 8, 1)]
        assert self.metrics(spark, self.DAYS[:3]) == [(9, 12, 1)]
        assert self.metrics(spark, self.DAYS[:3], n_days=0) == [(9, 9, 1)]

    def test_anchored_window_bounds_are_inclusive(self, spark):
        assert self.metrics(spark, self.DAYS, anchor=date(2024, 1, 1)) == [(1, 8, 2)]

    def test_empty_window_returns_no_rows(self, spark):
        assert self.metrics(spark, []) == []
        assert self.metrics(spark, self.DAYS, source=[]) == []
        assert self.metrics(spark, self.DAYS, source=self.DAYS[:2]) == []

    @pytest.mark.parametrize("loaded, expected", [(0, [1]), (1, [8]), (4, [])])
    def test_next_day_to_load_skips_gaps_and_out_of_range_dates(
        self, spark, loaded, expected
    ):
        raw_df = make_raw_df(spark, map(trip, (None, "2010-01-01", *self.DAYS)))
        next_day_df = progress.next_day_to_load(
            raw_df, make_fact_df(spark, map(trip, self.DAYS[:loaded]))
        )
        assert collect_rows(next_day_df) == [(date(2024, 1, day),) for day in expected]
