"""Tests for quality rules, statuses, audits and record matching against hand-computed values."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest

from flagfall.quality import audits, checks, history, matching, outliers
from flagfall.quality.rules import standard_rules, with_broken_rules
from tests.builders import (
    make_fact_df,
    collect_as_dict,
    make_raw_df,
    route,
    collect_rows,
    trip,
)


def test_rule_boundary_values(spark):
    cases = [
        (trip(seconds=None, trip_distance=math.nan, total_amount=math.nan), ""),
        (
            trip(
                seconds=0.001,
                trip_distance=100.0,
                total_amount=500.0,
                **route(9999, -1),
            ),
            "",
        ),
        (trip(seconds=0), "invalid_duration"),
        (trip(fare_amount=-0.01), "negative_amounts"),
        (
            trip(total_amount=-0.01, trip_distance=-1.0),
            "negative_amounts,negative_distance",
        ),
        (trip(**route(None, 0)), "missing_pickup_zone,missing_dropoff_zone"),
        (
            trip(trip_distance=100.01, total_amount=500.01),
            "extreme_distance,extreme_amount",
        ),
    ]
    checked_df = with_broken_rules(make_fact_df(spark, [row for row, _ in cases]))
    assert collect_rows(checked_df, "broken_rules") == [(names,) for _, names in cases]


@pytest.mark.parametrize("bad, status", [(0, "OK"), (1, "WARNING"), (2, "FAIL")])
def test_rule_fails_only_above_one_percent(spark, bad, status):
    fact_df = make_fact_df(spark, [trip(seconds=-1)] * bad + [trip()] * (100 - bad))
    row = checks.check_rule(fact_df, "invalid_duration").first()
    assert row[1:] == ("invalid_duration", 100, bad, bad / 100, status)


def test_rules_limits_and_threshold_are_configurable(spark):
    rules = {**standard_rules(max_miles=1), "crowded cab": "passenger_count > 6"}
    fact_df = make_fact_df(spark, [trip(), trip(passenger_count=9)])
    report_df = checks.quality_report(fact_df, rules, threshold=0.5)
    non_ok_statuses = collect_as_dict(
        report_df.filter("status != 'OK'"), "check_name", "status"
    )
    assert non_ok_statuses == {"extreme_distance": "FAIL", "crowded cab": "WARNING"}
    assert collect_rows(checks.summarize_quality(report_df)) == [(2, 8)]


def test_checked_at_is_logged_in_utc(spark):
    noon_utc_plus_3 = datetime(2024, 8, 2, 12, tzinfo=timezone(timedelta(hours=3)))
    report_df = checks.quality_report(
        make_fact_df(spark, []), checked_at=noon_utc_plus_3
    )
    assert (
        collect_rows(report_df, "checked_at", "status")
        == [(datetime(2024, 8, 2, 9), "OK")] * 7
    )


@pytest.mark.parametrize(
    "lag, status", [(-3, "OK"), (1, "OK"), (2, "WARNING"), (7, "WARNING"), (8, "FAIL")]
)
def test_lag_status_thresholds(spark, lag, status):
    raw_df = make_raw_df(spark, [trip(None), trip(f"2024-01-{10 + lag:02} 00:01")])
    row = checks.source_target_lag(
        raw_df, make_fact_df(spark, [trip("2024-01-10 23:59")])
    ).first()
    assert row[1:] == ("source_target_lag_days", 1, lag, lag, status)


def test_lag_is_not_logged_when_source_or_target_is_empty(spark):
    assert checks.source_target_lag(
        make_raw_df(spark, [trip()]), make_fact_df(spark, [])
    ).isEmpty()
    assert checks.source_target_lag(
        make_raw_df(spark, []), make_fact_df(spark, [trip()])
    ).isEmpty()


def test_status_since_resets_when_status_recurs(spark):
    counts_by_day = {1: (0, 1), 2: (200, 0), 5: (1, 0), 9: (0, 5)}
    trips = [
        trip(f"2024-01-0{day}", seconds)
        for day, (valid_count, invalid_count) in counts_by_day.items()
        for seconds in [600] * valid_count + [0] * invalid_count
    ]
    log_df = history.quality_log_backfill(make_fact_df(spark, trips))
    rows = (
        log_df.filter("check_name = 'invalid_duration'")
        .orderBy("loaded_through")
        .collect()
    )
    assert [(row.status, row.status_since.day) for row in rows] == [
        ("FAIL", 1),
        ("WARNING", 2),
        ("WARNING", 2),
        ("FAIL", 9),
    ]


def test_profile_distinguishes_large_integers_but_not_signed_zeros(spark):
    trips = [
        trip(vendor_id=2**60, extra=0.0),
        trip(vendor_id=2**60 + 1, extra=-0.0),
        trip(vendor_id=None, extra=math.nan),
    ]
    profile_df = audits.profile_raw_columns(make_raw_df(spark, trips))
    stats_by_column = {row.column_name: row[2:8] for row in profile_df.collect()}
    assert stats_by_column["vendor_id"] == (3, 1, 0, 0, 0, 2)
    assert stats_by_column["extra"] == (3, 0, 1, 2, 0, 1)


def test_duplicate_detection_matches_nan_to_nan_but_not_null(spark):
    raw_df = make_raw_df(spark, [trip(extra=math.nan)] * 3 + [trip(extra=None)])
    duplicates_df = matching.repeated_trips(raw_df)
    assert collect_rows(duplicates_df) == [
        (date(2024, 1, 10), "yellow", 4, 2, 2, 3, 20.0)
    ]


def test_refunds_match_charges_one_to_one(spark):
    totals = (10.0, -10.0, -10.0, -10.01, math.nan)
    raw_df = make_raw_df(
        spark, [trip(seconds=None, total_amount=total) for total in totals]
    )
    assert matching.match_refunds(raw_df).first()[2:] == (3, 1, 2, 10.0, 20.01)


def test_restatement_diff_counts_corrected_trip_as_removed_and_added(spark):
    raw_df = make_raw_df(spark, [trip()] * 3 + [trip("2024-01-11")])
    restated_df = make_raw_df(
        spark, [trip()] * 2 + [trip(total_amount=12.5), trip(None)]
    )
    diff_df = matching.restatement_diff(raw_df, restated_df)
    assert collect_rows(diff_df) == [(date(2024, 1, 10), 3, 3, 2, 1, 1, 2.5)]


def test_outlier_requires_over_five_deviations_and_minimum_route_trips(spark):
    fares = [10.0] * 8 + [15.0, 15.01]
    trips = [trip(fare_amount=fare) for fare in fares]
    trips += [trip(**route(5, 6), fare_amount=fare) for fare in fares[1:]]
    outliers_df = outliers.route_fare_outliers(make_fact_df(spark, trips))
    assert collect_rows(outliers_df) == [
        (1, 2, datetime(2024, 1, 10, 8), 1501, 1000.0, 0.0)
    ]
