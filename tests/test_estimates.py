"""Tests that approximate queries match exact results within their stated error bounds."""

import random

import pytest

from flagfall.estimates import patterns, queries
from flagfall.reports import migration
from flagfall.sources.dataset import read_fact
from tests.builders import make_fact_df, collect_as_dict, route, trip
from tests.comparison import assert_within_rank_error, select


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_values_by_key(data_dir, keys, value_expr, condition):
    statement = f"SELECT {', '.join(keys)}, list({value_expr}) AS xs FROM trips WHERE {condition}"
    rows = select(data_dir, f"{statement} GROUP BY ALL")
    return {tuple(row[key] for key in keys): row["xs"] for row in rows}


def pair_with_exact(estimates, exact, keys):
    rows = estimates.collect()
    assert len(rows) == len(exact)
    return [(row, exact[tuple(row[key] for key in keys)]) for row in rows]


def test_fleet_earnings(spark, data_dir):
    estimates = queries.approx_fleet_earnings(spark, data_dir)
    for metric, value_expr, condition in [
        ("per_hour", "revenue_per_hour", "secs >= 60"),
        ("per_mile", "fare_per_mile", "trip_distance >= 0.1"),
    ]:
        exact = collect_values_by_key(data_dir, ["taxi_type"], value_expr, condition)
        for row, values in pair_with_exact(
            estimates.filter(f"metric = '{metric}'"), exact, ["taxi_type"]
        ):
            assert row.trips_count == len(values)
            assert_within_rank_error(row.median_value, values, 0.5, 0.01)


def test_earnings_heatmap(spark, data_dir):
    keys = ["pickup_borough", "day_of_week", "pickup_hour"]
    exact = collect_values_by_key(data_dir, keys, "revenue_per_hour", "secs >= 60")
    for row, values in pair_with_exact(
        queries.approx_earnings_heatmap(spark, data_dir), exact, keys
    ):
        assert row.total_trips == len(values)
        assert_within_rank_error(row.median_hourly_rate, values, 0.5, 0.01)


def test_duration_percentiles(spark, data_dir):
    keys = ["pickup_borough"]
    exact = collect_values_by_key(
        data_dir, keys, "secs / 60", "dropoff_datetime > pickup_datetime"
    )
    for row, values in pair_with_exact(
        queries.approx_duration_percentiles(spark, data_dir), exact, keys
    ):
        assert row.trips_count == len(values)
        assert list(row[2:]) == sorted(row[2:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert_within_rank_error(estimate, values, quantile, 0.002)


def test_monthly_prices_from_daily_summaries(spark, data_dir):
    keys = ["month", "pickup_borough"]
    condition = "trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount > 0"
    exact = collect_values_by_key(
        data_dir, keys, "{price: fare_per_mile, day: pickup_date}", condition
    )
    estimates = queries.approx_price_from_daily_summaries(spark, data_dir)
    for row, trips in pair_with_exact(estimates, exact, keys):
        assert row.pickup_count == len(trips)
        assert row.days_covered == len({record["day"] for record in trips})
        assert_within_rank_error(
            row.median_price_per_mile, [record["price"] for record in trips], 0.5, 0.01
        )


def test_signature_counts(spark, data_dir):
    exact = select(
        data_dir,
        """
        SELECT taxi_type, coalesce(trip_month, 0) AS period, count(*) AS trips,
               count(DISTINCT (pickup_location_id, dropoff_location_id, payment_type, pickup_hour))
                   AS n
        FROM signed GROUP BY taxi_type, ROLLUP (trip_month)
        """,
    )
    exact_by_key = {(row["taxi_type"], row["period"]): row for row in exact}
    estimates = queries.approx_signature_counts(spark, data_dir)
    for row, expected in pair_with_exact(
        estimates, exact_by_key, ["taxi_type", "trip_month"]
    ):
        assert row.trips_count == expected["trips"]
        assert row.signatures == pytest.approx(expected["n"], rel=0.02, abs=1)


def test_fleet_migration_is_exact_within_sketch_capacity(spark, data_dir):
    exact = migration.fleet_migration(read_fact(spark, data_dir)).collect()
    assert queries.approx_fleet_migration(spark, data_dir).collect() == exact


def test_fleet_migration_is_within_tolerance_above_sketch_capacity(spark, large_dir):
    fact_df = read_fact(spark, large_dir)
    exact = migration.fleet_migration(fact_df).first()
    estimate = patterns.approx_fleet_migration(fact_df, log_size=14).first()
    assert exact.yellow_signatures_january > 2**15
    assert tuple(estimate) == pytest.approx(
        tuple(exact), rel=0.05, abs=0.005 * exact[0]
    )


def test_busiest_routes(spark, data_dir):
    exact = select(
        data_dir,
        "SELECT pickup_location_id a, dropoff_location_id b, count(*) n FROM fact GROUP BY ALL",
    )
    counts = {(row["a"], row["b"]): row["n"] for row in exact}
    total = sum(counts.values())
    rows = queries.approx_busiest_routes(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        key for key, n in counts.items() if n >= 0.002 * total
    }
    for row in rows:
        assert row.total_trips == total
        assert 0 <= row.estimated_trips - counts[row[:2]] <= 0.0002 * total
        assert counts[row[:2]] >= 0.0018 * total


def test_finds_heavy_hitters_when_routes_exceed_sketch_capacity(spark):
    trips = [trip(**route(pickup_id, 5)) for pickup_id in range(10, 6010)]
    trips += [trip(**route(1, 1))] * 3000 + [trip(**route(None, -7))] * 1000
    random.Random(1).shuffle(trips)
    routes = patterns.approx_busiest_routes(make_fact_df(spark, trips), min_share=0.1)
    estimates = collect_as_dict(routes, "dropoff_location_id", "estimated_trips")
    assert estimates == pytest.approx({1: 3000, -7: 1000}, abs=100)
