"""Travel times and earnings between zones."""

from pyspark.sql import DataFrame

from flagfall.functions.conditions import KNOWN_ROUTE
from flagfall.functions.money import round_to_cents
from flagfall.operators.aggregates import filter_min_support
from flagfall.operators.columns import (
    add_duration_columns,
    add_ratio_columns,
    add_derived_columns,
)
from flagfall.operators.filters import filter_duration
from flagfall.operators.joins import (
    ROUTE,
    join_snapshot,
    lookup_zone,
    filter_known_zones,
)
from flagfall.operators.quantiles import QuantileMethod, Quantile, compute_quantiles
from flagfall.operators.shortest_paths import compute_shortest_paths
from flagfall.operators.sizing import create_snapshot

# Hours treated as free-flow traffic for the congestion baseline.
NIGHT_CONDITION = "pickup_hour BETWEEN 0 AND 5"

# With fewer trips, a single faulty meter can skew a route's median.
MIN_ROUTE_TRIPS = 3


def route_matrix(
    fact: DataFrame, zones: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Compute trip count, revenue, median duration and median hourly revenue per zone pair."""
    trips = add_ratio_columns(filter_duration(fact))
    for join_key in ROUTE:
        trips = lookup_zone(trips, zones, ["zone"], join_key)
    keys = ["pickup_zone", "dropoff_zone"]
    medians = {
        "median_minutes": Quantile("duration_minutes"),
        "median_revenue_per_hour": Quantile("revenue_per_hour"),
    }
    matrix = compute_quantiles(
        trips, keys, medians, sums={"revenue": "total_amount"}, method=method
    )
    revenue_expr = f"{round_to_cents('revenue')} AS total_revenue"
    return matrix.selectExpr(*keys, "trips_count", revenue_expr, *medians)


def congestion_delay(
    fact: DataFrame,
    zones: DataFrame,
    min_trips: int = MIN_ROUTE_TRIPS,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Compute the median delay against each route's night-time baseline, per borough and hour."""
    trips = add_derived_columns(filter_duration(fact).filter(KNOWN_ROUTE))
    baselines = create_snapshot(
        _compute_route_durations(trips.filter(NIGHT_CONDITION), min_trips, method)
    )
    enriched = lookup_zone(join_snapshot(trips, baselines, ROUTE), zones, ["borough"])
    keys = ["pickup_borough", "pickup_hour"]
    medians = {
        "median_time_ratio": Quantile("duration_seconds / usual_seconds"),
        "median_delay_seconds": Quantile("duration_seconds - usual_seconds"),
    }
    return compute_quantiles(enriched, keys, medians, method=method).select(
        *keys, "trips_count", *medians
    )


def fastest_zone_paths(
    trips: DataFrame,
    zones: DataFrame,
    min_trips: int = MIN_ROUTE_TRIPS,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Find the fastest paths over observed routes, including zone pairs with few direct trips."""
    interzone_trips = filter_duration(trips).filter(
        "pickup_location_id != dropoff_location_id"
    )
    routes = filter_known_zones(
        _compute_route_durations(
            add_duration_columns(interzone_trips), min_trips, method
        ),
        zones,
    )
    # A median of whole seconds is a multiple of 0.5, so use half-second units to keep path sums exact.
    edges = routes.selectExpr(
        "pickup_location_id AS origin",
        "dropoff_location_id AS target",
        "bigint(usual_seconds * 2) AS length",
    )
    return compute_shortest_paths(edges).selectExpr(
        "origin AS from_location_id",
        "target AS to_location_id",
        "length / 2 AS fastest_seconds",
        "hops AS legs",
        "direct / 2 AS direct_seconds",
    )


def _compute_route_durations(
    trips: DataFrame, min_trips: int, method: QuantileMethod
) -> DataFrame:
    medians = {"usual_seconds": Quantile("duration_seconds")}
    routes = compute_quantiles(trips, ROUTE, medians, method=method)
    return filter_min_support(routes, above=min_trips - 1).drop("trips_count")
