"""Cab flow and earning potential by zone.

The steady-state metrics first aggregate trips into transition counts and iterate only over those,
so the cost of an iteration depends on the number of zones rather than the number of trips.
"""

from pyspark.sql import DataFrame

from flagfall.functions.calendar import from_epoch_seconds
from flagfall.functions.conditions import KNOWN_ROUTE, MAX_TOTAL, in_range
from flagfall.functions.expressions import (
    aggregate,
    all_of,
    with_columns,
    literal,
    over,
    stack_expr,
)
from flagfall.functions.money import deterministic_sum
from flagfall.operators.filters import filter_duration
from flagfall.operators.fixed_point import solve_fixed_point
from flagfall.operators.joins import ROUTE, filter_known_zones
from flagfall.operators.sizing import checkpoint_df, create_snapshot


def zone_net_flow(fact: DataFrame) -> DataFrame:
    """Compute departures, arrivals and the daily running balance per location and clock hour."""
    events_expr = stack_expr(
        ["location_id", "moment", "leaving"],
        [
            ("pickup_location_id", "pickup_datetime", "true"),
            ("dropoff_location_id", "dropoff_datetime", "false"),
        ],
    )
    hourly_counts = aggregate(
        filter_duration(fact, None).selectExpr(events_expr),
        ["location_id", "unix_timestamp(moment) DIV 3600 AS hour_no"],
        departures="count_if(leaving)",
        arrivals="count_if(NOT leaving)",
    )
    daily_window = over(["location_id", "hour_no DIV 24"], "hour_no")
    return hourly_counts.selectExpr(
        "location_id",
        f"{from_epoch_seconds('hour_no * 3600')} AS hour_start",
        "departures",
        "arrivals",
        "arrivals - departures AS net_arrivals",
        f"sum(arrivals - departures) {daily_window} AS day_balance",
    )


def zone_flow_rank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's steady-state share of cab flow as its PageRank in the trip graph.

    The random walk follows an outgoing trip with probability ``damping``. Otherwise, or if the zone
    has no outgoing trips, it teleports to a random zone. Uniform teleportation only scales the
    solution, so every zone gets a base value of 1 and the result is normalised by its sum.
    """
    routes = checkpoint_df(
        filter_known_zones(aggregate(trips, ROUTE, trips="count(*)"), zones)
    )
    edges = routes.selectExpr(
        "dropoff_location_id AS location_id",
        "pickup_location_id AS source_location_id",
        f"{literal(damping)} * trips / sum(trips) {over(['pickup_location_id'])} AS weight",
    )
    nodes = zones.selectExpr("location_id", "1 AS base")
    scores = create_snapshot(
        solve_fixed_point(nodes, edges, ["location_id"]),
        total="coalesce(sum(value), 1D)",
    )
    endpoints_expr = stack_expr(
        ["location_id", "leaving", "arriving"],
        [("pickup_location_id", "trips", "0L"), ("dropoff_location_id", "0L", "trips")],
    )
    return aggregate(
        scores.rows.unionByName(
            routes.selectExpr(endpoints_expr), allowMissingColumns=True
        ),
        ["location_id"],
        departures="coalesce(sum(leaving), 0)",
        arrivals="coalesce(sum(arriving), 0)",
        flow_score=f"sum(value) / {literal(scores.figures['total'])}",
    )


def zone_earning_potential(fact: DataFrame, discount: float = 0.8) -> DataFrame:
    """Compute the expected discounted revenue of each (location, hour) state.

    A state's potential is the mean over its trips of the total amount plus ``discount`` times the
    potential of the dropoff state. A state without pickups has zero potential.
    """
    state_keys = ["location_id", "pickup_hour"]
    is_valid = all_of(KNOWN_ROUTE, in_range("total_amount", 0, MAX_TOTAL, "right"))
    trips = filter_duration(fact).filter(is_valid)
    transition_keys = [
        "pickup_location_id AS location_id",
        "hour(pickup_datetime) AS pickup_hour",
        "dropoff_location_id AS source_location_id",
        "hour(dropoff_datetime) AS source_pickup_hour",
    ]
    transitions = checkpoint_df(
        aggregate(
            trips,
            transition_keys,
            trips="count(*)",
            revenue=deterministic_sum("total_amount"),
        )
    )
    states = create_snapshot(
        aggregate(
            transitions,
            state_keys,
            trips_count="sum(trips)",
            next_trip_revenue=f"{deterministic_sum('revenue')} / sum(trips)",
        )
    )
    edges = with_columns(
        transitions.join(states.join_side, state_keys),
        weight=f"{literal(discount)} * trips / trips_count",
    )
    nodes = states.rows.selectExpr(*state_keys, "next_trip_revenue AS base")
    potentials = solve_fixed_point(nodes, edges, state_keys)
    return potentials.join(states.join_side, state_keys).selectExpr(
        *states.rows.columns, "value AS earning_potential"
    )
