"""Detect per-route fare outliers that fixed thresholds miss."""

from pyspark.sql import DataFrame

from flagfall.functions.codes import STANDARD_RATE
from flagfall.functions.conditions import KNOWN_ROUTE
from flagfall.functions.expressions import aggregate, all_of, literal
from flagfall.functions.money import to_cents
from flagfall.operators.aggregates import filter_min_support
from flagfall.operators.filters import filter_fare
from flagfall.operators.joins import ROUTE, join_snapshot
from flagfall.operators.quantiles import Quantile, compute_weighted_quantiles
from flagfall.operators.sizing import checkpoint_df, create_snapshot

# Lower bound on the deviation, to avoid flagging small differences on near-constant-fare routes.
MIN_DEVIATION_CENTS = 100

_ABS_DEVIATION_EXPR = "abs(fare_cents - route_median_cents)"


def route_fare_outliers(
    fact: DataFrame, min_trips: int = 10, tolerance: float = 5
) -> DataFrame:
    """Return standard-rate trips with a fare more than ``tolerance`` MADs from the route median.

    The median and the median absolute deviation (MAD) are computed from per-route fare counts, so
    trips are scanned only to build those counts and to flag the outliers.
    """
    route_keys = list(ROUTE)
    standard_rate_trips = filter_fare(fact).filter(
        all_of(f"ratecode = {literal(STANDARD_RATE)}", KNOWN_ROUTE)
    )
    trips = standard_rate_trips.selectExpr(
        *route_keys, "pickup_datetime", f"{to_cents('fare_amount')} AS fare_cents"
    )
    fare_counts = checkpoint_df(
        aggregate(trips, [*route_keys, "fare_cents"], trips="count(*)")
    )

    medians = compute_weighted_quantiles(
        fare_counts, route_keys, {"route_median_cents": Quantile("fare_cents")}, "trips"
    )
    route_medians = create_snapshot(
        filter_min_support(medians, above=min_trips - 1).drop("trips_count")
    )
    deviations = compute_weighted_quantiles(
        join_snapshot(fare_counts, route_medians, route_keys, "fare_cents"),
        [*route_keys, "route_median_cents"],
        {"route_deviation_cents": Quantile(_ABS_DEVIATION_EXPR)},
        "trips",
    )
    route_stats = create_snapshot(deviations.drop("trips_count"))

    threshold_expr = (
        f"{literal(tolerance)} * greatest(route_deviation_cents, {MIN_DEVIATION_CENTS})"
    )
    return join_snapshot(trips, route_stats, route_keys).filter(
        f"{_ABS_DEVIATION_EXPR} > {threshold_expr}"
    )
