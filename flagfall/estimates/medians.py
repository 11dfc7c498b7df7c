"""Approximate earning rates and trip durations using quantile sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions.conditions import (
    HAS_MIN_DISTANCE,
    POSITIVE_DURATION,
    HAS_MIN_DURATION,
)
from flagfall.functions.expressions import (
    with_columns,
    literal,
    alias_exprs,
    stack_expr,
)
from flagfall.operators.columns import add_ratio_columns
from flagfall.operators.joins import lookup_zone
from flagfall.operators.quantiles import quantile_column_name
from flagfall.operators.sketches import (
    ROW_COUNT,
    quantile_sketch,
    sketch_quantile,
    aggregate_sketches,
)
from flagfall.reports.earnings import (
    WEEKDAY_AND_HOUR,
    format_heatmap,
    compute_hourly_rates,
)
from flagfall.reports.speed import DURATION_LEVELS, prepare_borough_trips

RATES = {
    "per_hour": f"if({HAS_MIN_DURATION}, revenue_per_hour, NULL)",
    "per_mile": f"if({HAS_MIN_DISTANCE}, fare_per_mile, NULL)",
}

# The 99th percentile needs a rank error well below one percent.
TAIL_K = 8192


def approx_fleet_earnings(fact: DataFrame) -> DataFrame:
    """Estimate median revenue per hour and fare per mile, with one row per fleet and metric."""
    sketches = {metric: quantile_sketch(metric) for metric in RATES}
    fleet_sketches = aggregate_sketches(
        with_columns(add_ratio_columns(fact), **RATES), ["taxi_type"], **sketches
    )
    unpivot_expr = stack_expr(
        ["metric", "sketch"], [(literal(metric), metric) for metric in RATES]
    )
    return (
        fleet_sketches.selectExpr("taxi_type", unpivot_expr)
        .selectExpr(
            "taxi_type",
            "metric",
            f"{sketch_quantile('sketch', 0.5)} AS median_value",
            "kll_sketch_get_n_double(sketch) AS trips_count",
        )
        .filter("trips_count > 0")
    )


def approx_earnings_heatmap(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate the weekday-by-hour earnings heatmap for each pickup borough."""
    trips = lookup_zone(fact, zones, ["borough"])
    [rates] = compute_hourly_rates(
        trips, "approx", ("pickup_borough", *WEEKDAY_AND_HOUR)
    )
    return format_heatmap(rates)


def approx_duration_percentiles(
    fact: DataFrame, zones: DataFrame, quantiles: Sequence[float] = DURATION_LEVELS
) -> DataFrame:
    """Estimate trip duration percentiles in minutes per pickup borough (about 0.05% rank error)."""
    borough_sketches = aggregate_sketches(
        prepare_borough_trips(fact, zones, POSITIVE_DURATION),
        ["pickup_borough"],
        trips_count=ROW_COUNT,
        sketch=quantile_sketch("duration_minutes", TAIL_K),
    )
    quantile_exprs = {
        quantile_column_name("duration_minutes", quantile): sketch_quantile(
            "sketch", quantile
        )
        for quantile in quantiles
    }
    return borough_sketches.selectExpr(
        "pickup_borough", "trips_count", *alias_exprs(quantile_exprs)
    )
