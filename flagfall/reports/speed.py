"""Speed, duration and demand by pickup borough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions.conditions import DEMAND_FILTER, POSITIVE_DURATION, SPEED_FILTER
from flagfall.operators.aggregates import average_by_group
from flagfall.operators.columns import add_derived_columns
from flagfall.operators.joins import lookup_zone
from flagfall.operators.ordering import sort_report
from flagfall.operators.quantiles import (
    QuantileMethod,
    group_quantiles,
    median_of_ratio,
)

DURATION_LEVELS = (0.5, 0.9, 0.99)


def speed_by_borough(
    fact: DataFrame, zones: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Compute median speed in mph by hour of day and pickup borough."""
    keys = ["pickup_hour", "pickup_borough"]
    trips_df = prepare_borough_trips(fact, zones, SPEED_FILTER)
    speeds_df = median_of_ratio(
        trips_df,
        keys,
        "trip_distance",
        "duration_hours",
        method,
        name="median_speed_mph",
    )
    return sort_report(speeds_df, keys)


def duration_percentiles(
    fact: DataFrame,
    zones: DataFrame,
    levels: Sequence[float] = DURATION_LEVELS,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Compute trip duration percentiles in minutes by pickup borough, including outliers."""
    trips_df = prepare_borough_trips(fact, zones, POSITIVE_DURATION)
    percentiles_df = group_quantiles(
        trips_df, ["pickup_borough"], "duration_minutes", levels, method, discrete=True
    )
    return percentiles_df.drop("trips_count")


def borough_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, mean distance and mean duration by pickup borough and hour of day."""
    return sort_report(
        aggregate_demand(fact, zones, "pickup_hour"), ["pickup_borough", "pickup_hour"]
    )


def aggregate_demand(fact: DataFrame, zones: DataFrame, period: str) -> DataFrame:
    """Compute trip count, mean distance and mean duration by borough and period.

    ``fact`` may be a streaming DataFrame.
    """
    measures = {
        "avg_distance_miles": "trip_distance",
        "avg_duration_minutes": "duration_minutes",
    }
    return average_by_group(
        prepare_borough_trips(fact, zones, DEMAND_FILTER),
        ["pickup_borough", period],
        measures,
    )


def prepare_borough_trips(
    fact: DataFrame, zones: DataFrame, condition: str
) -> DataFrame:
    """Filter trips by ``condition``, then add derived columns and the pickup borough."""
    return lookup_zone(add_derived_columns(fact.filter(condition)), zones, ["borough"])
