"""Reports comparing pickup demand with price per mile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions.conditions import BOROUGH_PRICE_FILTER, HAS_MIN_DISTANCE
from flagfall.operators.columns import add_derived_columns
from flagfall.operators.joins import lookup_zone
from flagfall.operators.ordering import sort_report
from flagfall.operators.quantiles import QuantileMethod, Quantile, compute_quantiles


def price_demand_by_hour(
    fact: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Compute pickup count and median fare per mile by hour of the day, including refunds."""
    trips = add_derived_columns(fact.filter(HAS_MIN_DISTANCE))
    return sort_report(
        aggregate_price_and_demand(trips, ["pickup_hour"], method), ["pickup_hour"]
    )


def price_demand_by_borough(
    fact: DataFrame, zones: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Compute pickup count and median fare per mile by borough and hour for plausible paid trips."""
    keys = ["pickup_borough", "pickup_hour"]
    return sort_report(
        aggregate_price_and_demand(prepare_pricing_trips(fact, zones), keys, method),
        keys,
    )


def prepare_pricing_trips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter trips for borough pricing and add the pickup borough and derived columns."""
    return lookup_zone(
        add_derived_columns(fact.filter(BOROUGH_PRICE_FILTER)), zones, ["borough"]
    )


def aggregate_price_and_demand(
    trips: DataFrame, keys: Sequence[str], method: QuantileMethod
) -> DataFrame:
    """Compute ``pickup_count`` and ``median_price_per_mile`` per group."""
    quantiles = {"median_price_per_mile": Quantile("fare_per_mile")}
    prices = compute_quantiles(
        trips, keys, quantiles, count="pickup_count", method=method
    )
    return prices.select(*keys, "pickup_count", *quantiles)
