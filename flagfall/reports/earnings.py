"""Taxi earnings per hour and per mile, by location, time and fleet.

Dividing a fare by a near-zero duration or distance produces extreme outliers. Each report therefore
filters out very short trips first, then uses the median of the per-trip ratios rather than the mean.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions.conditions import MIN_FARE, HAS_MIN_DURATION
from flagfall.functions.expressions import alias_exprs
from flagfall.functions.money import round_to_cents
from flagfall.operators.aggregates import MIN_SUPPORT, filter_min_support
from flagfall.operators.columns import add_ratio_columns, add_derived_columns
from flagfall.operators.filters import filter_distance, filter_duration, filter_fare
from flagfall.operators.joins import lookup_zone
from flagfall.operators.ordering import sort_report, top_k, top_k_per_group
from flagfall.operators.quantiles import (
    QuantileMethod,
    Quantile,
    compute_quantiles,
    compute_quantiles_by_groupings,
)

MEDIAN_PER_HOUR_COL = "median_revenue_per_hour"
MEDIAN_PER_MILE_COL = "median_revenue_per_mile"

FLEET = ("taxi_type",)
ZONE = ("pickup_zone",)
HOUR = ("pickup_hour",)
FLEET_AND_ZONE = (*FLEET, *ZONE)
FLEET_AND_DAY_TYPE = (*FLEET, "day_type")
HOUR_AND_ZONE = (*HOUR, *ZONE)
WEEKDAY_AND_HOUR = ("day_of_week", *HOUR)

# Default row limits for the three top-k reports.
TOP_ZONE_HOURS = 50
TOP_ZONES_PER_HOUR = 5
TOP_ZONES_PER_MILE = 20

# Naive division-by-zero guard, kept only to show how much it distorts the results.
CLAMP_HOURS = 0.01


def compute_hourly_rates(
    fact: DataFrame, method: QuantileMethod, *groupings: Sequence[str]
) -> list[DataFrame]:
    """Compute the median revenue per hour driven and the trip count for each grouping."""
    quantiles = {MEDIAN_PER_HOUR_COL: Quantile("revenue_per_hour")}
    return compute_quantiles_by_groupings(
        add_derived_columns(filter_duration(fact)), groupings, quantiles, method
    )


def compute_per_mile_rates(
    fact: DataFrame, method: QuantileMethod, *groupings: Sequence[str]
) -> list[DataFrame]:
    """Compute the median fare per mile and the trip count for each grouping."""
    quantiles = {MEDIAN_PER_MILE_COL: Quantile("fare_per_mile")}
    return compute_quantiles_by_groupings(
        add_derived_columns(filter_distance(fact)), groupings, quantiles, method
    )


def top_zone_hours(
    fact: DataFrame,
    zones: DataFrame,
    k: int = TOP_ZONE_HOURS,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Return the top ``k`` (pickup hour, zone) pairs by median revenue per hour driven."""
    [rates] = compute_hourly_rates(
        lookup_zone(fact, zones, ["zone"]), method, HOUR_AND_ZONE
    )
    return top_k(rates, MEDIAN_PER_HOUR_COL, k, HOUR_AND_ZONE)


def top_zones_per_hour(
    fact: DataFrame,
    zones: DataFrame,
    k: int = TOP_ZONES_PER_HOUR,
    above: int = MIN_SUPPORT,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Return the top ``k`` pickup zones with more than ``above`` trips, by median hourly revenue."""
    [rates] = compute_hourly_rates(lookup_zone(fact, zones, ["zone"]), method, ZONE)
    return top_k(filter_min_support(rates, above=above), MEDIAN_PER_HOUR_COL, k, ZONE)


def top_zones_per_mile(
    fact: DataFrame,
    zones: DataFrame,
    k: int = TOP_ZONES_PER_MILE,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Return the top ``k`` (fleet, pickup zone) pairs by median fare per mile."""
    [rates] = compute_per_mile_rates(
        lookup_zone(fact, zones, ["zone"]), method, FLEET_AND_ZONE
    )
    return top_k(rates, MEDIAN_PER_MILE_COL, k, FLEET_AND_ZONE)


def best_zones_each_hour(
    fact: DataFrame,
    zones: DataFrame,
    k: int = 3,
    min_trips: int = 10,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Return the top ``k`` pickup zones by median hourly revenue for each day type and hour."""
    group_keys = ("day_type", *HOUR)
    [rates] = compute_hourly_rates(
        lookup_zone(fact, zones, ["zone"]), method, (*group_keys, *ZONE)
    )
    eligible_rates = filter_min_support(rates, above=min_trips - 1)
    top_zones = top_k_per_group(
        eligible_rates, group_keys, MEDIAN_PER_HOUR_COL, k, ZONE, "zone_rank"
    )
    return top_zones.select(
        *group_keys, "zone_rank", *ZONE, MEDIAN_PER_HOUR_COL, "trips_count"
    )


def earnings_heatmap(fact: DataFrame, method: QuantileMethod = "exact") -> DataFrame:
    """Compute median revenue per hour driven for each day of the week and hour that has trips."""
    [rates] = compute_hourly_rates(fact, method, WEEKDAY_AND_HOUR)
    return sort_report(format_heatmap(rates), WEEKDAY_AND_HOUR)


def format_heatmap(rates: DataFrame) -> DataFrame:
    """Rename the hourly rate columns to match the heatmap schema."""
    column_mapping = {
        MEDIAN_PER_HOUR_COL: "median_hourly_rate",
        "trips_count": "total_trips",
    }
    return rates.withColumnsRenamed(column_mapping)


def earnings_by_hour(fact: DataFrame, method: QuantileMethod = "exact") -> DataFrame:
    """Compute median revenue per hour driven for each hour of the day."""
    [rates] = compute_hourly_rates(fact, method, HOUR)
    return sort_report(rates, HOUR)


def weekday_vs_weekend(fact: DataFrame, method: QuantileMethod = "exact") -> DataFrame:
    """Compute each fleet's median revenue per hour driven on weekdays and on weekends."""
    [rates] = compute_hourly_rates(fact, method, FLEET_AND_DAY_TYPE)
    return rates


def fleet_revenue_per_hour(
    fact: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Compute each fleet's median revenue per hour driven."""
    [rates] = compute_hourly_rates(fact, method, FLEET)
    return rates


def fleet_revenue_per_mile(
    fact: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Compute each fleet's median fare per mile."""
    [rates] = compute_per_mile_rates(fact, method, FLEET)
    return rates


def tip_ratio_by_payment(
    fact: DataFrame, min_fare: float = MIN_FARE, method: QuantileMethod = "exact"
) -> DataFrame:
    """Compute the median tip-to-fare ratio per payment type. Cash tips are mostly unrecorded."""
    sums = {"total_tips": "tip_amount", "total_fare": "fare_amount"}
    tip_ratios = compute_quantiles(
        add_ratio_columns(filter_fare(fact, min_fare)),
        ["payment_type"],
        {"median_tip_ratio": Quantile("tip_ratio")},
        sums=sums,
        method=method,
    )
    total_exprs = alias_exprs({name: round_to_cents(name) for name in sums})
    report = tip_ratios.selectExpr(
        "payment_type", "trips_count", "median_tip_ratio", *total_exprs
    )
    return sort_report(report, ["-median_tip_ratio", "payment_type"])


def hourly_rate_outlier_impact(
    fact: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Measure how meter errors skew mean hourly revenue relative to the filtered mean and median."""
    keys = ["day_of_week", "pickup_hour"]
    filtered_rate_expr = f"if({HAS_MIN_DURATION}, revenue_per_hour, NULL)"
    rate_stats = compute_quantiles(
        add_derived_columns(fact.filter("dropoff_datetime IS NOT NULL")),
        keys,
        {"filtered_median_rate": Quantile(filtered_rate_expr)},
        sums={
            "timed_trips": f"int({HAS_MIN_DURATION})",
            "timed_rates": filtered_rate_expr,
            "clamped_rates": f"total_amount / greatest(duration_hours, {CLAMP_HOURS}D)",
        },
        method=method,
    )
    return rate_stats.selectExpr(
        *keys,
        "trips_count",
        "trips_count - bigint(timed_trips) AS short_trips",
        "clamped_rates / trips_count AS clamped_mean_rate",
        "try_divide(timed_rates, timed_trips) AS filtered_mean_rate",
        "filtered_median_rate",
    )
