"""Run each operator in isolation on a dataset directory, to trace a result step by step."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.conditions import MAX_MILES, MIN_MILES, REPORT_FILTERS
from flagfall.operators import (
    aggregates,
    cleaning,
    columns,
    filters,
    joins,
    ordering,
    quantiles,
)
from flagfall.sources.dataset import read_fact, read_raw, read_zone_file, read_zones


def clean_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the zone file."""
    return cleaning.clean_zones(read_zone_file(spark, data_dir))


def project_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source columns used to build the fact table."""
    return cleaning.project_fact_columns(read_raw(spark, data_dir))


def decode_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with vendor names."""
    return cleaning.decode_vendor(read_raw(spark, data_dir))


def decode_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with payment method names."""
    return cleaning.decode_payment(read_raw(spark, data_dir))


def decode_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with rate code names."""
    return cleaning.decode_ratecode(read_raw(spark, data_dir))


def default_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing locations and passenger counts in raw trips with 0."""
    return cleaning.default_integers(read_raw(spark, data_dir))


def default_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing distances and charges in raw trips with 0."""
    return cleaning.default_measures(read_raw(spark, data_dir))


def normalize_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with the trip type as a string."""
    return cleaning.normalize_trip_type(read_raw(spark, data_dir))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw trips, including those that would never be loaded."""
    return cleaning.build_fact(read_raw(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with calendar columns."""
    return columns.add_calendar_columns(read_fact(spark, data_dir))


def duration_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with duration columns."""
    return columns.add_duration_columns(read_fact(spark, data_dir))


def ratio_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with duration and earnings ratio columns."""
    return columns.add_ratio_columns(read_fact(spark, data_dir))


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips lasting at least one minute."""
    return filters.filter_duration(read_fact(spark, data_dir))


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a plausible distance."""
    return filters.filter_distance(
        read_fact(spark, data_dir), MIN_MILES, MAX_MILES, "left"
    )


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with at least the minimum fare."""
    return filters.filter_fare(read_fact(spark, data_dir))


def exclude_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with a cash or unknown payment type."""
    return filters.exclude_payments(read_fact(spark, data_dir))


def filter_cohort(
    spark: SparkSession, data_dir: str, fleet: str = "yellow", month: int = 202401
) -> DataFrame:
    """Return trips for one fleet and month."""
    return filters.filter_cohort(read_fact(spark, data_dir), fleet, month)


def filter_dates(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return raw trips picked up in the given year."""
    return filters.filter_dates(
        read_raw(spark, data_dir), date(year, 1, 1), date(year, 12, 31)
    )


def lookup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with pickup zone and borough names."""
    fact = read_fact(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return joins.lookup_zone(fact, zones, ["zone", "borough"])


def signatures_seen_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow fleet signatures that also occur in the green fleet."""
    return joins.semi_join_signatures(*_signatures_by_fleet(spark, data_dir))


def signatures_absent_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow fleet signatures that do not occur in the green fleet."""
    return joins.anti_join_signatures(*_signatures_by_fleet(spark, data_dir))


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and total revenue per route."""
    fact = read_fact(spark, data_dir)
    return aggregates.sum_by_group(fact, joins.ROUTE, {"total_revenue": "total_amount"})


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average total amount and distance per rate code."""
    averages = {
        "avg_trip_amount": "total_amount",
        "avg_distance_miles": "trip_distance",
    }
    return aggregates.average_by_group(
        read_fact(spark, data_dir), ["ratecode"], averages
    )


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that pass each report filter."""
    return aggregates.conditional_counts(read_fact(spark, data_dir), REPORT_FILTERS)


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest pickup dates in the source."""
    return aggregates.get_date_range(read_raw(spark, data_dir))


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup locations with enough trips to be ranked."""
    fact = read_fact(spark, data_dir)
    return aggregates.filter_min_support(
        aggregates.sum_by_group(fact, ["pickup_location_id"], {})
    )


def median_of_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median fare per mile for each rate code."""
    fact = read_fact(spark, data_dir)
    return quantiles.median_of_ratio(fact, ["ratecode"], "fare_amount", "trip_distance")


def group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles of the total amount per fleet."""
    fact = read_fact(spark, data_dir)
    return quantiles.group_quantiles(
        fact, ["taxi_type"], "total_amount", [0.25, 0.5, 0.75]
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort routes by pickup location, then by descending revenue."""
    order_by = ["pickup_location_id", "-total_revenue", "dropoff_location_id"]
    return ordering.sort_report(group_totals(spark, data_dir), order_by)


def top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` routes by revenue."""
    return ordering.top_k(
        group_totals(spark, data_dir), "total_revenue", k, joins.ROUTE
    )


def take_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100,000 raw trips."""
    return ordering.take_sample(read_raw(spark, data_dir))


def _signatures_by_fleet(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips = columns.add_calendar_columns(exclude_payments(spark, data_dir))
    yellow_signatures = (
        trips.filter("taxi_type = 'yellow'").select(*joins.SIGNATURE_KEYS).distinct()
    )
    return yellow_signatures, trips.filter("taxi_type = 'green'")
