"""Entry points that run each report directly on a dataset directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.filters import filter_dates
from flagfall.reports import (
    earnings,
    migration,
    pricing,
    progress,
    revenue,
    speed,
    trips,
    windows,
)
from flagfall.reports.migration import YELLOW_TO_GREEN, Migration
from flagfall.sources.dataset import read_fact, read_raw, read_zones

# Cutoff dates for representative load states: empty, stalled, nearly current and complete.
CUTOFFS = (
    date(2023, 12, 31),
    date(2024, 2, 15),
    date(2024, 7, 24),
    date(2024, 7, 25),
    date(2024, 7, 30),
    date(2024, 7, 31),
    date(2024, 12, 31),
)
LOADED_THROUGH = date(2024, 7, 22)


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, fares and tips by day, fleet and pickup zone."""
    return revenue.revenue_daily(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def revenue_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, fares and tips by week and fleet."""
    return revenue.revenue_weekly(read_fact(spark, data_dir))


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, fares and tips by month and fleet."""
    return revenue.revenue_monthly(read_fact(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue with subtotals by month, fleet and borough."""
    return revenue.revenue_rollup(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def top_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 (pickup hour, zone) pairs by hourly revenue."""
    return earnings.top_zone_hours(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def top_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five high-volume pickup zones by hourly revenue."""
    return earnings.top_zones_per_hour(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def top_zones_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (fleet, pickup zone) pairs by earnings per mile."""
    return earnings.top_zones_per_mile(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def best_zones_each_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-earning pickup zones for each weekday and weekend hour."""
    return earnings.best_zones_each_hour(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def earnings_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median hourly revenue by day of week and hour."""
    return earnings.earnings_heatmap(read_fact(spark, data_dir))


def earnings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median hourly revenue by hour of day."""
    return earnings.earnings_by_hour(read_fact(spark, data_dir))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fleet's median hourly revenue on weekdays and weekends."""
    return earnings.weekday_vs_weekend(read_fact(spark, data_dir))


def fleet_revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median hourly revenue by fleet."""
    return earnings.fleet_revenue_per_hour(read_fact(spark, data_dir))


def fleet_revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median fare per mile by fleet."""
    return earnings.fleet_revenue_per_mile(read_fact(spark, data_dir))


def tip_ratio_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median tip ratio, total tips and total fares by payment type."""
    return earnings.tip_ratio_by_payment(read_fact(spark, data_dir))


def hourly_rate_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how outliers from meter errors affect mean hourly revenue, by day of week and hour."""
    return earnings.hourly_rate_outlier_impact(read_fact(spark, data_dir))


def price_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and median price per mile by hour of day."""
    return pricing.price_demand_by_hour(read_fact(spark, data_dir))


def price_demand_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and median price per mile by pickup borough and hour of day."""
    return pricing.price_demand_by_borough(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def speed_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median speed by hour of day and pickup borough."""
    return speed.speed_by_borough(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 trip duration by pickup borough."""
    return speed.duration_percentiles(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean distance and mean duration by pickup borough and hour of day."""
    return speed.borough_demand(read_fact(spark, data_dir), read_zones(spark, data_dir))


def trip_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trip signatures (travel patterns) for each fleet and month."""
    return migration.trip_signatures(read_fact(spark, data_dir))


def fleet_migration(
    spark: SparkSession, data_dir: str, cohorts: Migration = YELLOW_TO_GREEN
) -> DataFrame:
    """Count how many of January's yellow trip signatures reappear in each fleet in July."""
    return migration.fleet_migration(read_fact(spark, data_dir), cohorts)


def migrated_signatures(
    spark: SparkSession, data_dir: str, cohorts: Migration = YELLOW_TO_GREEN
) -> DataFrame:
    """Return the trip signatures that migrated from yellow to green cabs."""
    return migration.migrated_signatures(read_fact(spark, data_dir), cohorts)


def fleet_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the green fleet's share of each pickup zone in January and July."""
    return migration.fleet_share_shift(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trip signature retention and switching across all months and both fleets."""
    return migration.cohort_overlap(read_fact(spark, data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with zone names, calendar fields, duration and ratios."""
    return trips.enrich_trips(read_fact(spark, data_dir), read_zones(spark, data_dir))


def report_filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and revenue retained by each report filter, per fleet."""
    return trips.report_filter_coverage(read_fact(spark, data_dir))


def load_status(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = CUTOFFS
) -> DataFrame:
    """Simulate the status of a load that has run through each cutoff date."""
    return progress.load_status(read_raw(spark, data_dir), cutoffs)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark after a full load."""
    return progress.get_high_water_mark(read_fact(spark, data_dir))


def next_day_to_load(
    spark: SparkSession, data_dir: str, loaded_through: date = LOADED_THROUGH
) -> DataFrame:
    """Return the next date the daily load would process."""
    loaded_df = filter_dates(read_fact(spark, data_dir), end=loaded_through)
    return progress.next_day_to_load(read_raw(spark, data_dir), loaded_df)


def metrics_window(
    spark: SparkSession, data_dir: str, loaded_through: date = LOADED_THROUGH
) -> DataFrame:
    """Return the date window the daily metrics job would cover."""
    loaded_df = filter_dates(read_fact(spark, data_dir), end=loaded_through)
    return windows.metrics_window(read_raw(spark, data_dir), loaded_df)


def window_metrics(
    spark: SparkSession, data_dir: str, anchor: date = LOADED_THROUGH
) -> DataFrame:
    """Compute per-fleet metrics for the window starting on ``anchor``."""
    raw = read_raw(spark, data_dir)
    fact = read_fact(spark, data_dir)
    return windows.window_metrics(raw, fact, anchor=anchor).drop("computed_at")


def rolling_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fleet metrics for the window starting on each loaded date."""
    return windows.rolling_window_metrics(read_fact(spark, data_dir))
