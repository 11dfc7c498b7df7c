"""Data quality checks and audits that run directly on a dataset directory.

Results are not logged, so the ``checked_at`` timestamp is omitted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.filters import filter_dates
from flagfall.quality import audits, checks, drift, history, matching, outliers
from flagfall.reports.queries import LOADED_THROUGH
from flagfall.sources.dataset import read_fact, read_fleet_trips, read_raw, read_zones


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all seven rules against all trips."""
    return checks.quality_report(read_fact(spark, data_dir)).drop("checked_at")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules whose status is not ``OK``."""
    return checks.summarize_quality(quality_report(spark, data_dir))


def invalid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for trips with a zero or negative duration."""
    return _check_single_rule(spark, data_dir, "invalid_duration")


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for trips with a negative total or fare."""
    return _check_single_rule(spark, data_dir, "negative_amounts")


def negative_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for trips with a negative distance."""
    return _check_single_rule(spark, data_dir, "negative_distance")


def missing_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for trips without a pickup location."""
    return _check_single_rule(spark, data_dir, "missing_pickup_zone")


def missing_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for trips without a dropoff location."""
    return _check_single_rule(spark, data_dir, "missing_dropoff_zone")


def extreme_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for trips with an implausibly long distance."""
    return _check_single_rule(spark, data_dir, "extreme_distance")


def extreme_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for trips with an implausibly large total amount."""
    return _check_single_rule(spark, data_dir, "extreme_amount")


def source_target_lag(
    spark: SparkSession, data_dir: str, loaded_through: date = LOADED_THROUGH
) -> DataFrame:
    """Compute the lag between the source and a table loaded through the given date."""
    loaded_df = filter_dates(read_fact(spark, data_dir), end=loaded_through)
    return checks.source_target_lag(read_raw(spark, data_dir), loaded_df).drop(
        "checked_at"
    )


def quality_by_day_and_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules per pickup date and meter vendor."""
    return history.quality_by_day_and_vendor(read_fact(spark, data_dir))


def quality_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the result each rule would have logged after every daily load."""
    return history.quality_log_backfill(read_fact(spark, data_dir))


def audit_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-month rows and missing days in each monthly fleet file."""
    return audits.audit_file_months(read_fleet_trips(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric raw column per fleet."""
    return audits.profile_raw_columns(read_raw(spark, data_dir))


def audit_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes and location IDs that are missing from the reference data."""
    return audits.audit_unknown_codes(
        read_raw(spark, data_dir), read_zones(spark, data_dir)
    )


def audit_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their charges."""
    return audits.audit_total_amount(read_raw(spark, data_dir))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate raw rows per day and fleet."""
    return matching.repeated_trips(read_raw(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original charges."""
    return matching.match_refunds(read_raw(spark, data_dir))


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the corrected delivery against the source for each date in the delivery."""
    delivery = read_raw(spark, data_dir, "trips_restated")
    return matching.restatement_diff(read_raw(spark, data_dir), delivery)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard-rate trips whose fare is an outlier for their route."""
    return outliers.route_fare_outliers(read_fact(spark, data_dir))


def _check_single_rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return checks.check_rule(read_fact(spark, data_dir), name).drop("checked_at")


def monitor_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fleet's daily drift in distance, duration and amount from the previous week."""
    return drift.monitor_daily_drift(read_fact(spark, data_dir))
