"""Approximate queries that run directly on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.estimates import medians, patterns, prices
from flagfall.reports.migration import YELLOW_TO_GREEN, Migration
from flagfall.sources.dataset import read_fact, read_zones
from flagfall.sources.warehouse import Warehouse


def approx_fleet_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median revenue per hour and fare per mile for each fleet."""
    return medians.approx_fleet_earnings(read_fact(spark, data_dir))


def approx_earnings_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the earnings heatmap for each pickup borough."""
    return medians.approx_earnings_heatmap(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per pickup borough."""
    fact = read_fact(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return medians.approx_duration_percentiles(fact, zones)


def approx_price_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily price summaries, then estimate monthly medians using only those summaries."""
    fact = read_fact(spark, data_dir)
    zones = read_zones(spark, data_dir)
    summary_table = Warehouse.scratch(spark).price_summaries
    prices.write_price_summaries(fact, zones, summary_table)
    return prices.monthly_prices(summary_table.read())


def approx_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trip signatures per fleet and month."""
    return patterns.approx_signature_counts(read_fact(spark, data_dir))


def approx_fleet_migration(
    spark: SparkSession, data_dir: str, cohorts: Migration = YELLOW_TO_GREEN
) -> DataFrame:
    """Estimate fleet migration counts, from yellow to green cabs by default."""
    return patterns.approx_fleet_migration(read_fact(spark, data_dir), cohorts)


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes by share of all trips."""
    return patterns.approx_busiest_routes(read_fact(spark, data_dir))
