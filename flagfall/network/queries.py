"""Entry points that run the network analyses directly on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.network import flow, routes, shifts, supply
from flagfall.operators.cleaning import filter_loadable_trips
from flagfall.sources.dataset import read_fact, read_raw, read_zones


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-level origin-destination matrix."""
    return routes.route_matrix(read_fact(spark, data_dir), read_zones(spark, data_dir))


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay relative to each route's night-time baseline, per borough and hour."""
    return routes.congestion_delay(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all zones connected by observed routes."""
    trips = filter_loadable_trips(read_raw(spark, data_dir))
    return routes.fastest_zone_paths(trips, read_zones(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net cab arrivals per location and hour."""
    return flow.zone_net_flow(read_fact(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's steady-state share of cab flow (PageRank)."""
    return flow.zone_flow_rank(
        filter_loadable_trips(read_raw(spark, data_dir)), read_zones(spark, data_dir)
    )


def zone_earning_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected revenue per location and hour, including discounted future trips."""
    return flow.zone_earning_potential(read_fact(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day and fleet."""
    return supply.peak_trips_in_progress(read_fact(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idle time between a dropoff and the fleet's next pickup at that location."""
    return supply.wait_for_next_pickup(read_fact(spark, data_dir))


def estimate_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver shifts from trips, with hourly revenue that accounts for idle time."""
    return shifts.estimate_driver_shifts(read_fact(spark, data_dir))
