"""Entry points that fit and apply each model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.models import (
    anomalies,
    churn,
    clusters,
    duration,
    elasticity,
    forecast,
    tariff,
    tips,
)
from flagfall.sources.dataset import read_fact, read_raw, read_zones


def fit_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the observed price elasticity of demand in each borough."""
    return elasticity.fit_price_elasticity(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's effective base fare and rates per mile and minute."""
    return tariff.fit_fare_tariff(read_fact(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for trips after the first half of the year."""
    return duration.predict_trip_duration(read_raw(spark, data_dir))


def predict_generous_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a generous tip for card trips after the first half of the year."""
    return tips.predict_generous_tip(
        read_raw(spark, data_dir), read_zones(spark, data_dir)
    )


def predict_signature_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each April yellow taxi signature churns by July."""
    return churn.predict_signature_churn(read_fact(spark, data_dir))


def forecast_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per borough for the last week of July."""
    return forecast.forecast_borough_demand(
        read_fact(spark, data_dir), read_zones(spark, data_dir)
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by hourly demand profile."""
    return clusters.cluster_zone_profiles(read_fact(spark, data_dir))


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for meter faults."""
    return anomalies.score_trip_anomalies(read_fact(spark, data_dir))
