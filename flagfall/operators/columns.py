"""Derived columns for cleaned trips. Spark prunes any that a query does not use."""

from pyspark.sql import DataFrame

from flagfall.functions.calendar import CALENDAR_COLUMNS
from flagfall.functions.expressions import with_columns
from flagfall.functions.measures import DURATIONS, RATIOS


def add_calendar_columns(fact: DataFrame) -> DataFrame:
    """Add the pickup's date, hour, day of the week, day type, week and month."""
    return with_columns(fact, **CALENDAR_COLUMNS)


def add_duration_columns(fact: DataFrame) -> DataFrame:
    """Add the signed duration in seconds, minutes and hours; null if the dropoff is missing."""
    return with_columns(fact, **DURATIONS)


def add_ratio_columns(fact: DataFrame) -> DataFrame:
    """Add the durations, hourly revenue, speed, fare per mile and tip share.

    A ratio is null where its denominator is zero or missing.
    """
    return with_columns(fact, **DURATIONS, **RATIOS)


def add_derived_columns(fact: DataFrame) -> DataFrame:
    """Add all calendar, duration and ratio columns."""
    return with_columns(fact, **CALENDAR_COLUMNS, **DURATIONS, **RATIOS)
