"""Row filters for trips."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from flagfall.functions.conditions import (
    ANONYMOUS_PAYMENTS,
    MIN_FARE,
    MIN_MILES,
    MIN_SECONDS,
    Closed,
    Cohort,
    has_min_duration,
    payment_not_in,
    in_range,
)
from flagfall.functions.expressions import is_in


def filter_duration(df: DataFrame, min_seconds: int | None = MIN_SECONDS) -> DataFrame:
    """Keep trips that end after they start and last at least ``min_seconds``, if given."""
    return df.filter(has_min_duration(min_seconds))


def filter_distance(
    df: DataFrame,
    lower: float | None = MIN_MILES,
    upper: float | None = None,
    closed: Closed = "both",
) -> DataFrame:
    """Keep cleaned trips whose distance is between ``lower`` and ``upper``."""
    return df.filter(in_range("trip_distance", lower, upper, closed))


def filter_fare(
    df: DataFrame, min_fare: float = MIN_FARE, inclusive: bool = True
) -> DataFrame:
    """Keep cleaned trips with a fare of at least ``min_fare``, or above it if not ``inclusive``."""
    return df.filter(
        in_range("fare_amount", min_fare, None, "both" if inclusive else "neither")
    )


def exclude_payments(
    df: DataFrame, payment_types: Iterable[str] = ANONYMOUS_PAYMENTS
) -> DataFrame:
    """Drop cleaned trips with any of the given payment types."""
    return df.filter(payment_not_in(payment_types))


def filter_cohort(df: DataFrame, fleet: str, month: int) -> DataFrame:
    """Keep cleaned trips for one fleet and month (YYYYMM, e.g. 202401)."""
    return df.filter(Cohort(fleet, month).condition)


def filter_dates(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep raw or cleaned trips picked up between ``start`` and ``end``, inclusive.

    Cleaned trips are filtered on their partition column. Raw trips use a plain range predicate on
    the pickup timestamp, so a relational source can use an index.
    """
    if "pickup_date" in df.columns:
        return df.filter(in_range("pickup_date", start, end))
    start_ts = datetime.combine(start, time()) if start else None
    end_ts = (
        datetime.combine(end + timedelta(days=1), time())
        if end and end < date.max
        else None
    )
    return df.filter(in_range("pickup_datetime", start_ts, end_ts, "left"))


def filter_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep raw or cleaned trips picked up on any of the given days."""
    days = sorted(days)
    if not days:
        return df.limit(0)
    return filter_dates(df, days[0], days[-1]).filter(
        is_in("date(pickup_datetime)", days)
    )
