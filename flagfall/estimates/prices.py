"""Approximate median prices over long periods from compact daily summaries.

Daily sketches are mergeable, unlike daily medians. Once persisted, they can be rolled up over any
set of dates without rescanning the trips.
"""

from pyspark.sql import DataFrame

from flagfall.functions.calendar import month_start
from flagfall.functions.expressions import aggregate
from flagfall.operators.sketches import (
    ROW_COUNT,
    quantile_sketch,
    sketch_quantile,
    aggregate_sketches,
)
from flagfall.reports.pricing import prepare_pricing_trips
from flagfall.sources.folders import DatePartitionedTable

_PRICE_SKETCH = quantile_sketch("fare_per_mile")


def daily_price_summaries(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the pickup count and a fare-per-mile sketch per pickup date and borough."""
    keys = ["pickup_date", "pickup_borough"]
    return aggregate_sketches(
        prepare_pricing_trips(fact, zones),
        keys,
        pickups=ROW_COUNT,
        prices=_PRICE_SKETCH,
    )


def write_price_summaries(
    fact: DataFrame, zones: DataFrame, target: DatePartitionedTable
) -> None:
    """Overwrite the summaries for the dates in ``fact``, leaving other partitions unchanged."""
    target.replace_dates(daily_price_summaries(fact, zones))


def monthly_prices(summaries: DataFrame) -> DataFrame:
    """Roll up :func:`daily_price_summaries` to the median fare per mile by month and borough."""
    return aggregate(
        summaries,
        [f"{month_start('pickup_date')} AS month", "pickup_borough"],
        pickup_count="sum(pickups)",
        days_covered="count(*)",
        median_price_per_mile=sketch_quantile(
            _PRICE_SKETCH.merge.format("prices"), 0.5
        ),
    )
