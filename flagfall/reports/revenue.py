"""Revenue reports. Trips are unfiltered, so refunds reduce the totals and all grains reconcile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.calendar import CALENDAR_COLUMNS
from flagfall.functions.expressions import aggregate, with_columns, alias_exprs, over
from flagfall.functions.money import deterministic_sum, round_to_cents
from flagfall.operators.aggregates import sum_by_group
from flagfall.operators.columns import add_calendar_columns
from flagfall.operators.joins import lookup_zone
from flagfall.operators.ordering import sort_report

REVENUE_MEASURES = {
    "total_revenue": "total_amount",
    "total_fare": "fare_amount",
    "total_tips": "tip_amount",
}

DAILY_KEYS = ("trip_date", "taxi_type", "pickup_zone")
DAILY_ORDER = ("trip_date", "-total_revenue", "taxi_type", "pickup_zone")
WEEKLY_KEYS = ("week", "taxi_type")
MONTHLY_KEYS = ("month", "taxi_type")

# Expressions that re-aggregate unrounded totals to a coarser grain.
ROLLUP_AGGS = {
    "trips_count": "sum(trips_count)",
    **{name: deterministic_sum(name) for name in REVENUE_MEASURES},
}


def revenue_daily(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, fares and tips by day, fleet and pickup zone.

    Rows are sorted by descending revenue within each day.
    """
    return sort_report(round_totals(aggregate_daily_totals(fact, zones)), DAILY_ORDER)


def revenue_weekly(fact: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, fares and tips by week and fleet. Weeks start on Sunday."""
    return sort_report(
        sum_by_group(add_calendar_columns(fact), WEEKLY_KEYS, REVENUE_MEASURES),
        WEEKLY_KEYS,
    )


def revenue_monthly(fact: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, fares and tips by month and fleet."""
    return sort_report(
        sum_by_group(add_calendar_columns(fact), MONTHLY_KEYS, REVENUE_MEASURES),
        MONTHLY_KEYS,
    )


def revenue_rollup(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by month, fleet and borough, with each row's share of its parent total.

    Trips are aggregated once at the finest grain, and subtotals are derived from that small result.
    """
    keys = [*MONTHLY_KEYS, "pickup_borough"]
    borough_totals_df = aggregate_totals_by_location(
        fact, zones, MONTHLY_KEYS, "borough"
    )
    measures = {"depth": "3 - bit_count(grouping_id())", **ROLLUP_AGGS}
    rollup_df = borough_totals_df.rollup(*keys).agg(*map(F.expr, alias_exprs(measures)))
    parent_window = over(
        ["depth", "if(depth > 1, month, NULL)", "if(depth > 2, taxi_type, NULL)"]
    )
    with_parent_df = with_columns(
        rollup_df,
        parent=round_to_cents(deterministic_sum("total_revenue", parent_window)),
    )
    return round_totals(with_parent_df).selectExpr(
        "array('all', 'month', 'fleet', 'borough')[depth] AS grain",
        *keys,
        *ROLLUP_AGGS,
        "if(depth > 0, try_divide(total_revenue, parent), NULL) AS revenue_share",
    )


def aggregate_daily_totals(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the daily report's totals without rounding or sorting."""
    return aggregate_totals_by_location(fact, zones, ["trip_date", "taxi_type"], "zone")


def aggregate_totals_by_location(
    fact: DataFrame,
    zones: DataFrame,
    keys: Sequence[str],
    place: str,
    /,
    **count_conditions: str,
) -> DataFrame:
    """Compute unrounded totals and conditional counts by keys and pickup ``zone`` or ``borough``.

    Trips are pre-aggregated by location ID to reduce the rows joined to the zone lookup.
    """
    sum_exprs = {
        name: deterministic_sum(column) for name, column in REVENUE_MEASURES.items()
    }
    location_totals_df = aggregate(
        add_calendar_columns(fact),
        [*keys, "pickup_location_id"],
        trips_count="count(*)",
        **sum_exprs,
        **{
            name: f"count_if({condition})"
            for name, condition in count_conditions.items()
        },
    )
    return aggregate(
        lookup_zone(location_totals_df, zones, [place]),
        [*keys, f"pickup_{place}"],
        **ROLLUP_AGGS,
        **{name: f"sum({name})" for name in count_conditions},
    )


def roll_up_days(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`aggregate_daily_totals` output to weeks or months without rescanning trips."""
    with_periods_df = with_columns(
        daily_df,
        pickup_date="trip_date",
        week=CALENDAR_COLUMNS["week"],
        month=CALENDAR_COLUMNS["month"],
    )
    return round_totals(aggregate(with_periods_df, keys, **ROLLUP_AGGS))


def round_totals(totals_df: DataFrame) -> DataFrame:
    """Round the revenue, fare and tip totals to cents."""
    return with_columns(
        totals_df, **{name: round_to_cents(name) for name in REVENUE_MEASURES}
    )
