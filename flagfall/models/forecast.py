"""Forecast hourly pickups per borough as a weighted mean of the same hour on earlier days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from flagfall.functions.calendar import day_type
from flagfall.functions.expressions import aggregate, with_columns, literal, over
from flagfall.operators.columns import add_calendar_columns
from flagfall.operators.filters import filter_dates
from flagfall.operators.joins import lookup_zone
from flagfall.operators.sizing import checkpoint_df

# Similarity weights for historical days, relative to 1 for the same day of the week.
SAME_DAY_TYPE_WEIGHT = 0.1
OTHER_DAY_WEIGHT = 0.001

HALF_LIFE_DAYS = 180

# Days below this fraction of the typical trip count are treated as partial loads and downweighted.
COMPLETE_DAY_SHARE = 0.7
PARTIAL_DAY_WEIGHT = 1e-6


def forecast_borough_demand(
    fact: DataFrame, zones: DataFrame, start: date = date(2024, 7, 25), days: int = 7
) -> DataFrame:
    """Return hourly forecast and actual pickups per borough for ``days`` days from ``start``.

    The forecast uses only trips before ``start``. A day with no trips is treated as missing data,
    whereas an hour with no trips on a day that has data counts as zero.
    """
    end = start + timedelta(days=days - 1)
    hour_keys = ["pickup_borough", "pickup_hour"]
    trips = lookup_zone(
        add_calendar_columns(filter_dates(fact, end=end)), zones, ["borough"]
    )
    hourly_counts = checkpoint_df(
        aggregate(trips, [*hour_keys, "pickup_date"], pickups="count(*)")
    )
    history = filter_dates(hourly_counts, end=start - timedelta(days=1))
    forecast_days_expr = f"explode(sequence({literal(start)}, {literal(end)}))"

    borough_days = with_columns(
        history.select("pickup_borough").distinct(), day=forecast_days_expr
    )
    forecast_grid = with_columns(
        borough_days, pickup_hour="explode(sequence(0, 23))", is_wanted="true"
    )
    weighted_history = history.join(
        _compute_day_weights(history, forecast_days_expr), "pickup_date"
    ).selectExpr(*hour_keys, "day", "pickups * weight AS expected")
    actuals = filter_dates(hourly_counts, start).selectExpr(
        *hour_keys, "pickup_date AS day", "pickups"
    )
    combined = forecast_grid.unionByName(weighted_history, True).unionByName(
        actuals, True
    )
    totals = aggregate(
        combined,
        [
            "pickup_borough",
            "timestampadd(HOUR, pickup_hour, CAST(day AS TIMESTAMP_NTZ)) AS hour_start",
        ],
        actual_pickups="coalesce(sum(pickups), 0)",
        forecast_pickups="coalesce(sum(expected), 0D)",
        is_wanted="bool_or(is_wanted)",
    )
    return totals.filter("is_wanted").drop("is_wanted")


def _compute_day_weights(history: DataFrame, forecast_days_expr: str) -> DataFrame:
    """Compute each historical date's ``weight``, normalized to sum to 1 per forecast ``day``."""
    dates = with_columns(
        aggregate(history, ["pickup_date"], trips="double(sum(pickups))"),
        day=forecast_days_expr,
    )
    day_window = over(["day"])
    # Use the trip-weighted mean of daily counts, which is robust to dates with very few trips.
    typical_trips = f"sum(trips * trips) {day_window} / sum(trips) {day_window}"
    age_days = f"datediff(max(pickup_date) {day_window}, pickup_date)"
    factors = with_columns(
        dates,
        likeness=(
            "CASE WHEN weekday(day) = weekday(pickup_date) THEN 1D"
            f" WHEN {day_type('day')} = {day_type('pickup_date')} THEN {SAME_DAY_TYPE_WEIGHT}D"
            f" ELSE {OTHER_DAY_WEIGHT}D END"
        ),
        recency=f"pow(0.5D, {age_days} / {HALF_LIFE_DAYS})",
        trust=f"if(trips >= {COMPLETE_DAY_SHARE}D * {typical_trips}, 1D, {PARTIAL_DAY_WEIGHT}D)",
    )
    raw_weight = "likeness * recency * trust"
    return factors.selectExpr(
        "pickup_date", "day", f"{raw_weight} / sum({raw_weight}) {day_window} AS weight"
    )
