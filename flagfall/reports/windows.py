"""Per-fleet trip counts and revenue over date windows. Both window bounds are inclusive."""

from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions.calendar import to_utc
from flagfall.functions.expressions import aggregate, with_columns, literal, is_in
from flagfall.functions.money import money_total, deterministic_sum
from flagfall.operators.filters import filter_dates
from flagfall.operators.frames import create_empty_df
from flagfall.operators.sizing import create_snapshot
from flagfall.reports.progress import get_latest_dates
from flagfall.schemas import METRICS_SUMMARY_SCHEMA
from flagfall.sources.trip_source import RawTripsInput

WINDOW_DAYS = 7

WINDOW_KEYS = ("window_start", "window_end", "taxi_type")


def metrics_window(
    raw: RawTripsInput,
    fact: DataFrame,
    n_days: int = WINDOW_DAYS,
    anchor: date | None = None,
) -> DataFrame:
    """Return the bounds of the window starting on ``anchor`` (default: the latest loaded date).

    The window ends ``n_days`` later, capped at the latest source date. The result is empty if
    either table is empty.
    """
    start_expr = literal(anchor) if anchor else "loaded_date"
    return get_latest_dates(raw, fact).selectExpr(
        f"{start_expr} AS window_start",
        f"least(date_add({start_expr}, {n_days}), source_date) AS window_end",
    )


def window_metrics(
    raw: RawTripsInput,
    fact: DataFrame,
    n_days: int = WINDOW_DAYS,
    anchor: date | None = None,
    computed_at: date | None = None,
) -> DataFrame:
    """Compute per-fleet trip count, revenue and mean trip amount over the :func:`metrics_window`.

    Without an anchor, only the window's first date has been loaded. The bounds are collected to
    the driver first to enable partition pruning.
    """
    bounds = metrics_window(raw, fact, n_days, anchor).first()
    if bounds is None:
        return create_empty_df(fact.sparkSession, METRICS_SUMMARY_SCHEMA)
    start, end = bounds
    daily_df = aggregate_by_fleet_and_date(filter_dates(fact, start, end))
    totals_df = _aggregate_window_totals(
        with_columns(daily_df, window_start=literal(start), window_end=literal(end))
    )
    computed_at_expr = literal(computed_at or to_utc().date())
    return totals_df.selectExpr(f"{computed_at_expr} AS computed_at", "*")


def rolling_window_metrics(fact: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Compute metrics for a window starting on each loaded date, capped at the latest one."""
    daily_snapshot = create_snapshot(
        aggregate_by_fleet_and_date(fact), dates="collect_set(string(pickup_date))"
    )
    loaded_dates = sorted(map(date.fromisoformat, daily_snapshot.figures["dates"]))
    windows_df = aggregate_sliding_windows(daily_snapshot.rows, n_days).filter(
        is_in("window_start", loaded_dates)
    )
    latest_date_expr = literal(max(loaded_dates, default=date.max))
    return with_columns(windows_df, window_end=f"least(window_end, {latest_date_expr})")


def aggregate_by_fleet_and_date(fact: DataFrame) -> DataFrame:
    """Aggregate trip count and unrounded revenue by fleet and pickup date.

    ``fact`` may be a streaming DataFrame.
    """
    keys = ["pickup_date", "taxi_type"]
    return aggregate(
        fact, keys, trips="count(*)", revenue=deterministic_sum("total_amount")
    )


def aggregate_sliding_windows(
    daily_df: DataFrame, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Aggregate :func:`aggregate_by_fleet_and_date` output over every non-empty sliding window.

    Daily totals, rather than individual trips, are exploded across the windows.
    """
    window_start_expr = (
        f"explode(sequence(date_sub(pickup_date, {n_days}), pickup_date))"
    )
    exploded_df = with_columns(daily_df, window_start=window_start_expr)
    return _aggregate_window_totals(
        with_columns(exploded_df, window_end=f"date_add(window_start, {n_days})")
    )


def _aggregate_window_totals(daily_df: DataFrame) -> DataFrame:
    return aggregate(
        daily_df,
        WINDOW_KEYS,
        trips_count="sum(trips)",
        total_revenue=money_total("revenue"),
        avg_trip_amount=f"{deterministic_sum('revenue')} / sum(trips)",
    )
