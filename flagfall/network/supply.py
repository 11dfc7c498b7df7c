"""Cab supply metrics: concurrent trips and idle time until the next pickup."""

from pyspark.sql import DataFrame

from flagfall.functions.conditions import KNOWN_FLEET
from flagfall.functions.expressions import aggregate, with_columns, over, stack_expr
from flagfall.operators.filters import filter_duration
from flagfall.operators.quantiles import compute_histogram_quantiles

MAX_WAIT_SECONDS = 3600
_DAY_SECONDS = 86_400


def peak_trips_in_progress(fact: DataFrame) -> DataFrame:
    """Find the peak trip concurrency at any pickup time, and its timestamp, per day and fleet.

    This is a running sum over all pickups and dropoffs, computed hierarchically so that no task
    processes a fleet's full history. Each time span is summarised by its net change and its peak
    relative to the starting level, then rolled up from timestamps to minutes to days.
    """
    events_expr = stack_expr(
        ["span", "step"], [("pickup_datetime", "1"), ("dropoff_datetime", "-1")]
    )
    counts = aggregate(
        filter_duration(fact, None).selectExpr("taxi_type", events_expr),
        ["taxi_type", "span"],
        trips="count_if(step = 1)",
        change="sum(step)",
    )
    timestamp_spans = with_columns(counts, peak="change", peak_at="span", moment="span")
    minute_spans = _merge_spans(timestamp_spans, "unix_timestamp(moment) DIV 60")
    day_spans = _merge_spans(minute_spans, "date(moment)")
    return day_spans.selectExpr(
        "span AS pickup_date",
        "taxi_type",
        "trips AS trips_count",
        f"sum(change) {over(['taxi_type'], 'span')} - change + peak AS peak_trips",
        "peak_at",
    ).filter("trips_count > 0")


def wait_for_next_pickup(
    fact: DataFrame, max_wait: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Summarise the wait from each dropoff to the next pickup, per fleet and location.

    This is an as-of join implemented with a window function. Events are pre-aggregated per second
    and partitioned by day, so even a skewed location has about one day of seconds per partition.
    Pickups early in a day are replicated to the previous day, where they may match late dropoffs.
    """
    location_keys = ["taxi_type", "location_id"]
    events_expr = stack_expr(
        ["location_id", "moment", "is_pickup"],
        [
            ("pickup_location_id", "pickup_datetime", "true"),
            ("dropoff_location_id", "dropoff_datetime", "false"),
        ],
    )
    events = (
        filter_duration(fact).filter(KNOWN_FLEET).selectExpr("taxi_type", events_expr)
    )
    events_by_second = aggregate(
        events.filter("location_id != 0"),
        [*location_keys, "unix_timestamp(moment) AS tick"],
        has_pickup="bool_or(is_pickup)",
        arrivals="count_if(NOT is_pickup)",
    )
    event_day = f"tick DIV {_DAY_SECONDS}"
    first_day = f"(tick - if(has_pickup, {max_wait}, 0)) DIV {_DAY_SECONDS}"
    bucketed_events = with_columns(
        events_by_second, day=f"explode(sequence({first_day}, {event_day}))"
    )
    gaps = with_columns(
        bucketed_events,
        gap=f"min(if(has_pickup, tick, NULL)) {over(['day', *location_keys], 'tick DESC')} - tick",
    )
    wait_histogram = aggregate(
        gaps.filter(f"arrivals > 0 AND day = {event_day}"),
        [*location_keys, f"if(gap <= {max_wait}, gap, NULL) AS wait"],
        cabs="sum(arrivals)",
    )
    matched_count_expr = "sum(if(wait IS NULL, 0, cabs))"
    return compute_histogram_quantiles(
        wait_histogram,
        location_keys,
        "wait",
        "cabs",
        {"median_wait_seconds": 0.5},
        dropoffs="sum(cabs)",
        matched_dropoffs=matched_count_expr,
        avg_wait_seconds=f"try_divide(sum(wait * cabs), {matched_count_expr})",
    )


def _merge_spans(spans: DataFrame, parent_span_expr: str) -> DataFrame:
    """Roll up consecutive spans to a coarser granularity. Spans without a pickup have no peak."""
    keys = ["longer", "taxi_type"]
    levels = with_columns(
        with_columns(spans, longer=parent_span_expr),
        level=f"sum(change) {over(keys, 'span')} - change + peak",
    )
    earliest_peak_expr = (
        "min(struct(-level AS depth, peak_at)) FILTER (WHERE trips > 0)"
    )
    return aggregate(
        levels,
        keys,
        trips="sum(trips)",
        change="sum(change)",
        peak=f"-({earliest_peak_expr}).depth",
        peak_at=f"({earliest_peak_expr}).peak_at",
        moment="min(moment)",
    ).withColumnRenamed("longer", "span")
