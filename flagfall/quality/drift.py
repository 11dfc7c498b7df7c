"""Detect data drift that row-level rules miss, such as distances switching to kilometres."""

from pyspark.sql import DataFrame

from flagfall.functions.expressions import (
    aggregate,
    with_columns,
    literal,
    over,
    stack_expr,
)
from flagfall.functions.measures import DURATIONS
from flagfall.operators.joins import join_on_keys
from flagfall.operators.selection import monotonic_bin_expr
from flagfall.operators.sizing import checkpoint_df, create_snapshot

BASELINE_DAYS = 7

MEASURES = {
    "trip_distance": "trip_distance",
    "total_amount": "total_amount",
    "duration": f"double({DURATIONS['duration_seconds']})",
}

_GROUP_KEYS = ["pickup_date", "taxi_type", "measure"]


def monitor_daily_drift(
    fact: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare each fleet's daily volume and measure distributions against a trailing baseline.

    ``drift`` is the exact Kolmogorov-Smirnov distance. Trips are first reduced to value counts.
    Cumulative sums are computed within ordered bins, and only each bin's two extremes are compared
    across a whole day. Without a baseline, ``volume_ratio`` and ``drift`` are null.
    """
    unpivot_expr = stack_expr(
        ["measure", "value"], [(literal(name), expr) for name, expr in MEASURES.items()]
    )
    unpivoted_df = fact.selectExpr("pickup_date", "taxi_type", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    counts_df = checkpoint_df(
        aggregate(unpivoted_df, [*_GROUP_KEYS, "value"], trips="count(*)")
    )

    def aggregate_with_baseline(
        df: DataFrame, keys: list[str], **aggs: str
    ) -> DataFrame:
        exploded_df = with_columns(df, age=f"explode(sequence(0, {baseline_days}))")
        return aggregate(
            with_columns(exploded_df, pickup_date="date_add(pickup_date, age)"),
            [*_GROUP_KEYS, *keys],
            **aggs,
        )

    day_count = "sum(if(age = 0, trips, 0))"
    baseline_count = "sum(if(age > 0, trips, 0))"
    totals_df = aggregate_with_baseline(
        aggregate(counts_df, _GROUP_KEYS, trips="sum(trips)"),
        [],
        day_values=day_count,
        baseline_values=baseline_count,
        baseline_days="int(count_if(age > 0))",
    )
    sample_sizes = create_snapshot(totals_df.filter("day_values > 0"))
    freq_df = aggregate_with_baseline(
        counts_df, ["value"], day=day_count, base=baseline_count
    )
    freq_df = with_columns(
        join_on_keys(freq_df, sample_sizes.join_side, _GROUP_KEYS),
        bin=monotonic_bin_expr("value"),
    )

    bin_window = over([*sample_sizes.rows.columns, "bin"], "value")
    cumulative_df = with_columns(
        freq_df,
        so_far=f"struct(sum(day) {bin_window} AS day, sum(base) {bin_window} AS base)",
    )
    cdf_diff = _cdf_diff_expr("so_far.day", "so_far.base")
    bins_df = aggregate(
        cumulative_df,
        [*sample_sizes.rows.columns, "bin"],
        day="sum(day)",
        base="sum(base)",
        ahead=f"max_by(so_far, {cdf_diff})",
        behind=f"min_by(so_far, {cdf_diff})",
    )
    bin_offsets = {
        col: f"sum({col}) {over(_GROUP_KEYS, 'bin')} - {col}" for col in ("day", "base")
    }
    max_diff, min_diff = (
        _cdf_diff_expr(
            f"{bin_offsets['day']} + {extremum}.day",
            f"{bin_offsets['base']} + {extremum}.base",
        )
        for extremum in ("ahead", "behind")
    )
    return aggregate(
        with_columns(bins_df, gap=f"greatest(abs({max_diff}), abs({min_diff}))"),
        sample_sizes.rows.columns,
        volume_ratio="day_values / try_divide(baseline_values, baseline_days)",
        drift="max(gap)",
    )


def _cdf_diff_expr(day_count: str, baseline_count: str) -> str:
    return f"({day_count}) / day_values - try_divide({baseline_count}, baseline_values)"
