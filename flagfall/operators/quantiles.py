"""Medians and other quantiles for groups of any size.

Null and NaN values are included in row counts but excluded from ranking. An ``"exact"`` quantile
at level p is the value at position p(n - 1) in sorted order, with linear interpolation. It takes
two scans, the first of which runs eagerly. An ``"approx"`` quantile takes a single scan and
returns a value whose rank is within about 0.3% of that position.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns, alias_exprs, over
from flagfall.operators import sketches
from flagfall.operators.selection import (
    Quantile,
    QuantileRequest,
    interpolated_quantile_expr,
    select_quantiles,
)
from flagfall.operators.sizing import checkpoint_df

QuantileMethod = Literal["exact", "approx"]


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *,
    count: str = "trips_count",
    sums: Mapping[str, str] | None = None,
    method: QuantileMethod = "exact",
) -> DataFrame:
    """Group by ``keys`` and compute the requested quantiles, the row count and any named sums."""
    return _run_quantile_request(
        df, QuantileRequest([keys], quantiles, count, sums or {}), method
    )


def compute_quantiles_by_groupings(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    quantiles: Mapping[str, Quantile],
    method: QuantileMethod = "exact",
) -> list[DataFrame]:
    """Return the :func:`compute_quantiles` result for each grouping, sharing the input scans."""
    request = QuantileRequest(groupings, quantiles)
    result = _run_quantile_request(df, request, method)
    if not request.has_several_groupings:
        return [result]
    result = checkpoint_df(result)
    return [
        result.filter(f"_grouping = {grouping_id}").select(
            *keys, *quantiles, request.count
        )
        for grouping_id, keys in enumerate(groupings)
    ]


def compute_weighted_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile], weight: str
) -> DataFrame:
    """Compute exact weighted quantiles, where each row represents ``weight`` identical trips."""
    return select_quantiles(df, QuantileRequest([keys], quantiles), weight)


def median_of_ratio(
    df: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    method: QuantileMethod = "exact",
    name: str = "median_ratio",
) -> DataFrame:
    """Compute the median row-level ratio per group, which is robust to outliers."""
    return compute_quantiles(
        df,
        keys,
        {name: Quantile(f"try_divide({numerator}, {denominator})")},
        method=method,
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[float],
    method: QuantileMethod = "exact",
    discrete: bool = False,
) -> DataFrame:
    """Compute several quantiles of one column with shared scans, named like ``minutes_p90``.

    Set ``discrete`` if the column has low cardinality per group; exact quantiles then take one scan.
    """
    quantiles = {
        quantile_column_name(value_col, level): Quantile(value_col, level)
        for level in levels
    }
    return _run_quantile_request(
        df, QuantileRequest([keys], quantiles, discrete=discrete), method
    )


def quantile_column_name(value_col: str, level: float) -> str:
    """Return the column name for a quantile level, such as ``minutes_p50`` or ``minutes_p99_9``."""
    return f"{value_col}_p{level * 100:g}".replace(".", "_")


def compute_histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str,
    levels: Mapping[str, float],
    **aggs: str,
) -> DataFrame:
    """Compute exact quantiles and other aggregates from a histogram of value counts.

    This takes one pass but sorts each group's rows in a single task, so it is only suitable for
    values with a small, known range, such as the seconds in an hour.
    """
    ranked = with_columns(
        histogram,
        _n=f"sum(if({value_col} IS NULL, 0, {weight})) {over(keys)}",
        _rank=f"sum({weight}) {over(keys, f'{value_col} NULLS LAST')} - {weight}",
    )
    quantile_aggs = {
        name: interpolated_quantile_expr(f"double({value_col})", level)
        for name, level in levels.items()
    }
    return aggregate(ranked, keys, **aggs, **quantile_aggs)


def _run_quantile_request(
    df: DataFrame, request: QuantileRequest, method: QuantileMethod
) -> DataFrame:
    if method == "exact":
        return select_quantiles(df, request)
    if method == "approx":
        return _compute_approx_quantiles(df, request)
    raise ValueError(f"Unknown quantile method {method!r}")


def _compute_approx_quantiles(df: DataFrame, request: QuantileRequest) -> DataFrame:
    series_cols = {
        expr: f"_series{series_id}" for expr, series_id in request.series.items()
    }
    sketch_aggs = {
        **{column: sketches.quantile_sketch(column) for column in series_cols.values()},
        **{name: sketches.amount_sum(amount) for name, amount in request.sums.items()},
        request.count: sketches.ROW_COUNT,
    }
    values = with_columns(df, **{column: expr for expr, column in series_cols.items()})
    aggregated = sketches.aggregate_sketches(values, request.columns, **sketch_aggs)
    if request.has_several_groupings:
        aggregated = sketches.merge(
            request.regroup(aggregated), request.keys, **sketch_aggs
        )
    estimates = {
        name: sketches.sketch_quantile(series_cols[expr], level)
        for name, (expr, level) in request.wanted.items()
    }
    return aggregated.selectExpr(
        *request.keys, *alias_exprs(estimates), request.count, *request.sums
    )
