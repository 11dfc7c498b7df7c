"""Exact quantiles for groups of any size, using histogram-based selection instead of a full sort.

Spark's ``percentile`` buffers all distinct values of a group in the memory of one task, which
fails when the trips are heavily skewed towards one fleet. Instead:

1. The first scan builds a histogram per group with a bounded number of ordered bins. Cumulative
   counts identify the bins that contain the target ranks.
2. A second scan keeps only the values in those bins, typically about 1%. Bins whose values are
   all equal are skipped.
3. While any target bin is too large for one task, the candidate values are split into finer bins.
4. The remaining candidates are sorted, and the values at the target ranks are selected.

The internal columns are ``_series`` (the ID of the expression a ``_value`` came from), ``_weight``
(the number of rows it represents) and ``_n`` (the number of ranked values in the group). A ``_bin``
holds ``_size`` values in ``_entries`` rows, ranging from ``_low`` to ``_high``, and ``_start`` is
the 0-based rank of its first value.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from flagfall.functions.expressions import (
    aggregate,
    any_of,
    with_columns,
    literal,
    alias_exprs,
    is_in,
    over,
)
from flagfall.functions.money import deterministic_sum
from flagfall.operators.joins import join_on_keys, join_snapshot
from flagfall.operators.sizing import Snapshot, checkpoint_df, create_snapshot

BINS = 1024

# Bins larger than MAX_UNMERGED_ROWS have their duplicate values merged before sorting. Bins larger
# than MAX_SORTED_ROWS are split.
MAX_UNMERGED_ROWS = 20_000
MAX_SORTED_ROWS = 1_000_000


def monotonic_bin_expr(value: str) -> str:
    """Build an order-preserving expression that maps any double to a bin in -BINS..BINS.

    Resolution is finest for magnitudes of 0.01 to 10,000. Each operation is correctly rounded, so
    floating-point error never breaks monotonicity.
    """
    return f"signum({value}) * ({BINS} - ceil({BINS} / (1 + sqrt(abs({value}) / 16))))"


_MISSING_BIN = BINS + 1
_INITIAL_BIN_EXPR = (
    f"coalesce(int(nanvl({monotonic_bin_expr('_value')}, NULL)), {_MISSING_BIN})"
)

# Splits a bin into equal-width sub-bins, which always separates its minimum and maximum.
_REFINED_BIN_EXPR = f"floor((_value - _low) / (_high - _low) * {BINS})"

_BIN_AGGS = {
    "_size": "sum(_weight)",
    "_entries": "count(*)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}
_BIN_MERGE_AGGS = {
    "_size": "sum(_size)",
    "_entries": "sum(_entries)",
    "_low": "min(_low)",
    "_high": "max(_high)",
}


class Quantile(NamedTuple):
    """A quantile of a SQL expression; defaults to the median."""

    value: str
    level: float = 0.5


@dataclass(frozen=True)
class QuantileRequest:
    """The quantiles, row count and sums to compute per group, for one or more groupings.

    Set ``discrete`` if values have low cardinality per group, such as whole seconds. They are
    then counted in a single scan, and the selection runs on those counts.
    """

    groupings: Sequence[Sequence[str]]
    wanted: Mapping[str, Quantile]
    count: str = "trips_count"
    sums: Mapping[str, str] = field(default_factory=dict)
    discrete: bool = False

    def __post_init__(self):
        if any(not 0 <= quantile.level <= 1 for quantile in self.wanted.values()):
            raise ValueError("Quantile levels must lie between 0 and 1")

    @property
    def columns(self) -> list[str]:
        """The distinct key columns across all groupings."""
        return list(
            dict.fromkeys(key for grouping in self.groupings for key in grouping)
        )

    @property
    def has_several_groupings(self) -> bool:
        """Whether partial results must be passed through :meth:`regroup`."""
        return len(self.groupings) > 1

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a result row."""
        return (
            [*self.columns, "_grouping"] if self.has_several_groupings else self.columns
        )

    @property
    def series(self) -> dict[str, int]:
        """The series ID of each distinct expression, so that its quantiles share computation."""
        exprs = dict.fromkeys(quantile.value for quantile in self.wanted.values())
        return {expr: series_id for series_id, expr in enumerate(exprs)}

    def regroup(self, df: DataFrame) -> DataFrame:
        """Replicate each row per ``_grouping``, nulling out unused keys as ``GROUPING SETS`` does."""

        def null_if_unused(key: str) -> str:
            grouping_ids = [i for i, keys in enumerate(self.groupings) if key in keys]
            return f"if({is_in('_grouping', grouping_ids)}, {key}, NULL)"

        exploded = with_columns(
            df, _grouping=f"explode(sequence(0, {len(self.groupings) - 1}))"
        )
        return with_columns(
            exploded, **{key: null_if_unused(key) for key in self.columns}
        )


def select_quantiles(
    df: DataFrame, request: QuantileRequest, weight: str = "1L"
) -> DataFrame:
    """Compute exact quantiles. The first scan runs eagerly, and the input must not change after it."""
    group_keys = [*request.keys, "_series"]
    total_cols = [request.count, *request.sums]
    values = _unpivot_values(df, request, weight)
    if request.discrete:
        values = checkpoint_df(_merged(values, request.sums))
    bins = _filter_target_bins(_build_initial_bins(values, request), request)
    if request.has_several_groupings:
        values = request.regroup(values)

    candidates = _join_values_to_bins(values, bins, group_keys)
    while bins.figures["largest"] > MAX_SORTED_ROWS:
        candidates = checkpoint_df(_merged(candidates))
        constant_bins = bins.rows.filter("_low = _high")
        bins = _filter_target_bins(
            constant_bins.unionByName(_refine_bins(candidates, group_keys, total_cols)),
            request,
        )
        candidates = _join_values_to_bins(candidates, bins, group_keys)
    if bins.figures["largest"] > MAX_UNMERGED_ROWS:
        candidates = _merged(candidates)

    # Add a zero-weight row for each bin's minimum, which fully represents a bin of equal values.
    points = with_columns(bins.rows, _value="_low", _weight="0L")
    if bins.figures["largest"]:
        points = points.unionByName(candidates)
    if request.keys:
        points = points.repartition(*request.keys)
    ranked = with_columns(
        points,
        _rank=f"_start + sum(_weight) {over([*group_keys, '_start'], '_value')} - _weight",
    )
    quantile_aggs = {
        name: interpolated_quantile_expr(
            "_value", level, among=f"_series = {request.series[expr]}"
        )
        for name, (expr, level) in request.wanted.items()
    }
    return aggregate(
        ranked,
        request.keys,
        **quantile_aggs,
        **{name: f"max({name})" for name in total_cols},
    )


def interpolated_quantile_expr(value: str, level: float, among: str = "true") -> str:
    """Build an aggregate expression that interpolates a quantile over the rows matching ``among``.

    Each row needs ``_rank`` (the first rank of its value) and ``_n`` (the number of ranked values).
    """
    position = _quantile_position_expr(level)
    lower = f"max(if({among} AND _rank <= floor({position}), {value}, NULL))"
    upper = f"max(if({among} AND _rank <= ceil({position}), {value}, NULL))"
    fraction = f"max(if({among}, {position} - floor({position}), NULL))"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def _quantile_position_expr(level: float) -> str:
    return f"((_n - 1) * {literal(float(level))})"


def _unpivot_values(df: DataFrame, request: QuantileRequest, weight: str) -> DataFrame:
    """Unpivot the requested expressions to ``_series`` and ``_value``, and assign initial bins.

    Nulls become NaN, which sorts last and avoids a null check in the joins.
    """
    double_exprs = [
        f"coalesce(double({expr}), double('NaN'))" for expr in request.series
    ]
    if len(double_exprs) == 1:
        value_exprs = ["0 AS _series", f"{double_exprs[0]} AS _value"]
    else:
        value_exprs = [
            f"posexplode(array({', '.join(double_exprs)})) AS (_series, _value)"
        ]
    unpivoted = df.selectExpr(
        *request.columns,
        *alias_exprs({**request.sums, "_weight": weight}),
        *value_exprs,
    )
    return with_columns(unpivoted, _bin=_INITIAL_BIN_EXPR)


def _merged(values: DataFrame, sums: Collection[str] = ()) -> DataFrame:
    """Merge duplicate values into one weighted row each."""
    aggs = {
        "_weight": "sum(_weight)",
        **{name: deterministic_sum(name) for name in sums},
    }
    group_keys = [name for name in values.columns if name not in aggs]
    return aggregate(values, group_keys, **aggs)


def _build_initial_bins(values: DataFrame, request: QuantileRequest) -> DataFrame:
    sums = {name: deterministic_sum(name) for name in request.sums}
    bins = aggregate(values, [*request.columns, "_series", "_bin"], **_BIN_AGGS, **sums)
    group_keys = [*request.keys, "_series"]
    if request.has_several_groupings:
        bins = aggregate(
            request.regroup(bins), [*group_keys, "_bin"], **_BIN_MERGE_AGGS, **sums
        )
    return with_columns(
        bins,
        _n=f"sum(if(_bin = {_MISSING_BIN}, 0, _size)) {over(group_keys)}",
        _start=f"sum(_size) {over(group_keys, '_bin')} - _size",
        **{request.count: f"sum(_size) {over(group_keys)}"},
        **{name: deterministic_sum(name, over(group_keys)) for name in request.sums},
    )


def _refine_bins(
    candidates: DataFrame, group_keys: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    parent_keys = [*group_keys, "_bin", "_start"]
    sub_bins = aggregate(
        candidates,
        [*parent_keys, "_n", *total_cols, f"{_REFINED_BIN_EXPR} AS _part"],
        **_BIN_AGGS,
    )
    start_rank = f"_start + sum(_size) {over(parent_keys, '_part')} - _size"
    return with_columns(sub_bins, _start=start_rank).drop("_part")


def _filter_target_bins(bins: DataFrame, request: QuantileRequest) -> Snapshot:
    """Keep bins that contain a target rank, plus the single bin of any group with only missing values."""
    rank_conditions = [
        f"_series = {request.series[expr]} AND ceil({_quantile_position_expr(level)}) >= _start"
        f" AND floor({_quantile_position_expr(level)}) < _start + _size"
        for expr, level in request.wanted.values()
    ]
    target_bins = bins.filter(any_of("_n = 0", *rank_conditions))
    return create_snapshot(
        target_bins, largest="coalesce(max(if(_low < _high, _entries, 0)), 0)"
    )


def _join_values_to_bins(
    values: DataFrame, bins: Snapshot, group_keys: Sequence[str]
) -> DataFrame:
    """Return the values that fall in a non-constant target bin, joined with that bin's statistics."""
    projected = values.select(*group_keys, "_bin", "_value", "_weight")
    if not bins.is_small:
        # Merge duplicate values first, since they would all hash to the same salt.
        projected = _merged(projected)
    non_constant_bins = replace(bins, rows=bins.rows.filter("_low < _high"))
    joined = join_snapshot(
        projected, non_constant_bins, [*group_keys, "_bin"], "_value", join=join_on_keys
    )
    return joined.filter("_value >= _low AND _value <= _high")
