"""Mergeable, bounded-size aggregates: counts, sums and approximate sketches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns
from flagfall.functions.money import deterministic_sum

# Roughly the square root of the number of tasks in a very large scan.
MERGE_BUCKETS = 1024

# The rank error of a quantile sketch is about 3 / k, and its size is about 24 * k bytes.
QUANTILE_K = 1024


class MergeableAggregate(NamedTuple):
    """SQL expressions to build and merge partial aggregates. ``{}`` in ``merge`` is the column."""

    build: str
    merge: str


ROW_COUNT = MergeableAggregate("count(*)", "coalesce(sum({}), 0)")


def amount_sum(amount: str) -> MergeableAggregate:
    """Return an exact sum aggregate that can be computed alongside the sketches."""
    return MergeableAggregate(deterministic_sum(amount), deterministic_sum("{0}"))


def quantile_sketch(value: str, k: int = QUANTILE_K) -> MergeableAggregate:
    """Define a KLL sketch (Karnin, Lang and Liberty, 2016). Query it with :func:`sketch_quantile`."""
    return MergeableAggregate(
        f"kll_sketch_agg_double(double({value}), {k})",
        f"kll_merge_agg_double({{}}, {k})",
    )


def sketch_quantile(sketch: str, rank: float) -> str:
    """Return SQL for the approximate quantile at ``rank``, which is null for an empty sketch."""
    estimate = f"kll_sketch_get_quantile_double({sketch}, {rank}D)"
    return f"if(kll_sketch_get_n_double({sketch}) > 0, {estimate}, NULL)"


def distinct_sketch(item: str, log_size: int) -> MergeableAggregate:
    """Define a HyperLogLog sketch with a relative error of about ``2 ** (-log_size / 2)``."""
    return MergeableAggregate(
        f"hll_sketch_agg({item}, {log_size})", "hll_union_agg({})"
    )


def set_sketch(item: str, log_size: int) -> MergeableAggregate:
    """Define a theta sketch, which supports intersection and is exact up to ``2 ** log_size`` items."""
    return MergeableAggregate(
        f"theta_sketch_agg({item}, {log_size})", f"theta_union_agg({{}}, {log_size})"
    )


def frequent_items_sketch(item: str, max_items: int) -> MergeableAggregate:
    """Define a Misra-Gries sketch with a count error of at most ``3.5 / max_items`` of all rows."""
    return MergeableAggregate(
        f"approx_top_k_accumulate({item}, {max_items})",
        f"approx_top_k_combine({{}}, {max_items})",
    )


def aggregate_sketches(
    df: DataFrame, keys: Sequence[str], /, **aggs: MergeableAggregate
) -> DataFrame:
    """Compute the named aggregates, returning one row per group.

    Every task emits one sketch per group. Merging in two stages avoids skew, where a few huge
    groups would shuffle the sketches from all tasks to a single reducer.
    """
    salted_df = with_columns(df, _lane=f"pmod(spark_partition_id(), {MERGE_BUCKETS})")
    partial_df = aggregate(
        salted_df, [*keys, "_lane"], **{name: agg.build for name, agg in aggs.items()}
    )
    return merge(partial_df, keys, **aggs)


def merge(
    df: DataFrame, keys: Sequence[str], /, **aggs: MergeableAggregate
) -> DataFrame:
    """Merge the partial aggregates in the named columns, grouping by ``keys``."""
    return aggregate(
        df, keys, **{name: agg.merge.format(name) for name, agg in aggs.items()}
    )
