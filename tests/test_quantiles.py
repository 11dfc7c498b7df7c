"""Compare exact quantiles with NumPy on every size-dependent code path."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.functions.expressions import aggregate, with_columns
from flagfall.operators import selection, sizing
from flagfall.operators.quantiles import (
    Quantile,
    group_quantiles,
    compute_histogram_quantiles,
    compute_quantiles,
    compute_quantiles_by_groupings,
    compute_weighted_quantiles,
)
from tests.builders import collect_as_dict, collect_rows
from tests.comparison import assert_within_rank_error, assert_same_rows

QUANTILE_LEVELS = (0, 0.25, 0.5, 0.99, 1)
MEDIAN = {"median": Quantile("x")}


def make_groups_df(spark, groups):
    keys = [key for key, values in groups.items() for _ in values]
    values = [value for values in groups.values() for value in values]
    table = pa.table(
        {"k": pa.array(keys, pa.string()), "x": pa.array(values, pa.float64())}
    )
    return spark.createDataFrame(table)


def assert_exact_quantiles(spark, groups):
    rows = group_quantiles(
        make_groups_df(spark, groups), ["k"], "x", QUANTILE_LEVELS
    ).collect()
    assert len(rows) == len(groups)
    for key, *actual_quantiles, count in rows:
        assert count == len(groups[key])
        sorted_values = np.sort(groups[key])
        for level, value in zip(QUANTILE_LEVELS, actual_quantiles, strict=True):
            rank = level * (count - 1)
            tolerance = 1e-15 * max(
                abs(sorted_values[math.floor(rank)]),
                abs(sorted_values[math.ceil(rank)]),
            )
            assert abs(value - np.quantile(sorted_values, level)) <= tolerance


@pytest.fixture(scope="module")
def hard_groups():
    rng = np.random.default_rng(11)
    return {
        "spread": rng.lognormal(4, 1, 5001),
        "crowded": 100 + rng.random(4000) * 1e-9,
        "tied": np.concatenate([np.zeros(3000), rng.normal(size=2000)]),
        "vast": rng.choice([-1, 1], 600) * 10 ** rng.uniform(-30, 30, 600),
        "two apart": [1.0, 1e6],
        None: [-7.5],
    }


def test_edge_case_distributions_match_numpy(spark, hard_groups):
    assert_exact_quantiles(spark, hard_groups)


def test_bins_too_large_for_a_task_are_refined(spark, hard_groups, monkeypatch):
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 3)
    assert_exact_quantiles(spark, hard_groups)


def test_equal_values_are_merged_before_a_large_sort(spark, hard_groups, monkeypatch):
    monkeypatch.setattr(selection, "MAX_UNMERGED_ROWS", 3)
    assert_exact_quantiles(
        spark, {**hard_groups, "copies": [50.0] * 99 + [50.001] * 99 + [50.002] * 2}
    )


def test_bins_above_broadcast_threshold_are_shuffled(spark, hard_groups, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    assert_exact_quantiles(spark, hard_groups)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab", max_size=3),
        st.lists(
            st.floats(-1e15, 1e15, allow_subnormal=False), min_size=1, max_size=30
        ),
        min_size=3,
    )
)
def test_arbitrary_groups_match_numpy(spark, groups):
    assert_exact_quantiles(spark, groups)


@pytest.mark.parametrize("method", ["exact", "approx"])
def test_null_and_nan_are_counted_but_excluded_from_quantiles(spark, method):
    groups = {"some": [None, 1.0, math.nan, 2.0, math.inf], "none": [None, math.nan]}
    result_df = compute_quantiles(
        make_groups_df(spark, groups), ["k"], MEDIAN, sums={"ones": "1"}, method=method
    )
    assert sorted(collect_rows(result_df)) == [
        ("none", None, 2, 2.0),
        ("some", 2.0, 5, 5.0),
    ]


def test_multiple_expressions_without_grouping_keys(spark):
    quantiles = {**MEDIAN, "top_square": Quantile("x * x", 1)}
    df = make_groups_df(spark, {"a": [1, 2], "b": [3, -4]})
    assert collect_rows(compute_quantiles(df, [], quantiles)) == [(1.5, 16, 4)]


def test_null_keys_do_not_collide_across_groupings_with_shared_scans(
    spark, hard_groups, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 500)
    df = with_columns(make_groups_df(spark, hard_groups), large="x > 100")
    groupings = [["k", "large"], ["k"], ["large"], []]
    for keys, result_df in zip(
        groupings, compute_quantiles_by_groupings(df, groupings, MEDIAN), strict=True
    ):
        expected_df = aggregate(df, keys, median="median(x)", trips_count="count(*)")
        assert_same_rows(result_df, expected_df)


def test_weights_are_treated_as_row_frequencies(spark):
    counts_df = spark.sql(
        "VALUES ('even', 1, 3000000000), ('even', 5, 2999999999), ('even', 9, 1),"
        " ('odd', 1, 1), ('odd', 2, 2), ('odd', NULL, 50) AS t(k, x, n)"
    )
    expected = {"even": 3.0, "odd": 2.0}
    assert (
        collect_as_dict(
            compute_weighted_quantiles(counts_df, ["k"], MEDIAN, "n"), "k", "median"
        )
        == expected
    )
    single_pass_df = compute_histogram_quantiles(
        counts_df, ["k"], "x", "n", {"median": 0.5}
    )
    assert collect_as_dict(single_pass_df, "k", "median") == expected


def test_approximate_quantiles_are_within_rank_error(spark, hard_groups):
    rows = group_quantiles(
        make_groups_df(spark, hard_groups), ["k"], "x", QUANTILE_LEVELS, "approx"
    ).collect()
    for key, *estimates, _ in rows:
        for level, estimate in zip(QUANTILE_LEVELS, estimates, strict=True):
            assert_within_rank_error(estimate, list(hard_groups[key]), level, 0.005)


def test_rejects_invalid_arguments(spark):
    df = make_groups_df(spark, {"a": [1.0]})
    with pytest.raises(ValueError, match="between 0 and 1"):
        group_quantiles(df, ["k"], "x", [50])
    with pytest.raises(ValueError, match="method"):
        compute_quantiles(df, ["k"], MEDIAN, method="guess")
