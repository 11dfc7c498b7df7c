"""Sketch-based counts of distinct trip signatures and frequent routes."""

import math

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns, literal, alias_exprs
from flagfall.operators.joins import SIGNATURE_KEYS
from flagfall.operators.sketches import (
    ROW_COUNT,
    distinct_sketch,
    frequent_items_sketch,
    set_sketch,
    aggregate_sketches,
)
from flagfall.reports.migration import (
    YELLOW_TO_GREEN,
    Migration,
    filter_trips_with_signature,
)

# Sentinel trip_month for each fleet's rollup row across all months.
ALL_MONTHS = 0

_SIGNATURE_HASH = f"xxhash64({', '.join(SIGNATURE_KEYS)})"


def approx_signature_counts(fact: DataFrame, log_size: int = 16) -> DataFrame:
    """Estimate distinct signatures per fleet, by month and overall, with about 0.5% error."""
    keys = ["taxi_type", "trip_month"]
    hll_sketch = distinct_sketch("signature", log_size)
    trips = with_columns(filter_trips_with_signature(fact), signature=_SIGNATURE_HASH)
    monthly_sketches = aggregate_sketches(
        trips, keys, trips=ROW_COUNT, sketch=hll_sketch
    )
    return aggregate(
        with_columns(
            monthly_sketches, trip_month=f"explode(array(trip_month, {ALL_MONTHS}))"
        ),
        keys,
        trips_count="sum(trips)",
        signatures=f"hll_sketch_estimate({hll_sketch.merge.format('sketch')})",
    )


def approx_fleet_migration(
    fact: DataFrame, migration: Migration = YELLOW_TO_GREEN, log_size: int = 18
) -> DataFrame:
    """Estimate fleet migration counts by intersecting per-cohort Theta sketches."""
    cohorts = migration.cohorts
    hash_exprs = {
        name: f"if({cond}, {_SIGNATURE_HASH}, NULL)" for name, cond in cohorts.items()
    }
    sketches = aggregate_sketches(
        with_columns(migration.trips(fact), **hash_exprs),
        [],
        **{name: set_sketch(name, log_size) for name in cohorts},
    )
    set_exprs = {
        "yellow_signatures_january": "before",
        "also_seen_in_green_july": "theta_intersection(before, moved)",
        "also_seen_in_yellow_july": "theta_intersection(before, stayed)",
        "likely_migrated_to_green": "theta_difference(theta_intersection(before, moved), stayed)",
    }
    return sketches.selectExpr(
        *alias_exprs(
            {name: f"theta_sketch_estimate({expr})" for name, expr in set_exprs.items()}
        )
    )


def approx_busiest_routes(fact: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes estimated to account for at least ``min_share`` of all trips, busiest first.

    Counts are never underestimated, so there are no false negatives. The overestimate is at most
    10% of ``min_share``, so each returned route's true share is at least 90% of ``min_share``.
    """
    max_items = math.ceil(35 / min_share)
    trips = with_columns(
        fact,
        route="concat(pickup_location_id, ' ', dropoff_location_id)",
        # Group by a constant so empty input yields no rows. A global merge would produce an
        # empty sketch, which cannot be read.
        everything="true",
    )
    summary = aggregate_sketches(
        trips,
        ["everything"],
        total_trips=ROW_COUNT,
        sketch=frequent_items_sketch("route", max_items),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    return (
        summary.selectExpr("total_trips", top_k_expr)
        .filter(f"count / total_trips >= {literal(min_share)}")
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) AS pickup_location_id",
            "bigint(split_part(item, ' ', 2)) AS dropoff_location_id",
            "count AS estimated_trips",
            "total_trips",
        )
    )
