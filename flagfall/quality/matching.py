"""Match trips without a primary key to detect duplicates, refunds and restatements.

Identical rows are grouped and counted rather than joined, and the number of matches is the smaller
of the two counts. This avoids join explosion on heavily duplicated rows. A hash prefilter selects
candidate rows so that only those are shuffled in full. The final comparison uses the column values,
so hash collisions do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns
from flagfall.functions.money import money_total, or_zero
from flagfall.operators.aggregates import collect_pickup_dates
from flagfall.operators.cleaning import filter_loadable_trips
from flagfall.operators.joins import ROUTE
from flagfall.operators.sizing import Snapshot, create_snapshot
from flagfall.schemas import RAW_TRIPS_SCHEMA
from flagfall.sources.trip_source import RawTripsInput, as_trip_source

# Columns that match a refund to its original charge, along with the absolute total amount.
REFUND_KEYS = ("taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE)

_PICKUP_DATE_EXPR = "date(pickup_datetime) AS pickup_date"


def repeated_trips(raw: DataFrame) -> DataFrame:
    """Count exact duplicates per day and fleet. A high count suggests a file was staged twice."""
    hashed_df = _hashed(filter_loadable_trips(raw), RAW_TRIPS_SCHEMA.names)
    hash_counts = aggregate(
        hashed_df, [_PICKUP_DATE_EXPR, "taxi_type", "row_hash"], trips="count(*)"
    )
    # Collapse rows with a unique hash into a single count per day and fleet.
    duplicate_hash_expr = "if(trips > 1, row_hash, NULL) AS row_hash"
    counts = create_snapshot(
        aggregate(
            hash_counts,
            ["pickup_date", "taxi_type", duplicate_hash_expr],
            trips="sum(trips)",
        )
    )
    duplicates = aggregate(
        _prefilter_by_hash(hashed_df, counts),
        RAW_TRIPS_SCHEMA.names,
        surplus="count(*) - 1",
    )
    duplicates = duplicates.selectExpr(
        _PICKUP_DATE_EXPR, "taxi_type", "surplus", "total_amount"
    )
    return aggregate(
        counts.rows.unionByName(duplicates, allowMissingColumns=True),
        ["pickup_date", "taxi_type"],
        row_count="sum(trips)",
        distinct_rows="sum(trips) - coalesce(sum(surplus), 0)",
        surplus_rows="coalesce(sum(surplus), 0)",
        max_copies="coalesce(max(surplus), 0) + 1",
        surplus_revenue=money_total(f"surplus * {or_zero('total_amount')}"),
    )


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match refunds one-to-one to charges; total matched and unmatched refunds per day and fleet."""
    billed_trips = filter_loadable_trips(raw).filter(f"{or_zero('total_amount')} != 0")
    hashed_df = _hashed(billed_trips, [*REFUND_KEYS, "abs(total_amount)"])
    refund_hashes = create_snapshot(
        hashed_df.filter("total_amount < 0").select("row_hash").distinct()
    )
    transaction_counts = aggregate(
        _prefilter_by_hash(hashed_df, refund_hashes),
        [*REFUND_KEYS, "abs(total_amount) AS amount"],
        negative="count_if(total_amount < 0)",
        positive="count_if(total_amount > 0)",
    )
    return aggregate(
        with_columns(
            transaction_counts.filter("negative > 0"), pairs="least(negative, positive)"
        ),
        [_PICKUP_DATE_EXPR, "taxi_type"],
        refunds="sum(negative)",
        matched_refunds="sum(pairs)",
        unmatched_refunds="sum(negative - pairs)",
        matched_amount=money_total("pairs * amount"),
        unmatched_amount=money_total("(negative - pairs) * amount"),
    )


def restatement_diff(raw: RawTripsInput, delivery: DataFrame) -> DataFrame:
    """Diff a corrected delivery against the source for each date in the delivery.

    A corrected trip shows as one removed and one added row. Other dates are not compared.
    """
    new_df = filter_loadable_trips(delivery)
    old_df = as_trip_source(raw).read_dates(collect_pickup_dates(new_df))
    combined_df = with_columns(old_df, is_new="false").unionByName(
        with_columns(new_df, is_new="true")
    )
    row_counts = aggregate(
        combined_df,
        RAW_TRIPS_SCHEMA.names,
        old="count_if(NOT is_new)",
        new="count_if(is_new)",
    )
    return aggregate(
        row_counts,
        [_PICKUP_DATE_EXPR],
        old_rows="sum(old)",
        new_rows="sum(new)",
        unchanged_rows="sum(least(old, new))",
        removed_rows="sum(greatest(old - new, 0))",
        added_rows="sum(greatest(new - old, 0))",
        revenue_change=money_total(f"(new - old) * {or_zero('total_amount')}"),
    )


def _hashed(trips: DataFrame, values: Sequence[str]) -> DataFrame:
    return with_columns(trips, row_hash=f"xxhash64({', '.join(values)})")


def _prefilter_by_hash(hashed_df: DataFrame, candidate_hashes: Snapshot) -> DataFrame:
    """Semi-join on the candidate hashes, or return all rows if that would need a full shuffle."""
    if not candidate_hashes.is_small:
        return hashed_df
    return hashed_df.join(
        candidate_hashes.join_side.select("row_hash"), "row_hash", "left_semi"
    )
