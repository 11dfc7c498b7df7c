"""Audits of the raw source that surface issues cleaning would mask."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.calendar import month_start
from flagfall.functions.codes import PAYMENTS, RATECODES, VENDORS
from flagfall.functions.expressions import (
    aggregate,
    any_of,
    with_columns,
    literal,
    is_in,
    stack_expr,
)
from flagfall.functions.money import BILLING_DISCREPANCY, to_cents
from flagfall.operators.cleaning import MIN_PICKUP_DATE, filter_loadable_trips
from flagfall.operators.fleets import FLEET_RENAMES, ColumnMappings
from flagfall.operators.frames import union_by_name
from flagfall.operators.joins import ROUTE
from flagfall.operators.sizing import broadcast_if_small
from flagfall.schemas import DOUBLE, LONG, RAW_TRIPS_SCHEMA

CODE_LISTS = {"vendor_id": VENDORS, "payment_type": PAYMENTS, "ratecode_id": RATECODES}


def audit_file_months(
    fleet_dfs: Mapping[str, DataFrame],
    renames: ColumnMappings = FLEET_RENAMES,
    min_date: date = MIN_PICKUP_DATE,
) -> DataFrame:
    """Count unloadable rows, out-of-month rows and missing days in each monthly file."""
    pickup_dfs = [
        df.withColumnsRenamed(dict(renames[fleet])).selectExpr(
            f"{literal(fleet)} AS taxi_type",
            "file_month",
            "date(pickup_datetime) AS day",
        )
        for fleet, df in fleet_dfs.items()
    ]
    is_loadable = f"day >= {literal(min_date)}"
    in_month = f"{is_loadable} AND {month_start('day')} = {month_start('file_month')}"
    daily_df = aggregate(
        union_by_name(pickup_dfs), ["taxi_type", "file_month", "day"], trips="count(*)"
    )

    def count_rows_where(condition: str) -> str:
        return f"sum(if({condition}, trips, 0))"

    return aggregate(
        daily_df,
        ["taxi_type", "file_month"],
        row_count="sum(trips)",
        null_pickups=count_rows_where("day IS NULL"),
        before_floor=count_rows_where(f"NOT {is_loadable}"),
        other_month=count_rows_where(f"{is_loadable} AND NOT ({in_month})"),
        in_month=count_rows_where(in_month),
        days_missing=f"int(dayofmonth(last_day(file_month)) - count_if({in_month}))",
    )


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Profile numeric columns per fleet: null, NaN, zero, negative and distinct counts, min and max.

    All statistics are derived from value frequencies computed in a single scan. Integers are cast
    only after counting, since distinct large values can round to the same double.
    """
    templates_by_type = {LONG: ("{}", "double(NULL)"), DOUBLE: ("bigint(NULL)", "{}")}
    stack_rows = [
        (
            str(index),
            *(
                template.format(field.name)
                for template in templates_by_type[field.dataType]
            ),
        )
        for index, field in enumerate(RAW_TRIPS_SCHEMA)
        if field.dataType in templates_by_type
    ]
    stack_cols = ["column_no", "whole", "fractional"]
    unpivoted_df = raw.selectExpr("taxi_type", stack_expr(stack_cols, stack_rows))
    counts_df = with_columns(
        aggregate(unpivoted_df, ["taxi_type", *stack_cols], copies="count(*)"),
        column_name=f"array({', '.join(map(literal, RAW_TRIPS_SCHEMA.names))})[column_no]",
        number="coalesce(double(whole), nanvl(fractional, NULL))",
    )
    return aggregate(
        counts_df,
        ["taxi_type", "column_name"],
        row_count="sum(copies)",
        null_count="sum(if(whole IS NULL AND fractional IS NULL, copies, 0))",
        nan_count="sum(if(isnan(fractional), copies, 0))",
        zero_count="sum(if(number = 0, copies, 0))",
        negative_count="sum(if(number < 0, copies, 0))",
        distinct_count="count(number)",
        min_value="min(number)",
        max_value="max(number)",
    )


def audit_unknown_codes(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Find codes that would load as ``Unknown`` and location IDs missing from the zone lookup."""
    trips_df = filter_loadable_trips(raw)
    for key in ROUTE:
        zone_ids_df = broadcast_if_small(
            zones.selectExpr(f"location_id AS known_{key}")
        )
        trips_df = trips_df.join(zone_ids_df, F.expr(f"{key} = known_{key}"), "left")
    unknown_conditions = {
        **{
            name: f"{is_in(name, codes)} IS NOT TRUE"
            for name, codes in CODE_LISTS.items()
        },
        **{key: f"known_{key} IS NULL" for key in ROUTE},
    }
    stack_rows = [
        (literal(name), name, condition)
        for name, condition in unknown_conditions.items()
    ]
    unpivoted_df = trips_df.filter(any_of(*unknown_conditions.values())).selectExpr(
        "pickup_datetime",
        stack_expr(["column_name", "raw_value", "is_unknown"], stack_rows),
    )
    return aggregate(
        unpivoted_df.filter("is_unknown"),
        ["column_name", "raw_value"],
        trips_count="count(*)",
        first_seen="date(min(pickup_datetime))",
        last_seen="date(max(pickup_datetime))",
    )


def audit_total_amount(raw: DataFrame) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per month, fleet and vendor code."""
    return aggregate(
        with_columns(
            filter_loadable_trips(raw),
            dollars=BILLING_DISCREPANCY,
            gap=to_cents("dollars"),
        ),
        [f"{month_start('date(pickup_datetime)')} AS month", "taxi_type", "vendor_id"],
        trips_count="count(*)",
        over_trips="count_if(gap > 0)",
        under_trips="count_if(gap < 0)",
        net_gap_cents="coalesce(sum(gap), 0)",
        max_gap_cents="coalesce(max(abs(gap)), 0)",
    )
