"""Dashboard tables, organized into report groups that share scans of the fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flagfall.operators.aggregates import filter_min_support
from flagfall.operators.joins import lookup_zone
from flagfall.operators.ordering import sort_report, top_k
from flagfall.operators.quantiles import QuantileMethod
from flagfall.operators.sizing import checkpoint_df
from flagfall.reports import earnings, migration, pricing, revenue, speed
from flagfall.reports.earnings import (
    FLEET,
    FLEET_AND_DAY_TYPE,
    FLEET_AND_ZONE,
    HOUR,
    HOUR_AND_ZONE,
    MEDIAN_PER_HOUR_COL,
    MEDIAN_PER_MILE_COL,
    WEEKDAY_AND_HOUR,
    ZONE,
)
from flagfall.reports.migration import YELLOW_TO_GREEN, Migration

# Takes the fact table, the zone lookup table and the quantile method.
ReportGroupBuilder = Callable[[DataFrame, DataFrame, QuantileMethod], list[DataFrame]]


def _build_revenue_reports(
    fact: DataFrame, zones: DataFrame, method: QuantileMethod
) -> list[DataFrame]:
    daily_totals = checkpoint_df(revenue.aggregate_daily_totals(fact, zones))
    rollup_keys = (revenue.WEEKLY_KEYS, revenue.MONTHLY_KEYS)
    return [
        sort_report(revenue.round_totals(daily_totals), revenue.DAILY_ORDER),
        *(
            sort_report(revenue.roll_up_days(daily_totals, keys), keys)
            for keys in rollup_keys
        ),
    ]


def _build_hourly_rate_reports(
    fact: DataFrame, zones: DataFrame, method: QuantileMethod
) -> list[DataFrame]:
    groupings = (HOUR_AND_ZONE, ZONE, WEEKDAY_AND_HOUR, HOUR, FLEET, FLEET_AND_DAY_TYPE)
    by_hour_zone, by_zone, by_weekday_hour, by_hour, by_fleet, by_fleet_day_type = (
        earnings.compute_hourly_rates(
            lookup_zone(fact, zones, ["zone"]), method, *groupings
        )
    )
    return [
        top_k(
            by_hour_zone, MEDIAN_PER_HOUR_COL, earnings.TOP_ZONE_HOURS, HOUR_AND_ZONE
        ),
        top_k(
            filter_min_support(by_zone),
            MEDIAN_PER_HOUR_COL,
            earnings.TOP_ZONES_PER_HOUR,
            ZONE,
        ),
        sort_report(earnings.format_heatmap(by_weekday_hour), WEEKDAY_AND_HOUR),
        sort_report(by_hour, HOUR),
        by_fleet,
        by_fleet_day_type,
    ]


def _build_per_mile_reports(
    fact: DataFrame, zones: DataFrame, method: QuantileMethod
) -> list[DataFrame]:
    trips = lookup_zone(fact, zones, ["zone"])
    by_fleet_zone, by_fleet, by_hour = earnings.compute_per_mile_rates(
        trips, method, FLEET_AND_ZONE, FLEET, HOUR
    )
    prices = by_hour.selectExpr(
        *HOUR,
        "trips_count AS pickup_count",
        f"{MEDIAN_PER_MILE_COL} AS median_price_per_mile",
    )
    top_zones = top_k(
        by_fleet_zone, MEDIAN_PER_MILE_COL, earnings.TOP_ZONES_PER_MILE, FLEET_AND_ZONE
    )
    return [top_zones, by_fleet, sort_report(prices, HOUR)]


def get_report_groups(
    migration_spec: Migration = YELLOW_TO_GREEN,
) -> dict[tuple[str, ...], ReportGroupBuilder]:
    """Map each group's table names, in output order, to its builder. Slow groups come first."""
    return {
        (
            "top_zone_hours",
            "top_zones_per_hour",
            "earnings_heatmap",
            "earnings_by_hour",
            "fleet_revenue_per_hour",
            "weekday_vs_weekend",
        ): _build_hourly_rate_reports,
        (
            "top_zones_per_mile",
            "fleet_revenue_per_mile",
            "price_demand_by_hour",
        ): _build_per_mile_reports,
        ("price_demand_by_borough",): lambda f, z, m: [
            pricing.price_demand_by_borough(f, z, m)
        ],
        ("speed_by_borough",): lambda f, z, m: [speed.speed_by_borough(f, z, m)],
        ("duration_percentiles",): lambda f, z, m: [
            speed.duration_percentiles(f, z, method=m)
        ],
        ("tip_ratio_by_payment",): lambda f, z, m: [
            earnings.tip_ratio_by_payment(f, method=m)
        ],
        ("revenue_daily", "revenue_weekly", "revenue_monthly"): _build_revenue_reports,
        ("borough_demand",): lambda f, z, m: [speed.borough_demand(f, z)],
        ("fleet_migration",): lambda f, z, m: [
            migration.fleet_migration(f, migration_spec)
        ],
    }


TABLES = tuple(name for names in get_report_groups() for name in names)
