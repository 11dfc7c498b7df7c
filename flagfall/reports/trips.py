"""Trip enrichment and report filter coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flagfall.functions.calendar import CALENDAR_COLUMNS
from flagfall.functions.conditions import REPORT_FILTERS
from flagfall.functions.expressions import aggregate, literal, alias_exprs, stack_expr
from flagfall.functions.measures import RATIOS
from flagfall.functions.money import money_total, deterministic_sum
from flagfall.operators.columns import add_derived_columns
from flagfall.operators.joins import lookup_zone


def enrich_trips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich each trip with zone names, calendar fields, duration and earnings ratios."""
    return add_derived_columns(lookup_zone(fact, zones, ["zone", "borough"])).select(
        "taxi_type",
        "pickup_datetime",
        "pickup_zone",
        "pickup_borough",
        *CALENDAR_COLUMNS,
        "duration_seconds",
        *RATIOS,
    )


def report_filter_coverage(
    fact: DataFrame, filters: Mapping[str, str] = REPORT_FILTERS
) -> DataFrame:
    """Compute the trip count and revenue retained by each filter, per fleet, in a single scan."""
    flags = {
        f"in_{index}": condition for index, condition in enumerate(filters.values())
    }
    totals_by_flags_df = aggregate(
        fact,
        ["taxi_type", *alias_exprs(flags)],
        trips="count(*)",
        revenue=deterministic_sum("total_amount"),
    )
    unpivot_expr = stack_expr(
        ["filter_name", "kept"], zip(map(literal, filters), flags)
    )
    return aggregate(
        totals_by_flags_df.selectExpr("*", unpivot_expr),
        ["taxi_type", "filter_name"],
        total_trips="sum(trips)",
        kept_trips="sum(if(kept, trips, 0))",
        kept_revenue=money_total("if(kept, revenue, 0D)"),
    )
