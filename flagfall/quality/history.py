"""Quality rule results over time, for tracing when and where failures began."""

from pyspark.sql import DataFrame

from flagfall.functions.expressions import with_columns, over
from flagfall.functions.grades import FAIL_RATIO
from flagfall.quality.rules import (
    RULES,
    Rules,
    count_failures,
    evaluate_rules,
    with_check_status,
)


def quality_by_day_and_vendor(
    fact: DataFrame, rules: Rules = RULES, threshold: float = FAIL_RATIO
) -> DataFrame:
    """Evaluate every rule per pickup date and meter vendor."""
    trips_df = with_columns(fact, vendor="vendor_id")
    return evaluate_rules(trips_df, ["pickup_date", "vendor"], rules, threshold)


def quality_log_backfill(
    fact: DataFrame, rules: Rules = RULES, threshold: float = FAIL_RATIO
) -> DataFrame:
    """Reconstruct each rule's result after every daily load, with the date its status last changed.

    The fact table is scanned once. Running totals are computed over one row per rule and date.
    """
    cumulative_window = over(["check_name"], "loaded_through")
    daily_df = count_failures(fact, ["pickup_date"], rules)
    cumulative_df = with_columns(
        daily_df.withColumnRenamed("pickup_date", "loaded_through"),
        total_rows=f"sum(total_rows) {cumulative_window}",
        failed_rows=f"sum(failed_rows) {cumulative_window}",
    )
    previous_status = (
        "lag(status) OVER (PARTITION BY check_name ORDER BY loaded_through)"
    )
    changes_df = with_columns(
        with_check_status(cumulative_df, threshold),
        changed_on=f"if(status <=> {previous_status}, NULL, loaded_through)",
    )
    return with_columns(
        changes_df, status_since=f"max(changed_on) {cumulative_window}"
    ).drop("changed_on")
