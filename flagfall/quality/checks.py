"""Read-only checks for a single quality run. Results use the quality log schema."""

from datetime import datetime

from pyspark.sql import DataFrame

from flagfall.functions.calendar import to_utc
from flagfall.functions.expressions import aggregate, literal
from flagfall.functions.grades import (
    FAIL_RATIO,
    LAG_OK_DAYS,
    LAG_WARNING_DAYS,
    lag_status,
)
from flagfall.quality.rules import RULES, Rules, count_failures, with_check_status
from flagfall.reports.progress import get_latest_dates
from flagfall.sources.trip_source import RawTripsInput

LAG_CHECK = "source_target_lag_days"


def quality_report(
    fact: DataFrame,
    rules: Rules = RULES,
    threshold: float = FAIL_RATIO,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Return one result row per rule, evaluated over the whole (possibly empty) fact table."""
    return to_log_rows(count_failures(fact, [], rules), threshold, checked_at)


def to_log_rows(
    counts_df: DataFrame, threshold: float, checked_at: datetime | None
) -> DataFrame:
    """Add the check status and run timestamp to each rule's counts."""
    return with_check_status(counts_df, threshold).selectExpr(
        _checked_at_expr(checked_at), "*"
    )


def check_rule(
    fact: DataFrame,
    rule_name: str,
    rules: Rules = RULES,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Return the result row for a single rule, reading only the columns it needs."""
    return quality_report(fact, {rule_name: rules[rule_name]}, checked_at=checked_at)


def source_target_lag(
    raw: RawTripsInput,
    fact: DataFrame,
    ok_days: int = LAG_OK_DAYS,
    warning_days: int = LAG_WARNING_DAYS,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Return the fact table's lag behind the source in days, or no row if either is empty.

    The log schema has no lag column, so the value goes in both ``failed_rows`` and ``fail_ratio``.
    """
    lag_days = "datediff(source_date, loaded_date)"
    return get_latest_dates(raw, fact).selectExpr(
        _checked_at_expr(checked_at),
        f"{literal(LAG_CHECK)} AS check_name",
        "1L AS total_rows",
        f"bigint({lag_days}) AS failed_rows",
        f"double({lag_days}) AS fail_ratio",
        f"{lag_status(lag_days, ok_days, warning_days)} AS status",
    )


def summarize_quality(report_df: DataFrame) -> DataFrame:
    """Return one row with the number of checks that are not ``OK`` and the total number of checks."""
    return aggregate(
        report_df, [], checks_not_ok="count_if(status != 'OK')", checks="count(*)"
    )


def _checked_at_expr(checked_at: datetime | None) -> str:
    return f"{literal(to_utc(checked_at))} AS checked_at"
