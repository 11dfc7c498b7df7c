"""Row-level data quality rules for cleaned trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flagfall.functions.conditions import MAX_MILES, MAX_TOTAL
from flagfall.functions.expressions import with_columns, literal, quoted, stack_expr
from flagfall.functions.grades import FAIL_RATIO, rule_status
from flagfall.operators.aggregates import conditional_counts

# Maps each rule name to its SQL failure condition. A null result does not count as a failure.
Rules = Mapping[str, str]


def standard_rules(max_miles: float = MAX_MILES, max_total: float = MAX_TOTAL) -> Rules:
    """Return the seven standard rules. Assumes cleaning replaced missing location IDs with 0."""
    return {
        "invalid_duration": "dropoff_datetime <= pickup_datetime",
        "negative_amounts": "total_amount < 0 OR fare_amount < 0",
        "negative_distance": "trip_distance < 0",
        "missing_pickup_zone": "pickup_location_id = 0",
        "missing_dropoff_zone": "dropoff_location_id = 0",
        "extreme_distance": f"trip_distance > {literal(max_miles)}",
        "extreme_amount": f"total_amount > {literal(max_total)}",
    }


RULES = standard_rules()


def evaluate_rules(
    fact: DataFrame,
    keys: Sequence[str],
    rules: Rules = RULES,
    threshold: float = FAIL_RATIO,
) -> DataFrame:
    """Compute row and failure counts, failure ratio and status per group and rule in one scan."""
    return with_check_status(count_failures(fact, keys, rules), threshold)


def count_failures(
    fact: DataFrame, keys: Sequence[str], rules: Rules = RULES
) -> DataFrame:
    """Return ``total_rows`` and ``failed_rows`` per group and ``check_name``."""
    unpivot_expr = stack_expr(
        ["check_name", "failed_rows"], [(literal(name), quoted(name)) for name in rules]
    )
    counts = conditional_counts(fact, rules, keys).selectExpr(
        *keys, "total_rows", unpivot_expr
    )
    return counts.select(*keys, "check_name", "total_rows", "failed_rows")


def with_check_status(counts: DataFrame, threshold: float = FAIL_RATIO) -> DataFrame:
    """Add ``fail_ratio`` and ``status``. Empty groups pass."""
    return with_columns(
        counts,
        fail_ratio="coalesce(try_divide(failed_rows, total_rows), 0D)",
        status=rule_status("fail_ratio", threshold),
    )


def with_broken_rules(fact: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of the rules each trip fails."""
    failed_rules_sql = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return with_columns(fact, broken_rules=f"concat_ws(',', {failed_rules_sql})")
