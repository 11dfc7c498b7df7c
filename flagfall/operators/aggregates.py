"""Count, sum and mean aggregations. All use map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns
from flagfall.functions.money import money_total, deterministic_sum
from flagfall.schemas import FACT_TRIPS_SCHEMA

# At or below this trip count, a zone's rank is dominated by sampling noise.
MIN_SUPPORT = 1000


def sum_by_group(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute ``trips_count`` and the sum of each measure per group, rounded to cents."""
    totals = {name: money_total(expr) for name, expr in measures.items()}
    return aggregate(df, keys, trips_count="count(*)", **totals)


def average_by_group(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute ``trips_count`` and the mean of each measure per group."""
    means = {
        name: f"try_divide({deterministic_sum(expr)}, count({expr}))"
        for name, expr in measures.items()
    }
    return aggregate(df, keys, trips_count="count(*)", **means)


def conditional_counts(
    df: DataFrame, conditions: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``total_rows`` and the rows matching each named condition in a single scan."""
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    return aggregate(df, keys, total_rows="count(*)", **counts)


def get_date_range(df: DataFrame) -> DataFrame:
    """Return one row with the pickups' ``first_date`` and ``last_date``, null if there are none."""
    return aggregate(
        df,
        [],
        first_date="date(min(pickup_datetime))",
        last_date="date(max(pickup_datetime))",
    )


def daily_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``row_count`` of raw or cleaned trips per ``pickup_date`` and any ``by`` keys."""
    date_expr = (
        "pickup_date"
        if "pickup_date" in df.columns
        else "date(pickup_datetime) AS pickup_date"
    )
    return aggregate(df, [date_expr, *by], row_count="count(*)")


def daily_checksums(fact: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and two order-independent checksums per pickup date.

    Each checksum sums 24 bits of the row hash, so it cannot overflow even with billions of trips.
    """
    hashed = with_columns(
        fact, row_hash=f"xxhash64({', '.join(FACT_TRIPS_SCHEMA.names)})"
    )
    checksums = {
        f"checksum_{part}": f"sum((row_hash >> {24 * part}) & {2**24 - 1})"
        for part in (0, 1)
    }
    return aggregate(hashed, ["pickup_date"], row_count="count(*)", **checksums)


def collect_pickup_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct pickup dates. The size depends on date range, not trip count."""
    dates = daily_counts(df).select("pickup_date").dropna()
    return sorted(row.pickup_date for row in dates.collect())


def filter_min_support(
    grouped: DataFrame, count_col: str = "trips_count", above: int = MIN_SUPPORT
) -> DataFrame:
    """Keep the groups with strictly more than ``above`` rows."""
    return grouped.filter(f"{count_col} > {above}")
