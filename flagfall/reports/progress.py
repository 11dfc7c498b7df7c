"""Incremental load progress. The only state is the fact table's high-water mark (latest date)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns, literal, alias_exprs
from flagfall.functions.grades import lag_status
from flagfall.operators.aggregates import daily_counts, get_date_range
from flagfall.operators.cleaning import MIN_PICKUP_DATE, filter_loadable_trips
from flagfall.sources.folders import DatePartitionedTable
from flagfall.sources.trip_source import RawTripsInput, as_trip_source


def get_high_water_mark(fact: DataFrame) -> DataFrame:
    """Return one row with the latest loaded pickup date, which is null before the first load."""
    return get_date_range(fact).selectExpr("last_date AS high_water_mark")


def get_latest_dates(raw: RawTripsInput, fact: DataFrame) -> DataFrame:
    """Return the latest ``source_date`` and ``loaded_date``, or no rows if either input is empty.

    The source is queried from the loaded date onward, falling back to all dates if none are found.
    """
    source = as_trip_source(raw)
    loaded_date = _get_max_pickup_date(fact)
    source_date = loaded_date and max(
        source.dates(loaded_date) or source.dates(), default=None
    )
    latest_dates = {"source_date": source_date, "loaded_date": loaded_date}
    columns = alias_exprs(
        {name: f"date({literal(day)})" for name, day in latest_dates.items()}
    )
    return fact.sparkSession.sql(f"SELECT {', '.join(columns)}").dropna()


def get_pending_dates(
    raw: RawTripsInput, high_water_mark: date | None, min_date: date = MIN_PICKUP_DATE
) -> list[date]:
    """Return the source dates after ``high_water_mark`` and on or after ``min_date``."""
    return [
        day
        for day in as_trip_source(raw).dates(max(min_date, high_water_mark or min_date))
        if day != high_water_mark
    ]


def next_day_to_load(
    raw: RawTripsInput, fact: DataFrame, min_date: date = MIN_PICKUP_DATE
) -> DataFrame:
    """Return the first source date after the high-water mark as ``next_day``, or no rows if none.

    The high-water mark is collected first so the date filter can be pushed down to a database.
    """
    day = min(
        get_pending_dates(raw, _get_max_pickup_date(fact), min_date), default=None
    )
    return fact.sparkSession.sql(f"SELECT date({literal(day)}) AS next_day").dropna()


def load_status(
    raw: DataFrame, cutoffs: Sequence[date], min_date: date = MIN_PICKUP_DATE
) -> DataFrame:
    """Report the date range, next day, backlog and lag of a table loaded through each cutoff.

    All cutoffs are computed from a single aggregation of daily source row counts.
    """

    def build_status_expr(cutoff: date) -> str:
        loaded_filter = f"FILTER (WHERE pickup_date <= {literal(cutoff)})"
        pending_filter = f"FILTER (WHERE pickup_date > {literal(cutoff)})"
        fields = {
            "cutoff": literal(cutoff),
            "first_loaded": f"min(pickup_date) {loaded_filter}",
            "high_water_mark": f"max(pickup_date) {loaded_filter}",
            "next_day": f"min(pickup_date) {pending_filter}",
            "pending_days": f"count(*) {pending_filter}",
            "pending_rows": f"coalesce(sum(row_count) {pending_filter}, 0)",
            "lag_days": f"datediff(max(pickup_date), max(pickup_date) {loaded_filter})",
        }
        return f"struct({', '.join(alias_exprs(fields))})"

    counts_by_day = daily_counts(filter_loadable_trips(raw, min_date))
    statuses = aggregate(
        counts_by_day,
        [],
        statuses=f"array({', '.join(map(build_status_expr, cutoffs))})",
    )
    return with_columns(
        statuses.selectExpr("inline(statuses)"), lag_status=lag_status("lag_days")
    )


def get_stored_load_status(
    raw: RawTripsInput, fact: DatePartitionedTable, min_date: date = MIN_PICKUP_DATE
) -> DataFrame:
    """Return the :func:`load_status` of a stored table, even if its dates have left the source."""
    source = as_trip_source(raw)
    loaded_dates = fact.dates()
    high_water_mark = max(loaded_dates, default=None)
    pending_dates = get_pending_dates(source, high_water_mark, min_date)
    source_date = high_water_mark and max(
        source.dates(high_water_mark) or source.dates(), default=None
    )
    status = aggregate(
        source.read_dates(pending_dates),
        [],
        first_loaded=f"date({literal(min(loaded_dates, default=None))})",
        high_water_mark=f"date({literal(high_water_mark)})",
        next_day=f"date({literal(min(pending_dates, default=None))})",
        pending_days=f"{len(pending_dates)}L",
        pending_rows="count(*)",
        lag_days=f"int({literal(source_date and (source_date - high_water_mark).days)})",
    )
    return with_columns(status, lag_status=lag_status("lag_days"))


def _get_max_pickup_date(trips: DataFrame) -> date | None:
    return get_date_range(trips).first().last_date
