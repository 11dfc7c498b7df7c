"""The daily cycle: load a date, run the quality checks and compute the date's metrics."""

from datetime import date, datetime

from flagfall.functions.calendar import to_utc
from flagfall.functions.expressions import aggregate, literal
from flagfall.plans.loading import load_day, find_next_day
from flagfall.plans.monitoring import run_quality_checks, run_window_metrics
from flagfall.sources.trip_source import RawTripsInput, as_trip_source
from flagfall.sources.warehouse import Warehouse


def run_daily_cycle(
    raw: RawTripsInput, warehouse: Warehouse, run_at: datetime | None = None
) -> date | None:
    """Run one cycle and return the date processed, or ``None`` if no date is pending.

    All state is read from the warehouse. If the previous cycle was interrupted after its load,
    this call resumes it instead, so checks and metrics are recorded exactly once per date.

    For a raw table, only the date's files are read. Any other source is scanned twice: first its
    pickup times, for the dates that all three steps need, then the files that may contain the
    date. Cycles given the same ``DataFrameTripSource`` reuse the first scan.
    """
    raw = as_trip_source(raw)
    cursor = warehouse.fact.latest_date()
    day = (
        cursor
        if cursor and _is_cycle_incomplete(warehouse, cursor)
        else find_next_day(raw, cursor)
    )
    if day is None:
        return None
    started_at = _start(warehouse, day, to_utc(run_at))
    if day != cursor:
        load_day(raw, warehouse.fact, day)
    run_quality_checks(
        raw, warehouse, checked_at=started_at, receipt=_make_idempotency_key(day)
    )
    run_window_metrics(
        raw,
        warehouse,
        computed_at=started_at.date(),
        receipt=_make_idempotency_key(day),
    )
    return day


def _start(warehouse: Warehouse, day: date, now: datetime) -> datetime:
    """Log the cycle and return its start time. A resumed cycle keeps its original start time."""
    cycle_log = warehouse.cycle_log
    entry_df = aggregate(
        cycle_log.read(),
        [],
        loaded_day=literal(day),
        cycle_no="int(count(*) + 1)",
        started_at=literal(now),
    )
    if cycle_log.append_once(entry_df, _make_idempotency_key(day)):
        return now
    return cycle_log.read().filter(f"loaded_day = {literal(day)}").first().started_at


def _is_cycle_incomplete(warehouse: Warehouse, day: date) -> bool:
    idempotency_key = _make_idempotency_key(day)
    return warehouse.cycle_log.has_receipt(
        idempotency_key
    ) and not warehouse.metrics.has_receipt(idempotency_key)


def _make_idempotency_key(day: date) -> str:
    return f"cycle-{day}"
