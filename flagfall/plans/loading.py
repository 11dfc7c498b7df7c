"""Load the fact table from the raw source incrementally, by pickup date.

The table's latest date is the cursor. Every load is idempotent, and is a no-op when there is
nothing to load.
"""

import logging
from datetime import date
from typing import NamedTuple

from flagfall.operators.cleaning import MIN_PICKUP_DATE, build_fact, clean_trips
from flagfall.reports.progress import get_pending_dates
from flagfall.sources.folders import DatePartitionedTable
from flagfall.sources.sinks import overwrite_date_partitions
from flagfall.sources.trip_source import RawTripsInput, as_trip_source

log = logging.getLogger(__name__)


class LoadRun(NamedTuple):
    """The latest stored date before a run, and the dates that the run added."""

    cursor: date | None
    days: list[date]


def backfill_fact_trips(
    raw: RawTripsInput, target: DatePartitionedTable, min_date: date = MIN_PICKUP_DATE
) -> None:
    """Clean and load the entire source, overwriting every date partition present in it."""
    overwrite_date_partitions(clean_trips(as_trip_source(raw).read(), min_date), target)


def load_day(raw: RawTripsInput, target: DatePartitionedTable, day: date) -> None:
    """Overwrite one date partition, leaving it unchanged if the source has no rows for that date."""
    overwrite_date_partitions(build_fact(as_trip_source(raw).read_dates([day])), target)


def find_next_day(
    raw: RawTripsInput, cursor: date | None, min_date: date = MIN_PICKUP_DATE
) -> date | None:
    """Return the earliest date after the cursor on which the source has trips."""
    return min(get_pending_dates(raw, cursor, min_date), default=None)


def load_next_day(
    raw: RawTripsInput, target: DatePartitionedTable, min_date: date = MIN_PICKUP_DATE
) -> LoadRun:
    """Run the daily load for the next date on which the source has trips, if any."""
    cursor = target.latest_date()
    day = find_next_day(raw, cursor, min_date)
    if day:
        load_day(raw, target, day)
    return _log_load_run(LoadRun(cursor, [day] if day else []))


def load_pending(
    raw: RawTripsInput,
    target: DatePartitionedTable,
    max_days: int | None = None,
    min_date: date = MIN_PICKUP_DATE,
) -> LoadRun:
    """Load the earliest ``max_days`` pending dates (all by default) in a single write.

    The result is equivalent to that many daily loads. An interrupted run never advances the
    cursor past a missing or incomplete date.
    """
    if max_days is not None and max_days < 0:
        raise ValueError("max_days must not be negative")
    source = as_trip_source(raw)
    cursor = target.latest_date()
    pending_dates = get_pending_dates(source, cursor, min_date)[:max_days]
    loaded_dates = (
        target.add_dates(build_fact(source.read_dates(pending_dates)))
        if pending_dates
        else []
    )
    return _log_load_run(LoadRun(cursor, loaded_dates))


def _log_load_run(run: LoadRun) -> LoadRun:
    if run.days:
        log.info("Loaded %d day(s), %s to %s", len(run.days), run.days[0], run.days[-1])
    else:
        log.info("Nothing to load after %s", run.cursor)
    return run
