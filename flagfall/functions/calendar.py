"""Calendar helpers for local timestamps, all independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def day_type(day: str) -> str:
    """Classify a date as ``weekend`` (Saturday or Sunday) or ``weekday``."""
    return f"if(weekday({day}) >= 5, 'weekend', 'weekday')"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour. ``date_trunc`` would attach the session time zone."""
    return f"timestampadd(HOUR, hour({ts}), CAST(date({ts}) AS TIMESTAMP_NTZ))"


def epoch_seconds(ts: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down.

    ``unix_timestamp`` truncates towards zero, so subtract one for fractional pre-epoch timestamps.
    """
    seconds = f"unix_timestamp({ts})"
    return f"({seconds} - if({ts} < {EPOCH} AND {ts} < {from_epoch_seconds(seconds)}, 1, 0))"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return f"timestampadd(SECOND, {seconds}, {EPOCH})"


def to_utc(run_at: datetime | None = None) -> datetime:
    """Convert a run timestamp (default: now) to naive UTC. Naive input is assumed to be UTC."""
    run_at = run_at or datetime.now(UTC)
    return run_at.astimezone(UTC).replace(tzinfo=None) if run_at.tzinfo else run_at


def month_bounds(month: int) -> tuple[date, date]:
    """Return the first and last day of a month given as YYYYMM."""
    first_day = date(month // 100, month % 100, 1)
    next_month_start = (first_day + timedelta(days=31)).replace(day=1)
    return first_day, next_month_start - timedelta(days=1)


# Days are numbered from Monday (1) to Sunday (7), while reporting weeks begin on Sunday.
CALENDAR_COLUMNS = {
    "trip_date": "pickup_date",
    "pickup_hour": "hour(pickup_datetime)",
    "day_of_week": "weekday(pickup_date) + 1",
    "day_type": day_type("pickup_date"),
    "week": "date_sub(pickup_date, dayofweek(pickup_date) - 1)",
    "month": month_start("pickup_date"),
    "trip_month": "year(pickup_date) * 100 + month(pickup_date)",
}
