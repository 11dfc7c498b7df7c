"""SQL predicates on cleaned trips, and row filters shared across reports."""

from collections.abc import Iterable
from typing import Literal, NamedTuple

from flagfall.functions.calendar import month_bounds
from flagfall.functions.codes import CASH, FLEETS, UNKNOWN
from flagfall.functions.expressions import Value, all_of, literal, is_in

Closed = Literal["both", "left", "right", "neither"]

# Below these thresholds, ratios are dominated by meter errors.
MIN_SECONDS = 60
MIN_MILES = 0.1
MIN_FARE = 2.5

# Values above these thresholds are implausible for a trip within the city.
MAX_MILES = 100
MAX_TOTAL = 500

# Payment types that carry too little information to distinguish riders.
ANONYMOUS_PAYMENTS = (UNKNOWN, CASH)

_COMPARISONS = {
    "both": (">=", "<="),
    "left": (">=", "<"),
    "right": (">", "<="),
    "neither": (">", "<"),
}


def in_range(
    value: str, lower: Value | None, upper: Value | None, closed: Closed = "both"
) -> str:
    """Build a range predicate; ``closed`` specifies which bounds are inclusive."""
    bounds = zip(_COMPARISONS[closed], (lower, upper))
    return all_of(
        *(f"{value} {op} {literal(bound)}" for op, bound in bounds if bound is not None)
    )


def has_min_duration(min_seconds: int | None) -> str:
    """Build a predicate requiring a positive duration and, if given, at least ``min_seconds``."""
    is_positive = "dropoff_datetime > pickup_datetime"
    seconds = "unix_timestamp(dropoff_datetime) - unix_timestamp(pickup_datetime)"
    return (
        all_of(is_positive, f"{seconds} >= {min_seconds}")
        if min_seconds
        else is_positive
    )


def payment_not_in(labels: Iterable[str]) -> str:
    """Build a predicate that excludes the given payment types."""
    return f"NOT {is_in('payment_type', labels)}"


class Cohort(NamedTuple):
    """A trip cohort defined by fleet and month (YYYYMM)."""

    fleet: str
    month: int

    @property
    def condition(self) -> str:
        """The cohort's filter predicate, using a date range to enable partition pruning."""
        in_month = in_range("pickup_date", *month_bounds(self.month))
        return all_of(f"taxi_type = {literal(self.fleet)}", in_month)


KNOWN_FLEET = is_in("taxi_type", FLEETS)
KNOWN_ROUTE = "pickup_location_id != 0 AND dropoff_location_id != 0"

POSITIVE_DURATION = has_min_duration(None)
HAS_MIN_DURATION = has_min_duration(MIN_SECONDS)
HAS_MIN_DISTANCE = in_range("trip_distance", MIN_MILES, None)
HAS_MIN_FARE = in_range("fare_amount", MIN_FARE, None)
BOROUGH_PRICE_FILTER = all_of(
    in_range("trip_distance", MIN_MILES, MAX_MILES, "left"), "fare_amount > 0"
)
SPEED_FILTER = all_of(HAS_MIN_DURATION, "trip_distance > 0")
DEMAND_FILTER = all_of(POSITIVE_DURATION, in_range("trip_distance", None, MAX_MILES))
SIGNATURE_FILTER = payment_not_in(ANONYMOUS_PAYMENTS)

REPORT_FILTERS = {
    "positive_duration": POSITIVE_DURATION,
    "timed": HAS_MIN_DURATION,
    "per_mile": HAS_MIN_DISTANCE,
    "tips": HAS_MIN_FARE,
    "borough_price": BOROUGH_PRICE_FILTER,
    "speed": SPEED_FILTER,
    "demand": DEMAND_FILTER,
    "signature": SIGNATURE_FILTER,
}
