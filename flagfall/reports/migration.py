"""Rider migration between fleets.

Trips have no rider ID, so a *signature* (route, payment type and hour of the day) serves as a
proxy. Riders can share a signature or change theirs, so these reports count travel patterns, not
individual riders.

A set of signatures is encoded as a 24-bit hour bitmask per route and payment type. This reduces
shuffled rows by up to 24x and implements set operations with bitwise operators instead of joins.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from flagfall.functions.codes import FLEETS
from flagfall.functions.conditions import KNOWN_FLEET, Cohort
from flagfall.functions.expressions import (
    aggregate,
    any_of,
    with_columns,
    literal,
    stack_expr,
)
from flagfall.functions.money import money_total
from flagfall.operators.columns import add_calendar_columns
from flagfall.operators.filters import exclude_payments
from flagfall.operators.joins import ROUTE, SIGNATURE_KEYS, lookup_zone
from flagfall.operators.sizing import create_snapshot

ROUTE_PAYMENT_KEYS = (*ROUTE, "payment_type")


class Migration(NamedTuple):
    """The two fleets and two months to compare. Output column names always reflect the defaults."""

    from_fleet: str = "yellow"
    to_fleet: str = "green"
    early: int = 202401
    late: int = 202407

    @property
    def cohorts(self) -> dict[str, str]:
        """SQL conditions for ``from_fleet`` in the early month and both fleets in the late month."""
        return {
            "before": Cohort(self.from_fleet, self.early).condition,
            "moved": Cohort(self.to_fleet, self.late).condition,
            "stayed": Cohort(self.from_fleet, self.late).condition,
        }

    def trips(self, fact: DataFrame) -> DataFrame:
        """Return the trips in the three cohorts that have a signature."""
        return filter_trips_with_signature(fact.filter(any_of(*self.cohorts.values())))


YELLOW_TO_GREEN = Migration()


def filter_trips_with_signature(fact: DataFrame) -> DataFrame:
    """Filter to trips that have a signature and add calendar columns."""
    return add_calendar_columns(exclude_payments(fact))


def trip_signatures(fact: DataFrame) -> DataFrame:
    """Return the distinct signatures per fleet and month."""
    keys = [*ROUTE_PAYMENT_KEYS, "taxi_type", "trip_month"]
    bitmasks = aggregate(
        filter_trips_with_signature(fact), keys, hours=_hour_bitmask_expr("true")
    )
    explode_hours_expr = "explode(sequence(0, 23)) AS pickup_hour"
    signatures = bitmasks.selectExpr("*", explode_hours_expr).filter(
        "getbit(hours, pickup_hour) = 1"
    )
    return signatures.select(*SIGNATURE_KEYS, "taxi_type", "trip_month")


def fleet_migration(
    fact: DataFrame, migration: Migration = YELLOW_TO_GREEN
) -> DataFrame:
    """Count a fleet's early signatures that recur in the same fleet, the other, or only the other."""
    return count_migration(build_cohort_bitmasks(fact, migration), [])


def build_cohort_bitmasks(fact: DataFrame, migration: Migration) -> DataFrame:
    """Build each cohort's hour bitmask per route and payment type. ``fact`` may be a stream."""
    bitmask_exprs = {
        name: _hour_bitmask_expr(condition)
        for name, condition in migration.cohorts.items()
    }
    return aggregate(migration.trips(fact), ROUTE_PAYMENT_KEYS, **bitmask_exprs)


def count_migration(bitmasks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count signatures per group and migration outcome from :func:`build_cohort_bitmasks` output."""
    signature_sets = {
        "yellow_signatures_january": "before",
        "also_seen_in_green_july": "before & moved",
        "also_seen_in_yellow_july": "before & stayed",
        "likely_migrated_to_green": "before & moved & ~stayed",
    }
    count_exprs = {
        name: f"coalesce(sum(bit_count({bitmask})), 0)"
        for name, bitmask in signature_sets.items()
    }
    return aggregate(bitmasks.filter("before != 0"), keys, **count_exprs)


def migrated_signatures(
    fact: DataFrame, migration: Migration = YELLOW_TO_GREEN
) -> DataFrame:
    """Return the signatures that migrated to the other fleet, with trip counts and revenue."""
    cohorts = migration.cohorts
    signatures = aggregate(
        migration.trips(fact),
        SIGNATURE_KEYS,
        yellow_january_trips=f"count_if({cohorts['before']})",
        green_july_trips=f"count_if({cohorts['moved']})",
        yellow_january_revenue=money_total(
            f"if({cohorts['before']}, total_amount, 0D)"
        ),
        stayed=f"bool_or({cohorts['stayed']})",
    )
    migrated_df = signatures.filter(
        "yellow_january_trips > 0 AND green_july_trips > 0 AND NOT stayed"
    )
    return migrated_df.drop("stayed")


def fleet_share_shift(
    fact: DataFrame, zones: DataFrame, migration: Migration = YELLOW_TO_GREEN
) -> DataFrame:
    """Compute the change in ``to_fleet``'s trip share per pickup zone between the two months."""
    cohorts = {
        "yellow_january": Cohort(migration.from_fleet, migration.early).condition,
        "green_january": Cohort(migration.to_fleet, migration.early).condition,
        "yellow_july": Cohort(migration.from_fleet, migration.late).condition,
        "green_july": Cohort(migration.to_fleet, migration.late).condition,
    }
    count_exprs = {
        name: f"count_if({condition})" for name, condition in cohorts.items()
    }
    location_counts = aggregate(
        fact.filter(any_of(*cohorts.values())), ["pickup_location_id"], **count_exprs
    )
    total_exprs = {name: f"sum({name})" for name in cohorts}
    return with_columns(
        aggregate(
            lookup_zone(location_counts, zones, ["zone"]),
            ["pickup_zone"],
            **total_exprs,
        ),
        green_share_january="try_divide(green_january, yellow_january + green_january)",
        green_share_july="try_divide(green_july, yellow_july + green_july)",
        share_change="green_share_july - green_share_january",
    )


def cohort_overlap(fact: DataFrame) -> DataFrame:
    """Count shared and switched signatures between each cohort and every later-month cohort.

    Trips are pre-aggregated to one row per route, payment type and month, so a route's join cost
    depends on the number of months rather than its number of trips.
    """
    bitmask_exprs = {
        fleet: _hour_bitmask_expr(f"taxi_type = {literal(fleet)}") for fleet in FLEETS
    }
    route_bitmasks = create_snapshot(
        aggregate(
            filter_trips_with_signature(fact.filter(KNOWN_FLEET)),
            [*ROUTE_PAYMENT_KEYS, "trip_month"],
            **bitmask_exprs,
        ),
        months="collect_set(trip_month)",
    )
    months = route_bitmasks.figures["months"]
    fleet_pairs = list(product(FLEETS, repeat=2))
    pair_keys = ["from_fleet", "from_month", "to_fleet", "to_month"]

    def unpivot_fleet_pairs(month_pairs: DataFrame, /, **templates: str) -> DataFrame:
        rows = [
            [
                literal(from_fleet),
                literal(to_fleet),
                *(t.format(old=from_fleet, new=to_fleet) for t in templates.values()),
            ]
            for from_fleet, to_fleet in fleet_pairs
        ]
        unpivot_expr = stack_expr(["from_fleet", "to_fleet", *templates], rows)
        return month_pairs.selectExpr("from_month", "to_month", unpivot_expr)

    monthly_totals = aggregate(
        route_bitmasks.rows,
        ["trip_month"],
        **{f: f"sum(bit_count({f}))" for f in FLEETS},
    )
    cohort_sizes = unpivot_fleet_pairs(
        _join_later_months(monthly_totals, [], months),
        from_signatures="from_{old}",
        to_signatures="to_{new}",
    )
    route_overlaps = unpivot_fleet_pairs(
        _join_later_months(route_bitmasks.rows, ROUTE_PAYMENT_KEYS, months),
        shared="bit_count(from_{old} & to_{new})",
        switched="bit_count(from_{old} & to_{new} & ~to_{old})",
    )
    overlaps = aggregate(
        route_overlaps, pair_keys, shared="sum(shared)", switched="sum(switched)"
    )
    cohort_pairs = cohort_sizes.filter("from_signatures > 0 AND to_signatures > 0")
    return cohort_pairs.join(overlaps, pair_keys, "left").selectExpr(
        *pair_keys,
        "from_signatures",
        "to_signatures",
        "coalesce(shared, 0) AS shared_signatures",
        "coalesce(switched, 0) AS switched_signatures",
    )


def _join_later_months(
    df: DataFrame, keys: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Self-join on ``keys``, pairing each month's row with the rows of every later month."""

    def prefix_columns(prefix: str) -> DataFrame:
        column_mapping = {
            "trip_month": f"{prefix}_month",
            **{f: f"{prefix}_{f}" for f in FLEETS},
        }
        return df.withColumnsRenamed(column_mapping)

    months_expr = f"CAST(array({', '.join(map(str, months))}) AS ARRAY<INT>)"
    from_df = with_columns(
        prefix_columns("from"),
        to_month=f"explode(filter({months_expr}, m -> m > from_month))",
    )
    return from_df.join(prefix_columns("to"), [*keys, "to_month"])


def _hour_bitmask_expr(condition: str) -> str:
    return f"bit_or(if({condition}, shiftleft(1, pickup_hour), 0))"
