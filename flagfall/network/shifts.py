"""Reconstruction of plausible driver shifts from trips, which have no vehicle ID.

Each location is modelled as a FIFO queue: a dropoff enqueues a cab and a pickup dequeues one. The
cabs still waiting are always the latest arrivals, so a queue's length fully describes its state and
a fleet's trips can be partitioned into time buckets (the ``stretch`` column). Each bucket chains its
trips into one segment per active shift, and only those segments are joined across buckets.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from flagfall.functions.calendar import from_epoch_seconds
from flagfall.functions.conditions import KNOWN_FLEET, KNOWN_ROUTE
from flagfall.functions.expressions import aggregate, all_of, with_columns
from flagfall.functions.money import round_to_cents
from flagfall.network import stands
from flagfall.operators.filters import filter_duration
from flagfall.operators.sequences import find_chain_heads, with_clamped_running_total
from flagfall.operators.sizing import checkpoint_df

MAX_WAIT_SECONDS = 3600

_TIME_BUCKETS_PER_BLOCK = 1024
_TIME_BUCKET_KEYS = ["stretch", "taxi_type"]
_LOCATION_KEYS = ["taxi_type", "location_id"]

_QUEUE_CHANGES_SCHEMA = (
    "stretch long, taxi_type string, location_id long, step long, least long, most long"
)
_SEGMENTS_SCHEMA = """
    stretch long, taxi_type string, begins long, origin long, ends long, target long,
    trips long, seconds long, cents double, rest double,
    last_begins long, last_twin long, previous_begins long, previous_ends long, previous_twin long
"""

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(stands)


def estimate_driver_shifts(
    fact: DataFrame, max_wait: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Estimate each shift's start, end, trip count, revenue and hourly revenue including idle time.

    A trip is assigned to the same-fleet shift that has waited longest at its pickup location, among
    those that have waited at most ``max_wait`` seconds. If there is none, it starts a new shift.
    """
    trips = filter_duration(fact.filter(all_of(KNOWN_FLEET, KNOWN_ROUTE))).selectExpr(
        "taxi_type",
        "unix_timestamp(pickup_datetime) AS begins",
        "unix_timestamp(dropoff_datetime) AS ends",
        "bigint(pickup_location_id) AS origin",
        "bigint(dropoff_location_id) AS target",
        "coalesce(total_amount, 0D) AS bill",
    )
    segments = checkpoint_df(
        with_columns(
            _build_shift_segments(trips, max_wait), id="monotonically_increasing_id()"
        )
    )
    revenue_expr = round_to_cents("(cents + rest) / 100")
    return _joined(segments).selectExpr(
        "taxi_type",
        f"{from_epoch_seconds('begins')} AS shift_start",
        "origin AS start_location_id",
        f"{from_epoch_seconds('ends')} AS shift_end",
        "target AS end_location_id",
        "trips AS trips_count",
        "seconds AS occupied_seconds",
        f"{revenue_expr} AS total_revenue",
        f"{revenue_expr} / ((ends - begins) / 3600D) AS revenue_per_hour",
    )


def _build_shift_segments(trips: DataFrame, max_wait: int) -> DataFrame:
    """Return one row per shift and time bucket in which the shift has pickups."""
    bucket_seconds = 4 * max(max_wait, MAX_WAIT_SECONDS)
    # Replicate each trip to its pickup bucket and every bucket in which its cab may wait afterwards.
    timestamps = ("begins", "ends", f"(ends + {max(max_wait, 0)})")
    bucket_starts = ", ".join(
        f"{ts} - pmod({ts}, {bucket_seconds})" for ts in timestamps
    )
    bucketed_trips = with_columns(
        trips, stretch=f"explode(array_distinct(array({bucket_starts})))"
    )
    # Both passes below reuse this shuffle.
    buckets = bucketed_trips.repartition(*_TIME_BUCKET_KEYS).groupBy(*_TIME_BUCKET_KEYS)

    queue_changes = buckets.applyInArrow(
        lambda table: stands.LocationQueues(table, bucket_seconds, max_wait).changes(),
        _QUEUE_CHANGES_SCHEMA,
    )
    blocks = with_columns(
        queue_changes, block=f"stretch DIV {bucket_seconds * _TIME_BUCKETS_PER_BLOCK}"
    )
    initial_queues = with_clamped_running_total(
        blocks, _LOCATION_KEYS, "block", ["stretch"]
    ).selectExpr(*_TIME_BUCKET_KEYS, "location_id", "total AS waiting")
    segments = buckets.cogroup(initial_queues.groupBy(*_TIME_BUCKET_KEYS)).applyInArrow(
        lambda table, queues: stands.LocationQueues(
            table, bucket_seconds, max_wait
        ).legs(queues),
        _SEGMENTS_SCHEMA,
    )
    return segments.drop("stretch")


def _joined(segments: DataFrame) -> DataFrame:
    """Merge segments into per-shift totals. Shifts within a single bucket are not shuffled again."""
    first_segments = segments.filter("previous_begins IS NULL")
    later_segments = segments.filter("previous_begins IS NOT NULL").join(
        find_chain_heads(_link_previous_segments(segments)), "id"
    )
    merged_shifts = aggregate(
        with_columns(
            first_segments.filter("last_begins IS NOT NULL"), head="id"
        ).unionByName(later_segments),
        ["head", "taxi_type"],
        begins="min(begins)",
        origin="min_by(origin, begins)",
        ends="max(ends)",
        target="max_by(target, ends)",
        **{name: f"sum({name})" for name in ("trips", "seconds", "cents", "rest")},
    ).drop("head")
    return (
        first_segments.filter("last_begins IS NULL")
        .select(merged_shifts.columns)
        .union(merged_shifts)
    )


def _link_previous_segments(segments: DataFrame) -> DataFrame:
    """Map the ``id`` of each segment that continues a shift to the ``previous`` segment's ID."""
    join_keys = ["taxi_type", "begins", "ends", "twin"]
    predecessors = segments.select(
        "taxi_type", "last_begins", "ends", "last_twin", "id"
    )
    successors = segments.select(
        "taxi_type", "previous_begins", "previous_ends", "previous_twin", "id"
    )
    return (
        successors.toDF(*join_keys, "id")
        .join(predecessors.toDF(*join_keys, "previous"), join_keys)
        .select("id", "previous")
    )
