"""Score trips for meter faults that pass the fixed thresholds of the data quality rules.

Each trip metric is compared with a peer group: distance with trips on the same route, duration
with trips of similar distance in the same hour, and so on. Baselines use the group's median and
quartiles, which makes them robust to outliers in the training data.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from flagfall.functions.expressions import (
    aggregate,
    with_columns,
    literal,
    alias_exprs,
    is_in,
    stack_expr,
)
from flagfall.operators.columns import add_derived_columns
from flagfall.operators.joins import ROUTE, join_snapshot
from flagfall.operators.quantiles import compute_histogram_quantiles
from flagfall.operators.sizing import Snapshot, create_snapshot
from flagfall.quality.rules import with_broken_rules

# Flag trips whose robust z-score is at or above this value.
ANOMALY_THRESHOLD = 6

MIN_PEERS = 8

# Metrics are binned on a log scale, in steps of about one percent. Any double falls within roughly
# 71,000 bins of zero, which bounds the size of each peer group's histogram.
_STEPS = 100

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Scaled so that 1 is roughly the smallest meaningful difference. Null durations default to 0.
_METRICS = {
    "_distance": "trip_distance * 20",
    "_duration": "coalesce(duration_minutes, 0D) * 20",
    "_fare": "fare_amount * 2",
    "_surcharges": "(total_amount - fare_amount - tip_amount - tolls_amount) * 2",
}
_DISTANCE_BAND = "_distance DIV 25"
_DURATION_BAND = "_duration DIV 25"

_OUTPUT_COLUMNS = (
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE,
    "trip_distance",
    "fare_amount",
    "total_amount",
)


class Signal(NamedTuple):
    """A metric, its peer group keys from most to least specific, and its minimum spread in bins."""

    reading: str
    peers: tuple[tuple[str, ...], ...]
    min_spread: int


SIGNALS = {
    "distance": Signal("_distance", (ROUTE, (_DURATION_BAND,)), 20),
    "duration": Signal(
        "_duration", ((_DISTANCE_BAND, "pickup_hour"), (_DISTANCE_BAND,)), 20
    ),
    "fare": Signal("_fare", (("ratecode", _DISTANCE_BAND), (_DISTANCE_BAND,)), 15),
    "surcharges": Signal(
        "_surcharges", (("taxi_type", "pickup_location_id"), ("taxi_type",)), 40
    ),
}

# (signal, grouping keys) pairs, with a global fallback last per signal. The index is the ``kind``.
_SIGNAL_PEER_GROUPS = [
    (name, keys) for name, signal in SIGNALS.items() for keys in (*signal.peers, ())
]


def score_trip_anomalies(
    fact: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute baselines from all trips and score each trip against them."""
    return score_against_baselines(fact, compute_baselines(fact), threshold)


def compute_baselines(fact: DataFrame) -> DataFrame:
    """Compute the ``centre`` and ``spread`` of each signal per peer group in a single scan."""
    stack_rows = [
        (str(n), f"_peers_{n}", SIGNALS[name].reading)
        for n, (name, _) in enumerate(_SIGNAL_PEER_GROUPS)
    ]
    group_keys = ["kind", "peers"]
    readings = (
        _with_peer_keys(fact)
        .selectExpr(stack_expr([*group_keys, "reading"], stack_rows))
        .dropna()
    )
    histogram = aggregate(readings, [*group_keys, "reading"], trips="count(*)")
    quantiles = {"low": 0.25, "centre": 0.5, "high": 0.75}
    group_stats = compute_histogram_quantiles(
        histogram, group_keys, "reading", "trips", quantiles, trips_count="sum(trips)"
    )
    is_global_group = is_in(
        "kind", [kind for kind, (_, keys) in enumerate(_SIGNAL_PEER_GROUPS) if not keys]
    )
    return group_stats.filter(
        f"trips_count >= {MIN_PEERS} OR {is_global_group}"
    ).selectExpr(*group_keys, "centre", f"(high - low) / {_NORMAL_IQR}D AS spread")


def score_against_baselines(
    fact: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each trip with its per-signal scores, maximum score and quality rule violations.

    If a peer group is too small, scoring falls back to broader groups and finally to all trips. A
    trip with ``is_anomaly`` set but no ``broken_rules`` is an anomaly that the fixed rules miss.
    """
    trips = _with_peer_keys(fact)
    deviations = {name: [] for name in SIGNALS}
    for kind, ((name, _), lookup) in enumerate(
        zip(_SIGNAL_PEER_GROUPS, _build_baseline_lookups(baselines))
    ):
        peer_key, centre, spread = lookup.rows.columns
        trips = join_snapshot(trips, lookup, [peer_key], how="left")
        metric, _, min_spread = SIGNALS[name]
        deviations[name].append(
            f"abs({metric} - {centre}) / greatest({spread}, {min_spread})"
        )
    scores = {
        f"{name}_score": f"coalesce({', '.join(deviations[name])}, 0D)"
        for name in SIGNALS
    }
    main_signal_cases = " ".join(
        f"WHEN {name}_score THEN {literal(name)}" for name in SIGNALS
    )
    scored = with_columns(
        trips.selectExpr(*_OUTPUT_COLUMNS, *alias_exprs(scores)),
        anomaly_score=f"greatest({', '.join(scores)})",
        main_signal=f"CASE anomaly_score WHEN 0 THEN NULL {main_signal_cases} END",
        is_anomaly=f"anomaly_score >= {literal(threshold)}",
    )
    return with_broken_rules(scored)


def _build_baseline_lookups(baselines: DataFrame) -> list[Snapshot]:
    """Build one baseline lookup per ``kind``.

    Sizes are estimated separately so that one large lookup does not force shuffle joins for the rest.
    """
    row_fractions = {
        str(kind): f"coalesce(avg(int(kind = {kind})), 0D)"
        for kind in range(len(_SIGNAL_PEER_GROUPS))
    }
    snapshot = create_snapshot(baselines, **row_fractions)
    columns = ("peers", "centre", "spread")
    return [
        Snapshot(
            snapshot.rows.filter(f"kind = {kind}").selectExpr(
                *(f"{c} AS _{c}_{kind}" for c in columns)
            ),
            int(snapshot.figures[kind] * snapshot.size_in_bytes),
            {},
        )
        for kind in row_fractions
    ]


def _with_peer_keys(fact: DataFrame) -> DataFrame:
    """Add binned metrics and a hash key per peer group, so all baselines fit one narrow table."""
    bins = {
        name: f"try_cast(signum({expr}) * rint(ln(1 + abs({expr})) * {_STEPS}) AS INT)"
        for name, expr in _METRICS.items()
    }
    peer_keys = {
        f"_peers_{kind}": f"xxhash64({', '.join([str(kind), *keys])})"
        for kind, (_, keys) in enumerate(_SIGNAL_PEER_GROUPS)
    }
    return with_columns(add_derived_columns(fact), **bins).selectExpr(
        *_OUTPUT_COLUMNS, *bins, *alias_exprs(peer_keys)
    )
