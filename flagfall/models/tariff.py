"""Tariff estimation per fleet by least absolute deviations (LAD), which is robust to meter errors.

Trips are binned by distance, duration and residual under the current fit, and the next fit uses
the bin centroids (following Park and Klabjan, 2016). Averaging within a bin can only reduce the
absolute error, so the optimal error on the bins is a lower bound on the optimal error on the trips.
Iteration stops once the trip-level error is within tolerance of that bound, usually after two scans.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.functions.codes import FLEETS, STANDARD_RATE
from flagfall.functions.conditions import KNOWN_FLEET, MAX_MILES, MIN_MILES
from flagfall.functions.expressions import aggregate, all_of, with_columns, literal
from flagfall.operators.columns import add_duration_columns
from flagfall.operators.filters import filter_distance, filter_duration, filter_fare
from flagfall.schemas import DOUBLE, LONG, TEXT, make_schema

TARIFF_SCHEMA = make_schema(
    taxi_type=TEXT,
    trips_count=LONG,
    base_fare=DOUBLE,
    per_mile=DOUBLE,
    per_minute=DOUBLE,
    mean_abs_error=DOUBLE,
)

MAX_SCANS = 30

# At most 14 x 16 x 121 bins per fleet, regardless of the input data.
_BIN_EXPRS = (
    "floor(ln(trip_distance / 0.1D) * 2) AS distance_bin",
    "least(floor(ln(duration_minutes) * 2), 15) AS duration_bin",
    "int(signum(error) * least(ceil(ln(1 + abs(error) * 100) * 4), 60)) AS error_bin",
)


@dataclass
class _TariffSearchState:
    """Search state for one fleet: best tariff so far, next candidate and lower bound on the error."""

    trial: np.ndarray = field(default_factory=lambda: np.zeros(3))
    best: np.ndarray = field(default_factory=lambda: np.zeros(3))
    trips: int = 0
    error: float = math.inf
    bound: float = 0.0

    def learn(self, bins: pd.DataFrame) -> None:
        self.trips = int(bins["trips"].sum())
        trial_error = float(bins["abs_error"].sum()) / self.trips
        if trial_error < self.error:
            self.best, self.error = self.trial, trial_error
        self.trial, lower_bound = _fit_lad_regression(bins[np.isfinite(bins["fare"])])
        self.bound = max(self.bound, lower_bound)

    def settled(self, tolerance: float) -> bool:
        return (
            math.isinf(self.error) or self.error <= self.bound * (1 + tolerance) + 1e-4
        )


def fit_fare_tariff(fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate each fleet's base fare and per-mile and per-minute rates from standard-rate trips.

    The mean absolute error is within a relative ``tolerance`` of the optimum.
    """
    valid_trips = filter_fare(
        filter_distance(filter_duration(fact), MIN_MILES, MAX_MILES)
    )
    is_standard_rate = all_of(KNOWN_FLEET, f"ratecode = {literal(STANDARD_RATE)}")
    trips = add_duration_columns(valid_trips.where(is_standard_rate))

    states = {fleet: _TariffSearchState() for fleet in FLEETS}
    for _ in range(MAX_SCANS):
        for fleet, bins in _collect_bin_stats(trips, states).groupby("taxi_type"):
            states[fleet].learn(bins)
        if all(state.settled(tolerance) for state in states.values()):
            break
    else:
        raise ArithmeticError(
            f"No tariff was shown to be near the best in {MAX_SCANS} scans"
        )

    rows = [
        (fleet, s.trips, *s.best, s.error) for fleet, s in states.items() if s.trips
    ]
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(TARIFF_SCHEMA.names)
    }
    return fact.sparkSession.createDataFrame(pa.table(columns), TARIFF_SCHEMA)


def _collect_bin_stats(
    trips: DataFrame, states: dict[str, _TariffSearchState]
) -> pd.DataFrame:
    def build_fare_expr(tariff: np.ndarray) -> str:
        base_fare, per_mile, per_minute = map(literal, tariff)
        return f"{base_fare} + {per_mile} * trip_distance + {per_minute} * duration_minutes"

    cases = " ".join(
        f"WHEN {literal(fleet)} THEN {build_fare_expr(s.trial)}"
        for fleet, s in states.items()
    )
    bins = aggregate(
        with_columns(trips, error=f"fare_amount - CASE taxi_type {cases} END"),
        ["taxi_type", *_BIN_EXPRS],
        trips="count(*)",
        miles="avg(trip_distance)",
        minutes="avg(duration_minutes)",
        fare="avg(fare_amount)",
        abs_error="sum(abs(error))",
    )
    return bins.toArrow().to_pandas()


def _fit_lad_regression(bins: pd.DataFrame) -> tuple[np.ndarray, float]:
    """Fit the bins by iteratively reweighted least squares; return the tariff and its MAE."""
    design = np.column_stack([np.ones(len(bins)), bins["miles"], bins["minutes"]])
    fares = bins["fare"].to_numpy()
    weights = bins["trips"].to_numpy() / bins["trips"].sum()
    abs_errors = np.ones(len(bins))
    # Errors are floored at the smoothing value. Decreasing it gradually keeps the fit from stalling.
    for smoothing in np.geomspace(1, 1e-7, 200):
        scale = np.sqrt(weights / np.maximum(abs_errors, smoothing))
        tariff = np.linalg.lstsq(design * scale[:, None], fares * scale, rcond=None)[0]
        abs_errors = np.abs(fares - design @ tariff)
    return tariff, float(weights @ abs_errors)
