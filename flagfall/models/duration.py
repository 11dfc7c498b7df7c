"""Predict trip duration from distance, route and time of day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from flagfall.functions.calendar import day_type
from flagfall.functions.conditions import MAX_MILES, MIN_MILES, MIN_SECONDS, in_range
from flagfall.functions.measures import DURATIONS
from flagfall.models.regression import FeatureSpec, Model, fit_log_linear_regression
from flagfall.operators.cleaning import filter_loadable_trips
from flagfall.operators.filters import filter_dates, filter_distance
from flagfall.operators.joins import ROUTE

# A duration over three hours almost certainly means the meter was left running.
MAX_SECONDS = 10_800

FEATURES = FeatureSpec(
    categories={
        "pickup": "pickup_location_id",
        "dropoff": "dropoff_location_id",
        "traffic": f"concat({day_type('date(pickup_datetime)')}, hour(pickup_datetime))",
        "distance": "floor(ln(trip_distance) * 4)",
    },
    numbers={
        "log_miles": "ln(trip_distance)",
        "log_miles_squared": "pow(ln(trip_distance), 2)",
    },
)


def prepare_labelled_trips(raw: DataFrame) -> DataFrame:
    """Keep raw trips with a plausible distance and duration, and add the ``actual_seconds`` label."""
    trips = filter_distance(
        filter_loadable_trips(raw), MIN_MILES, MAX_MILES
    ).selectExpr(
        "pickup_datetime",
        *ROUTE,
        "trip_distance",
        f"{DURATIONS['duration_seconds']} AS actual_seconds",
    )
    return trips.filter(in_range("actual_seconds", MIN_SECONDS, MAX_SECONDS))


def train_duration_model(trips: DataFrame) -> Model:
    """Fit a log-linear duration model on the output of :func:`prepare_labelled_trips`."""
    return fit_log_linear_regression(trips, FEATURES, "actual_seconds", shrinkage=2)


def predict_trip_duration(
    raw: DataFrame, split_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on trips before ``split_date`` and return the rest with ``predicted_seconds``."""
    trips = prepare_labelled_trips(raw)
    model = train_duration_model(
        filter_dates(trips, end=split_date - timedelta(days=1))
    )
    return model.score(filter_dates(trips, start=split_date), "predicted_seconds")
