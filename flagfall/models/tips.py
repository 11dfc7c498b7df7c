"""Generous-tip prediction for card-paid trips. Only card tips are recorded reliably."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from flagfall.functions.codes import CARD, PAYMENTS, RATECODES, code_to_label
from flagfall.functions.expressions import with_columns, literal
from flagfall.functions.money import to_cents
from flagfall.models.regression import FeatureSpec, Model, fit_logistic_regression
from flagfall.operators.cleaning import default_measures, filter_loadable_trips
from flagfall.operators.filters import filter_dates, filter_fare
from flagfall.operators.joins import lookup_zone

# A tip of at least 20% of the fare.
GENEROUS_TIP_CONDITION = f"5D * {to_cents('tip_amount')} >= {to_cents('fare_amount')}"

# The tip and total amounts are excluded to avoid target leakage.
FEATURES = FeatureSpec(
    categories={
        "fleet": "taxi_type",
        "zone": "pickup_location_id",
        "borough": "pickup_borough",
        "area": "pickup_service_zone",
        "destination": "dropoff_service_zone",
        "tariff": code_to_label("ratecode_id", RATECODES),
        "hour": "hour(pickup_datetime)",
        "fare": "floor(ln(fare_amount) * 3)",
    },
    numbers={"log_fare": "least(ln(fare_amount), 10D)"},
)


def prepare_card_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter to card trips with a valid fare, and add zone attributes and the ``generous`` label."""
    is_card_payment = f"{code_to_label('payment_type', PAYMENTS)} = {literal(CARD)}"
    trips = filter_fare(
        default_measures(filter_loadable_trips(raw).filter(is_card_payment))
    )
    trips = lookup_zone(trips, zones, ["borough", "service_zone"])
    trips = lookup_zone(trips, zones, ["service_zone"], "dropoff_location_id")
    return with_columns(trips, generous=f"({GENEROUS_TIP_CONDITION}) IS TRUE")


def train_tip_model(trips: DataFrame) -> Model:
    """Train the generous-tip classifier on the output of :func:`prepare_card_trips`."""
    return fit_logistic_regression(trips, FEATURES, "generous", shrinkage=25)


def predict_generous_tip(
    raw: DataFrame, zones: DataFrame, split_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on card trips before ``split_date`` and score the rest with a ``probability``."""
    trips = prepare_card_trips(raw, zones)
    model = train_tip_model(filter_dates(trips, end=split_date - timedelta(days=1)))
    return model.score(filter_dates(trips, start=split_date), "probability").select(
        "taxi_type",
        "pickup_datetime",
        "pickup_location_id",
        "fare_amount",
        "generous",
        "probability",
    )
