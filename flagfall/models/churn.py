"""Predict which of a fleet's travel patterns (signatures) will churn by the next quarter."""

from pyspark.sql import DataFrame

from flagfall.functions.codes import PAYMENTS, label_to_code
from flagfall.functions.conditions import Cohort
from flagfall.functions.expressions import aggregate, any_of, with_columns, over
from flagfall.models.regression import FeatureSpec, fit_logistic_regression
from flagfall.operators.joins import ROUTE, SIGNATURE_KEYS
from flagfall.operators.sizing import checkpoint_df, create_snapshot
from flagfall.reports.migration import ROUTE_PAYMENT_KEYS, filter_trips_with_signature

# A single trip on a busy route at a busy hour is more likely to recur than an isolated one, so the
# features include the expected trip count for the route and hour as well as the observed count.
FEATURES = FeatureSpec(
    categories={
        "payment": "payment_type",
        "seen": "floor(ln(trips) * 3)",
        "expected": "floor(ln(expected_trips) * 3)",
        "route": "floor(ln(route_trips) * 3)",
    },
    numbers={
        "log_seen": "ln(trips)",
        "log_expected": "ln(expected_trips)",
        "log_route": "ln(route_trips)",
    },
)


def predict_signature_churn(
    fact: DataFrame,
    fleet: str = "yellow",
    months: tuple[int, int, int] = (202401, 202404, 202407),
) -> DataFrame:
    """Predict the probability that each signature in the second month is absent in the third.

    The model is trained on first-month signatures, labelled by whether they churned in the second.
    The third month is used only for the ``churned`` evaluation label.
    """
    cohorts = dict(
        zip(("past", "present", "future"), (Cohort(fleet, m).condition for m in months))
    )
    counts = checkpoint_df(
        aggregate(
            filter_trips_with_signature(fact.filter(any_of(*cohorts.values()))),
            SIGNATURE_KEYS,
            **{name: f"count_if({condition})" for name, condition in cohorts.items()},
        )
    )
    train_df = _build_monthly_features(counts, "past", "present")
    model = fit_logistic_regression(train_df, FEATURES, "churned", shrinkage=10)
    return model.score(
        _build_monthly_features(counts, "present", "future"), "churn_probability"
    ).selectExpr(
        *ROUTE,
        f"{label_to_code('payment_type', PAYMENTS)} AS payment_code",
        "pickup_hour",
        "trips AS april_trips",
        "churned",
        "churn_probability",
    )


def _build_monthly_features(
    counts: DataFrame, month_col: str, next_month_col: str
) -> DataFrame:
    """Build signature features from one month's data only. Window partitions have at most 24 rows."""
    signatures = counts.filter(f"{month_col} > 0").selectExpr(
        *SIGNATURE_KEYS, f"{month_col} AS trips", f"{next_month_col} = 0 AS churned"
    )
    location_hour_keys = ["pickup_location_id", "pickup_hour"]
    location_total = f"sum(trips) {over(['pickup_location_id'])}"
    hourly_shares = aggregate(
        signatures, location_hour_keys, trips="sum(trips)"
    ).selectExpr(
        *location_hour_keys, f"(trips + 1) / ({location_total} + 24) AS hour_share"
    )
    features = with_columns(
        signatures.join(create_snapshot(hourly_shares).join_side, location_hour_keys),
        route_trips=f"sum(trips) {over(ROUTE_PAYMENT_KEYS)}",
    )
    return with_columns(features, expected_trips="route_trips * hour_share")
