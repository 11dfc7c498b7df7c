"""Estimate the elasticity of demand with respect to price per mile."""

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate
from flagfall.operators.quantiles import QuantileMethod
from flagfall.reports.pricing import aggregate_price_and_demand, prepare_pricing_trips

# Minimum number of observations and minimum variance for a meaningful regression.
MIN_CELLS = 3
MIN_VARIANCE = 1e-12


def fit_price_elasticity(
    fact: DataFrame, zones: DataFrame, method: QuantileMethod = "exact"
) -> DataFrame:
    """Fit an OLS regression of log pickups on log median price per borough, using hourly data.

    The slope is an observed elasticity, not a causal one: traffic raises both price and demand.
    """
    keys = ["pickup_borough", "pickup_date", "pickup_hour"]
    observations = aggregate_price_and_demand(
        prepare_pricing_trips(fact, zones), keys, method
    ).selectExpr(
        "pickup_borough", "ln(median_price_per_mile) AS x", "ln(pickup_count) AS y"
    )
    can_fit = (
        f"count(*) >= {MIN_CELLS} AND least(var_pop(x), var_pop(y)) >= {MIN_VARIANCE}D"
    )
    regr_functions = {
        "elasticity": "regr_slope",
        "intercept": "regr_intercept",
        "r_squared": "regr_r2",
    }
    return aggregate(
        observations,
        ["pickup_borough"],
        cells="count(*)",
        **{
            name: f"if({can_fit}, {function}(y, x), NULL)"
            for name, function in regr_functions.items()
        },
    )
