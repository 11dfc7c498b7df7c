"""Additive regression on categorical and numeric features.

Spark ML fits one coefficient per category, regardless of cardinality, on pre-aggregated cells. A
fitted model consists of a coefficient table per categorical feature and one SQL expression, so
scoring only takes a few lookups inside generated code.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.expressions import (
    aggregate,
    with_columns,
    literal,
    alias_exprs,
    stack_expr,
)
from flagfall.operators.sizing import Snapshot, create_snapshot
from flagfall.schemas import DOUBLE, LONG, make_schema

_MAX_CATEGORIES = 2**31 - 1
_SOLVER_PARAMS = {"standardization": False, "weightCol": "weight", "maxIter": 300}

# Log-odds are clipped to this magnitude so that predicted probabilities are never exactly 0 or 1.
MAX_LOG_ODDS = 14


@dataclass(frozen=True)
class FeatureSpec:
    """Model features, defined as SQL expressions. Null is treated as a separate category.

    Rows are grouped by all categorical features into training cells, where numeric features are
    averaged. Each numeric feature should therefore have a categorical one that bins it narrowly.
    """

    categories: Mapping[str, str]
    numbers: Mapping[str, str]

    @property
    def codes(self) -> dict[str, str]:
        """SQL expressions that hash each categorical feature, of any type, to an integer."""
        return {name: f"xxhash64({expr})" for name, expr in self.categories.items()}


@dataclass(frozen=True)
class Model:
    """A fitted model as a SQL prediction expression, which is ``None`` without training data.

    Categories unseen during training do not contribute to the prediction.
    """

    expression: str | None
    # Maps each categorical feature's hash expression to a lookup table of ``_code`` and coefficient.
    effects: Mapping[str, Snapshot] = field(default_factory=dict)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Return no rows if the model had no training data."""
        if self.expression is None:
            return with_columns(df.limit(0), **{output_col: "double(NULL)"})
        joined = df
        for hash_expr, table in self.effects.items():
            joined = joined.join(
                table.join_side, F.expr(f"{hash_expr} = _code"), "left"
            ).drop("_code")
        return with_columns(joined, **{output_col: self.expression}).drop(
            *joined.columns[len(df.columns) :]
        )

    def through(self, inverse_link: Callable[[str], str]) -> "Model":
        """Return a copy of the model with ``inverse_link`` applied to its prediction."""
        return replace(
            self, expression=self.expression and inverse_link(self.expression)
        )


def fit_log_linear_regression(
    df: DataFrame, features: FeatureSpec, target: str, shrinkage: float
) -> Model:
    """Fit a multiplicative model of a positive target by ridge regression on its logarithm.

    ``shrinkage`` is roughly the row count at which a category's coefficient is shrunk by half.
    """
    cells = _aggregate_training_cells(
        df, features, weight="count(*)", label=f"avg(ln({target}))"
    )
    ridge = LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS)
    return _fit_additive_model(cells, features, ridge, shrinkage).through(
        "exp({})".format
    )


def fit_logistic_regression(
    df: DataFrame, features: FeatureSpec, outcome: str, shrinkage: float
) -> Model:
    """Fit a regularised logistic regression for the probability that ``outcome`` is true."""

    def clipped_sigmoid(log_odds: str) -> str:
        return f"1 / (1 + exp(-least(greatest({log_odds}, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS})))"

    cells = _aggregate_training_cells(
        df, features, _met=f"count_if({outcome})", _missed=f"count_if(NOT ({outcome}))"
    )
    labels_expr = stack_expr(["label", "weight"], [("1D", "_met"), ("0D", "_missed")])
    examples = cells.selectExpr("*", labels_expr).filter("weight > 0")
    logistic = LogisticRegression(family="binomial", **_SOLVER_PARAMS)
    return _fit_additive_model(examples, features, logistic, shrinkage).through(
        clipped_sigmoid
    )


def _aggregate_training_cells(
    df: DataFrame, features: FeatureSpec, **measures: str
) -> DataFrame:
    means = {name: f"avg({expr})" for name, expr in features.numbers.items()}
    return aggregate(df, alias_exprs(features.codes), **measures, **means)


def _fit_additive_model(
    cells: DataFrame, features: FeatureSpec, estimator: Estimator, shrinkage: float
) -> Model:
    snapshot = create_snapshot(cells, rows="sum(weight)")
    if not snapshot.figures["rows"]:
        return Model(None)

    token_exprs = ", ".join(f"concat('{name}=', {name})" for name in features.codes)
    tokenized = with_columns(snapshot.rows, words=f"array({token_exprs})")
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="indicators", vocabSize=_MAX_CATEGORIES
    )
    vectorizer_model = vectorizer.fit(tokenized)
    assembler = VectorAssembler(
        inputCols=["indicators", *features.numbers], outputCol="features"
    )
    vectors = assembler.transform(vectorizer_model.transform(tokenized))
    fitted_model = estimator.setRegParam(shrinkage / snapshot.figures["rows"]).fit(
        vectors
    )
    feature_names = [*vectorizer_model.vocabulary, *features.numbers]
    coefficients = dict(
        zip(feature_names, fitted_model.coefficients.toArray(), strict=True)
    )

    terms = [literal(fitted_model.intercept)]
    terms += [
        f"{literal(coefficients[name])} * ({expr})"
        for name, expr in features.numbers.items()
    ]
    terms += [f"coalesce(_{name}_effect, 0D)" for name in features.codes]
    spark = cells.sparkSession
    tables = {
        expr: _build_coefficient_table(spark, name, coefficients)
        for name, expr in features.codes.items()
    }
    return Model(" + ".join(terms), tables)


def _build_coefficient_table(
    spark: SparkSession, name: str, coefficients: Mapping[str, float]
) -> Snapshot:
    tokens = [token for token in coefficients if token.startswith(f"{name}=")]
    schema = make_schema(**{"_code": LONG, f"_{name}_effect": DOUBLE})
    columns = [
        [int(token.partition("=")[2]) for token in tokens],
        [coefficients[token] for token in tokens],
    ]
    table = pa.table(columns, schema.names)
    return Snapshot(spark.createDataFrame(table, schema), table.nbytes, {})
