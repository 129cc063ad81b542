"""Linear models trained with Spark ML and applied as SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barlane.functions.sql import comma_separated
from barlane.workspace import cached


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def expression(self) -> str:
        """Return the linear predictor as a SQL expression."""
        terms = (f"({weight!r}D) * {name}" for name, weight in self.weights.items())
        return "(" + " + ".join([f"({self.intercept!r}D)", *terms]) + ")"


def fit_least_squares(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    fallback_model: LinearModel,
) -> LinearModel:
    """Fit a linear regression. Ridge regularization allows fitting on any number of rows.

    Returns `fallback_model` only if `df` is empty.
    """
    training_data = _build_training_data(df, feature_columns, label_column)
    if training_data.isEmpty():
        return fallback_model
    model = LinearRegression(solver="normal", regParam=1e-6).fit(training_data)
    return _to_linear_model(model, feature_columns)


def fit_logistic(
    df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> LinearModel:
    """Fit a logistic regression for the log-odds of boolean `label_column`, on any number of rows.

    Single-class data carries no information about the features, so only the intercept is fitted,
    with a pseudocount of 0.5 per class. Empty input yields a probability of 0.5.
    """
    training_data = _build_training_data(df, feature_columns, label_column)
    total_count, positive_count = training_data.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, total_count):
        return LinearModel(
            math.log((positive_count + 0.5) / (total_count - positive_count + 0.5)), {}
        )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    with cached(training_data):
        return _to_linear_model(estimator.fit(training_data), feature_columns)


def build_feature_vector(feature_columns: Sequence[str]) -> Column:
    """Assemble the given columns into a Spark ML `features` vector."""
    return array_to_vector(expr(f"array({comma_separated(feature_columns)})")).alias(
        "features"
    )


def _build_training_data(
    df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> DataFrame:
    return df.select(
        build_feature_vector(feature_columns), expr(f"double({label_column}) AS label")
    )


def _to_linear_model(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel,
    feature_columns: Sequence[str],
) -> LinearModel:
    """Convert a Spark ML model, rounding off the digits that vary with task completion order."""
    weights = (round(weight, 6) for weight in model.coefficients.toArray().tolist())
    return LinearModel(round(model.intercept, 6), dict(zip(feature_columns, weights)))
