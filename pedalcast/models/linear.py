"""Generalized linear models, fitted with MLlib and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from pedalcast.operators.columns import alias_columns
from pedalcast.workspace import materialize_with_metric

# The last digits of fitted coefficients depend on task completion order. Rounding makes predictions reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and one coefficient per named feature."""

    intercept: float
    coefficients: Mapping[str, float]

    def predictor(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor, without applying the inverse link function."""
        terms = (
            _to_double_or_zero(features[name]) * weight
            for name, weight in self.coefficients.items()
            if weight
        )
        return sum(terms, lit(self.intercept))


ZERO_MODEL = LinearModel(0.0, {})


def fit(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: str = "gaussian",
    weight: Column | int = 1,
) -> LinearModel:
    """Fit a GLM of the given family with its default link. Null features count as 0; empty input returns `ZERO_MODEL`.

    A ridge penalty equivalent to one example keeps the solution finite and unique with few examples or collinear features.
    """
    feature_columns = {
        name: _to_double_or_zero(feature) for name, feature in features.items()
    }
    train_df = df.select(
        *alias_columns(
            feature_columns
            | {
                "label": _to_double_or_zero(label),
                "weight": _to_double_or_zero(lit(weight)),
            }
        )
    )
    non_constant_sql = ", ".join(
        f"max({name}) > min({name}) AS {name}" for name in features
    )
    train_df, stats = materialize_with_metric(
        train_df, expr(f"struct(sum(weight) AS weight, {non_constant_sql})")
    )
    if not stats["weight"]:
        return ZERO_MODEL

    # Drop constant features: MLlib leaves them unpenalized, then falls back to a solver that stops short of the optimum.
    non_constant_features = [name for name in features if stats[name]]
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1 / stats["weight"], tol=1e-4
    )
    model = regression.fit(
        VectorAssembler(
            inputCols=non_constant_features, outputCol="features"
        ).transform(train_df)
    )
    coefficients = model.coefficients.toArray().round(_DECIMALS).tolist()
    return LinearModel(
        round(model.intercept, _DECIMALS),
        dict(zip(non_constant_features, coefficients, strict=True)),
    )


def _to_double_or_zero(column: Column) -> Column:
    return coalesce(column.cast("double"), lit(0.0))
