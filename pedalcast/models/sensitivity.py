"""Estimate the effect of weather and weekends on each place's daily rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from pedalcast.functions.aggregates import has_variance
from pedalcast.functions.labels import all_of
from pedalcast.functions.times import is_weekend
from pedalcast.operators.columns import alias_columns

# A regressor is treated as collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def weather_sensitivity(daily_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each place's daily rides on temperature, rain and a weekend indicator by ordinary least squares.

    A single aggregation computes each place's means and covariances, from which the fit is solved in closed form. The
    estimates are null if there is no unique solution or the ride count is constant.
    """
    regressors = {
        "per_degree": col("temp_mean"),
        "per_mm_rain": col("rain_total"),
        "weekend_effect": is_weekend(col("weather_day")).cast("double"),
    }
    variables = {**regressors, "rides": col("total_rides").cast("double")}
    moments = daily_df.groupBy("place_id").agg(
        count("*").alias("n_days"),
        all_of(has_variance(values) for values in variables.values()).alias("solvable"),
        *(avg(values).alias(f"mean_{name}") for name, values in variables.items()),
        *(
            var_pop(values).alias(f"variance_{name}")
            for name, values in variables.items()
        ),
        *(
            covar_pop(variables[row], variables[column]).alias(f"{row}_by_{column}")
            for row in variables
            for column in variables
        ),
    )
    solved = moments.filter(col("n_days") >= min_days)
    for name in regressors:
        solved = _eliminate_pivot(solved, name, list(variables))

    slopes = {name: _matrix_element(name, "rides") for name in regressors}
    estimates = {
        "intercept": col("mean_rides")
        - sum(slope * col(f"mean_{name}") for name, slope in slopes.items()),
        **slopes,
        "r_squared": 1
        - try_divide(_matrix_element("rides", "rides"), col("variance_rides")),
    }
    estimates_or_null = {
        name: when(col("solvable"), value) for name, value in estimates.items()
    }
    return solved.select("place_id", "n_days", *alias_columns(estimates_or_null))


def _eliminate_pivot(matrices: DataFrame, pivot: str, names: list[str]) -> DataFrame:
    """Apply one Gauss-Jordan elimination step to each row's covariance matrix, updating only columns after `pivot`."""
    entries = {}
    for column in names[names.index(pivot) + 1 :]:
        scaled = try_divide(
            _matrix_element(pivot, column), _matrix_element(pivot, pivot)
        )
        for row in names:
            reduced = (
                _matrix_element(row, column) - _matrix_element(row, pivot) * scaled
            )
            entries[f"{row}_by_{column}"] = scaled if row == pivot else reduced
    is_independent = (
        _matrix_element(pivot, pivot)
        > col(f"variance_{pivot}") * _COLLINEARITY_TOLERANCE
    )
    return matrices.withColumns(
        {**entries, "solvable": col("solvable") & is_independent}
    )


def _matrix_element(row: str, column: str) -> Column:
    return col(f"{row}_by_{column}")
