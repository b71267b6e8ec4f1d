"""Forecast each place's monthly rides from trend, seasonality and typical weather.

Log rides per day are modelled in two stages. First, a pooled regression on data demeaned by place estimates growth,
seasonality and weather effects, so a place with a short history still gets estimates for seasons it has not observed.
The residuals then give each place its own level, growth rate and uncertainty.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    exp,
    explode,
    greatest,
    last_day,
    least,
    lit,
    log,
    make_date,
    month,
    sequence,
    sin,
    sqrt,
    struct,
    var_pop,
    when,
)

from pedalcast.functions.aggregates import deterministic_sum
from pedalcast.functions.times import to_month_index, from_month_index
from pedalcast.models import features, linear
from pedalcast.operators.columns import alias_columns
from pedalcast.workspace import materialize

_CLIMATE_FEATURES = ("warmth", "warmth_squared", "wet")

# Per-place priors: the standard deviation of monthly residuals around the trend, the weight of that prior in months,
# and the standard deviation of a place's yearly growth around the pooled growth rate.
_PRIOR_NOISE = 0.15
_PRIOR_MONTHS = 4
_PRIOR_GROWTH = 0.1


def ridership_outlook(
    rides: DataFrame,
    hourly_weather: DataFrame,
    horizon: int = 12,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast monthly `projected_rides` after each place's last ride, with a prediction interval at `coverage`."""
    months = materialize(
        _with_climate(_build_month_spine(rides, horizon), hourly_weather)
    )
    pooled_prediction = _fit_pooled_model(months.filter(_is_past())).predictor(
        _build_features()
    )

    scaled_precision = col("time_spread") + col("noise") / _PRIOR_GROWTH**2
    place_growth = col("drift") / scaled_precision
    expected = col("days") * exp(
        pooled_prediction + col("level") + place_growth * col("elapsed")
    )
    variance = col("noise") * (
        1 + 1 / col("n_months") + col("elapsed") ** 2 / scaled_precision
    )
    margin = exp(sqrt(variance) * NormalDist().inv_cdf((1 + coverage) / 2))
    forecast = {
        "projected_rides": expected,
        "low_rides": expected / margin,
        "high_rides": expected * margin,
    }

    future = _with_residual_trend(months, pooled_prediction).filter(~_is_past())
    return future.select(
        "place_id",
        "year",
        "month",
        "months_ahead",
        *(F.round(forecast[n], 1).alias(n) for n in forecast),
    )


def _fit_pooled_model(history: DataFrame) -> linear.LinearModel:
    """Fit a fixed-effects regression, demeaning by place so that differences in place size have no effect."""
    feature_cols = _build_features()
    place_window = Window.partitionBy("place_id")
    demeaned = {
        name: value - avg(value).over(place_window)
        for name, value in {**feature_cols, "rate": _log_rate()}.items()
    }
    return linear.fit(
        history.select(*alias_columns(demeaned)),
        {name: col(name) for name in feature_cols},
        col("rate"),
    )


def _with_residual_trend(months: DataFrame, pooled_prediction: Column) -> DataFrame:
    """Add the per-place statistics for fitting a linear trend to the pooled model's residuals."""
    place_window = Window.partitionBy("place_id")
    years = _build_features()["years"]
    residual = col("residual")
    past_years = when(_is_past(), years)
    n_months = count(residual).over(place_window)
    sum_of_squares = (
        var_pop(residual).over(place_window) * n_months
        + _PRIOR_MONTHS * _PRIOR_NOISE**2
    )
    statistics = {
        "n_months": n_months,
        "level": avg(residual).over(place_window),
        "noise": sum_of_squares / (n_months - 1 + _PRIOR_MONTHS),
        "elapsed": years - avg(past_years).over(place_window),
        "time_spread": var_pop(past_years).over(place_window) * n_months,
        "drift": covar_pop(past_years, residual).over(place_window) * n_months,
    }
    return months.withColumn(
        "residual", when(_is_past(), _log_rate() - pooled_prediction)
    ).withColumns(statistics)


def _is_past() -> Column:
    return col("months_ahead") <= 0


def _log_rate() -> Column:
    return log(col("total_rides") / col("days"))


def _build_features() -> dict[str, Column]:
    angle = col("month") * (2 * math.pi / 12)
    seasonality = {"season_sine": sin(angle), "season_cosine": cos(angle)}
    return {
        "years": col("months_ahead") / 12,
        **seasonality,
        **{name: col(name) for name in _CLIMATE_FEATURES},
    }


def _build_month_spine(rides: DataFrame, horizon: int) -> DataFrame:
    """Return one row per place for each month with rides and each forecast month, with its operating `days`."""
    place_window = Window.partitionBy("place_id")
    ride_date = col("started_at").cast("date")
    month_index = col("number")
    place_bounds = {
        "first_day": F.min("first_day").over(place_window),
        "last_day": F.max("last_day").over(place_window),
        "last_number": F.max(month_index).over(place_window),
    }
    end_index = when(
        month_index == col("last_number"), month_index + horizon
    ).otherwise(month_index)
    month_start = make_date("year", "month", lit(1))
    month_end = least(
        last_day(month_start), when(col("months_ahead") == 0, col("last_day"))
    )
    return (
        rides.groupBy(
            "place_id",
            to_month_index(col("start_year"), col("start_month")).alias("number"),
        )
        .agg(
            count("*").alias("total_rides"),
            F.min(ride_date).alias("first_day"),
            F.max(ride_date).alias("last_day"),
        )
        .withColumns(place_bounds)
        .withColumn("number", explode(sequence(month_index, end_index)))
        .withColumns(
            {
                "months_ahead": month_index - col("last_number"),
                **from_month_index(month_index),
            }
        )
        .withColumn("days", datediff(month_end, greatest(month_start, "first_day")) + 1)
        .select("place_id", "year", "month", "months_ahead", "total_rides", "days")
    )


def _with_climate(months: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Add each place's average weather features for each calendar month.

    A month with no weather data is imputed as the mean across places plus the place's average offset from that mean.
    """
    weather = features.weather()
    place_climate = materialize(
        hourly_weather.groupBy("place_id", month("date").alias("month")).agg(
            *alias_columns(
                {
                    name: deterministic_sum(weather[name].cast("double")) / count("*")
                    for name in _CLIMATE_FEATURES
                }
            )
        )
    )
    overall_climate = place_climate.groupBy("month").agg(
        struct(*(avg(name).alias(name) for name in _CLIMATE_FEATURES)).alias("overall")
    )

    def impute_feature(name: str) -> Column:
        overall_mean = col("overall")[name]
        offset = avg(col(name) - overall_mean).over(Window.partitionBy("place_id"))
        return coalesce(
            name,
            overall_mean + offset,
            overall_mean,
            avg(name).over(Window.partitionBy("place_id")),
            lit(0.0),
        )

    # `overall_climate` has one row per calendar month, so it is safe to broadcast.
    joined = months.join(place_climate, ["place_id", "month"], "left").join(
        broadcast(overall_climate), "month", "left"
    )
    return joined.withColumns(
        {name: impute_feature(name) for name in _CLIMATE_FEATURES}
    ).drop("overall")
