"""Train and persist a demand model, and use it to predict hourly rides for live weather observations."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from pedalcast import schemas
from pedalcast.functions.times import floor_to_hour
from pedalcast.models import holdout
from pedalcast.models.demand_forecast import (
    DemandModel,
    DemandResponse,
    squared_errors,
    train,
    with_slot,
)
from pedalcast.models.linear import LinearModel
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.plans.places import with_utc
from pedalcast.sources.tables import Table
from pedalcast.workspace import materialize


def train_model(
    demand: DataFrame, places: DataFrame, cutoff: datetime, target: Table
) -> None:
    """Train on hourly demand before `cutoff`. Store per-place parameters as rows and shared ones as table metadata."""
    train_df, _ = holdout.split(
        demand.select("place_id", "date", "temp", "rain", "total_rides"), "date", cutoff
    )
    model = train(materialize(with_slot(train_df, places)))
    target.replace(
        model.scales, response=asdict(model.response), cutoff=cutoff.isoformat()
    )


def load_model(model_table: Table) -> DemandModel:
    """Load the latest model published by `train_model`."""
    scales = model_table.read()
    response = model_table.note("response")
    return DemandModel(
        DemandResponse(response["curve"], LinearModel(**response["weather"])), scales
    )


def predict_demand(
    model: DemandModel, observations: DataFrame, places: DataFrame
) -> DataFrame:
    """Predict rides for the UTC hour of each dated observation whose place has a time zone and was seen in training."""
    utc_df = with_utc(observations, places, "date", "date").filter(isnotnull("date"))
    predictions = model.predict(
        with_slot(utc_df.withColumn("date", floor_to_hour(col("date"))), places)
    )
    return predictions.withColumnRenamed("date", "weather_hour").select(
        *schemas.NOWCASTS.names
    )


def evaluate_predictions(
    predictions: DataFrame, demand: DataFrame, model_table: Table
) -> holdout.Evaluation:
    """Evaluate predictions on hours at or after the model's cutoff. The baseline is each place's training mean."""
    _, test_df = holdout.split(
        demand, "date", datetime.fromisoformat(model_table.note("cutoff"))
    )
    actuals = test_df.select(
        "place_id", col("date").alias("weather_hour"), "total_rides"
    )
    means = model_table.read().select("place_id", "place_mean").distinct()
    eval_df = skew_safe_join(
        predictions.join(actuals, ["place_id", "weather_hour"]), means, ["place_id"]
    )
    return holdout.log_evaluation(
        "demand nowcast",
        predictions,
        eval_df.agg(*alias_columns(squared_errors())).first().asDict(),
    )
