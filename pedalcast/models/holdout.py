"""Evaluate models on a time-based holdout set."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from pedalcast.functions.times import time_literal
from pedalcast.operators.columns import alias_columns
from pedalcast.workspace import materialize_with_metric

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Holdout predictions and their evaluation metrics. A metric is None if there is no data to compute it from."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def split(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into a training set (before `cutoff`) and a test set (at or after it)."""
    is_before_cutoff = col(time_column) < time_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def evaluate(
    model: str, predictions: DataFrame, columns: list[str], **metrics: Column
) -> Evaluation:
    """Materialize the predictions and compute aggregate `metrics` in one pass, log the metrics and select `columns`."""
    materialized_df, metric_values = materialize_with_metric(
        predictions, struct(*alias_columns(metrics))
    )
    return log_evaluation(
        model, materialized_df.select(*columns), metric_values.asDict()
    )


def log_evaluation(
    model: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> Evaluation:
    """Log a model's holdout metrics and return them with the predictions."""
    log.info("%s on held-out rows: %s", model, metrics)
    return Evaluation(predictions, metrics)
