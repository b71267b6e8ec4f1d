"""Backfill a stream's tables by replaying a stored copy of its feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from pedalcast.sources.landing import Landing


def replay_feed(
    feed_df: DataFrame,
    arrival_order: Column,
    landing: Landing,
    start_query: Callable[[], StreamingQuery],
    n_chunks: int = 3,
) -> None:
    """Write a feed unchanged to the landing zone in chunks of ascending `arrival_order`, running the stream after each.

    `start_query` must start a query that stops once it has caught up. Each run resumes from the query's checkpoint.
    """
    quantiles = [i / n_chunks for i in range(1, n_chunks)]
    boundaries = (
        feed_df.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    remaining_df = feed_df
    for boundary in sorted(set(boundaries or ())):
        landing.land(remaining_df.filter(arrival_order <= boundary))
        start_query().awaitTermination()
        remaining_df = feed_df.filter(arrival_order > boundary)
    landing.land(remaining_df)
    start_query().awaitTermination()
