"""Enrich rides with weather data and analyse hourly and daily demand against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    month,
    pmod,
    struct,
    timestamp_add,
    try_divide,
    unix_date,
    when,
    year,
)

from pedalcast.functions.aggregates import safe_corr, sum_columns
from pedalcast.functions.comfort import HEAVY_RAIN_ABOVE, comfort_index
from pedalcast.functions.labels import first_matching_label
from pedalcast.functions.times import (
    HOUR_SECONDS,
    WEEK_SECONDS,
    floor_to_hour,
    to_epoch,
)
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.operators.ordered import with_preceding_max, with_previous
from pedalcast.plans import hourly, polls
from pedalcast.plans.places import with_utc
from pedalcast.plans.ridership import ride_counts
from pedalcast.schemas import MEASURES
from pedalcast.workspace import materialize


def with_weather_hour(rides: DataFrame, places: DataFrame) -> DataFrame:
    """Add each ride's start time in UTC (`started_utc`) and that time truncated to the hour (`weather_hour`)."""
    rides_utc = with_utc(rides, places, "started_at", "started_utc")
    return rides_utc.withColumn("weather_hour", floor_to_hour(col("started_utc")))


def with_comfort_rating(weather: DataFrame) -> DataFrame:
    """Add the `comfort_index` assigned to rides, computed from hourly measures; null if the temperature is missing."""
    return weather.withColumn("comfort_index", when(isnotnull("temp"), comfort_index()))


def with_weather(
    rides: DataFrame, hours: DataFrame, places: DataFrame, rated: bool = False
) -> DataFrame:
    """Add the weather measures and `comfort_index` for each ride's start hour; null if no hour matches.

    Set `rated` if `with_comfort_rating` was already applied to `hours`. The measures are then not required, and only
    the index is added.
    """
    weather_cols = ["comfort_index"] if rated else MEASURES
    # Use a dedicated join key so that both sides come directly from a shuffle. Only then can adaptive query
    # execution split a skewed hour, or the null hour of a place without a time zone.
    weather = hours.select(
        "place_id", to_epoch(col("date")).alias("_hour"), *weather_cols
    )
    keyed_rides = with_weather_hour(rides, places).withColumn(
        "_hour", to_epoch(col("weather_hour"))
    )
    joined = keyed_rides.join(
        weather.hint("merge"), ["place_id", "_hour"], "left"
    ).drop("_hour")
    return joined if rated else with_comfort_rating(joined)


def with_latest_observation(
    rides: DataFrame, observations: DataFrame, max_age_minutes: int = 60
) -> DataFrame:
    """As-of join each ride to the latest live observation at its start, dropping rides without a recent one.

    Both inputs are in local time. Time is bucketed into periods of `max_age_minutes`, and each period collects its own
    and the previous period's observations (at most one per minute) into an array. Each ride then matches at most one
    array, so the join does not fan out.
    """
    max_age_seconds = max_age_minutes * 60
    period = floor(to_epoch(col("date")) / max_age_seconds)
    candidates = (
        polls.get_latest_per_place_and_date(observations)
        .withColumn("_period", explode(array(period, period + 1)))
        .groupBy("place_id", "_period")
        .agg(
            collect_list(
                struct(col("date").alias("observed_at"), "poll_seq", *MEASURES)
            ).alias("_candidates")
        )
    )
    started_at = col("started_at")
    cutoff = timestamp_add("SECOND", lit(-max_age_seconds), started_at)
    latest = array_max(
        F.filter(
            "_candidates", lambda obs: obs["observed_at"].between(cutoff, started_at)
        )
    )
    matched = (
        rides.withColumn("_period", floor(to_epoch(started_at) / max_age_seconds))
        .join(materialize(candidates), ["place_id", "_period"])
        .select(*rides.columns, inline(array(latest)))
    )
    return polls.with_comfort(matched.filter(isnotnull("poll_seq")))


def hourly_demand(rides: DataFrame, hours: DataFrame, places: DataFrame) -> DataFrame:
    """Count the rides started in every weather hour of each place that has rides, filling empty hours with zero."""
    by_hour = with_weather_hour(rides, places).groupBy(
        "place_id", col("weather_hour").alias("date")
    )
    counts = materialize(by_hour.agg(*ride_counts(bike_types=["electric_bike"])))
    active_place_hours = skew_safe_join(
        hours, counts.select("place_id").distinct(), ["place_id"], "left_semi"
    )
    weather = polls.with_comfort(
        active_place_hours.select("place_id", "date", *MEASURES)
    )
    joined = weather.join(counts.hint("merge"), ["place_id", "date"], "left")
    return joined.fillna(0, counts.drop("place_id", "date").columns)


def daily_demand(demand: DataFrame) -> DataFrame:
    """Aggregate `hourly_demand` by UTC day, with a rolling mean of rides over 7 calendar days, ignoring missing days."""
    week_window = (
        Window.partitionBy("place_id")
        .orderBy(unix_date("weather_day"))
        .rangeBetween(-6, 0)
    )
    return (
        demand.groupBy("place_id", col("date").cast("date").alias("weather_day"))
        .agg(
            *_demand_aggregates("total_rides", "casual_rides"),
            *alias_columns(hourly.daily_aggregates()),
        )
        .withColumn("rides_7d_mean", avg("total_rides").over(week_window))
    )


def filter_full_days(demand: DataFrame) -> DataFrame:
    """Return the `daily_demand` rows that cover all 24 hours and are therefore comparable."""
    return daily_demand(demand).filter(col("n_hours") == 24)


def aggregate_by_comfort(demand: DataFrame) -> DataFrame:
    """Compute rides per hour by place, month and comfort level, and the `lift` over the place's monthly average."""
    month_window = Window.partitionBy("place_id", "year", "month")
    baseline_rate = F.sum("total_rides").over(month_window) / F.sum("n_hours").over(
        month_window
    )
    return (
        demand.groupBy(
            "place_id",
            year("date").alias("year"),
            month("date").alias("month"),
            "comfort_index",
        )
        .agg(*_demand_aggregates("total_rides", "member_rides", "casual_rides"))
        .withColumn("rides_per_hour", col("total_rides") / col("n_hours"))
        .withColumn("lift", try_divide("rides_per_hour", baseline_rate))
    )


def aggregate_by_weather_band(
    demand: DataFrame, temp_band_width: int = 10
) -> DataFrame:
    """Compute demand, casual share and electric share by temperature band and rain band, across all places."""
    temp_band = (
        floor(col("temp") / temp_band_width).cast("double") * temp_band_width
    ).try_cast("int")
    rain_band = first_matching_label(
        {"heavy": col("rain") > HEAVY_RAIN_ABOVE, "light": col("rain") > 0}, "dry"
    )
    rides = F.sum("total_rides")
    return demand.groupBy(
        temp_band.alias("temp_band"), rain_band.alias("rain_band")
    ).agg(
        *_demand_aggregates("total_rides"),
        (rides / count("*")).alias("rides_per_hour"),
        try_divide(F.sum("casual_rides"), rides).alias("casual_share"),
        try_divide(F.sum("electric_bike_rides"), rides).alias("electric_share"),
    )


def weather_correlation(demand: DataFrame, min_days: int = 3) -> DataFrame:
    """Correlate each place's daily rides with temperature, humidity and rain, using only full days."""
    measures = {"temp": "temp_mean", "humidity": "humidity_mean", "rain": "rain_total"}
    correlations = {
        f"{name}_correlation": when(
            count("*") >= min_days, safe_corr(col("total_rides"), col(measure))
        )
        for name, measure in measures.items()
    }
    return (
        filter_full_days(demand)
        .groupBy("place_id")
        .agg(count("*").alias("n_days"), *alias_columns(correlations))
    )


def find_rain_spells(demand: DataFrame) -> DataFrame:
    """Find each run of consecutive rainy hours, with its ride count and that of the same hours a week earlier.

    The prior-week count is null unless all of those hours are present. A spell continues only if the place's previous
    row is rainy and exactly one hour earlier, so in sub-hourly data a dry row between two rainy hours splits the spell.
    """
    place_keys, epoch = ["place_id"], col("second")
    weekly_window = Window.partitionBy(
        "place_id", pmod(epoch, lit(WEEK_SECONDS))
    ).orderBy(epoch)
    prior_week_rides = when(
        lag(epoch).over(weekly_window) == epoch - WEEK_SECONDS,
        lag("total_rides").over(weekly_window),
    )
    with_epoch = demand.select(
        "place_id", "date", "rain", "total_rides", to_epoch(col("date")).alias("second")
    )
    hours = materialize(with_epoch.withColumn("week_before", prior_week_rides))
    continues_spell = (col("previous.rain") > 0) & (
        col("previous.second") + HOUR_SECONDS == epoch
    )
    rainy_hours = with_previous(
        hours, place_keys, epoch, ["second", "rain"], hourly.BUCKET_SECONDS
    ).filter(col("rain") > 0)
    with_spell_start = rainy_hours.withColumn(
        "begun", when(continues_spell, None).otherwise(col("date"))
    )
    return (
        with_preceding_max(
            with_spell_start,
            place_keys,
            epoch,
            col("begun"),
            "begun_earlier",
            hourly.BUCKET_SECONDS,
        )
        .groupBy("place_id", coalesce("begun", "begun_earlier").alias("first_hour"))
        .agg(
            F.max("date").alias("last_hour"),
            count("*").alias("n_hours"),
            F.sum("rain").alias("rain_total"),
            F.sum("total_rides").alias("total_rides"),
            when(count("week_before") == count("*"), F.sum("week_before")).alias(
                "rides_week_before"
            ),
        )
    )


def _demand_aggregates(*counts: str) -> list[Column]:
    return [count("*").alias("n_hours"), *sum_columns(*counts)]
