"""Aggregate cleaned rides into counts and durations by rider type, bike type and time period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    inline,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from pedalcast.functions.aggregates import exact_mean, sum_columns
from pedalcast.functions.geo import distance_km, is_valid_coordinate
from pedalcast.functions.labels import first_matching_label
from pedalcast.functions.numbers import to_hundredths, mean_of_hundredths
from pedalcast.functions.times import to_month_index, from_month_index
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.history import ScdConfig, classify_changes
from pedalcast.operators.ordered import running_peak
from pedalcast.plans.rides import (
    MAX_DURATION_MINUTES,
    filter_plausible_durations,
    drop_duration_outliers,
)

# Categories with their own count column. Matching is exact; any other value counts only toward the total.
RIDER_TYPES = ("member", "casual")
BIKE_TYPES = ("electric_bike", "docked_bike", "classic_bike")

COUNT_COLUMNS = tuple(
    f"{category}_rides" for category in ("total", *RIDER_TYPES, *BIKE_TYPES)
)
_HOURS_PER_WEEK = 7 * 24


def ride_counts(
    rider_types: Sequence[str] = RIDER_TYPES,
    bike_types: Sequence[str] = BIKE_TYPES,
    weight: Column | int = 1,
) -> list[Column]:
    """Return aggregate expressions for `total_rides` and each `<category>_rides`. A `weight` of -1 retracts a ride."""
    conditions = {name: col("member_casual") == name for name in rider_types}
    conditions |= {name: col("rideable_type") == name for name in bike_types}
    counts = {
        f"{name}_rides": F.sum(when(condition, weight).otherwise(0))
        for name, condition in conditions.items()
    }
    return alias_columns({"total_rides": F.sum(lit(weight)), **counts})


def start_month() -> list[Column]:
    """Return grouping columns for the `year` and `month` in which a ride started."""
    return [col("start_year").alias("year"), col("start_month").alias("month")]


def monthly_totals(
    rides: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Compute monthly ride counts and total `duration_hundredths`. Results are additive over disjoint sets of rides."""
    total_duration = F.sum(to_hundredths(col("duration")) * weight).alias(
        "duration_hundredths"
    )
    return rides.groupBy(*by, *start_month()).agg(
        *ride_counts(weight=weight), total_duration
    )


def with_average_duration(totals_df: DataFrame) -> DataFrame:
    """Replace the summed `duration_hundredths` with the exact `average_duration`."""
    average = mean_of_hundredths(col("duration_hundredths"), col("total_rides"))
    return totals_df.withColumn("average_duration", average).drop("duration_hundredths")


def monthly_summary(rides: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count monthly rides by rider type and bike type, with their average duration. Outliers are included."""
    return with_average_duration(monthly_totals(rides, by))


def sort_by_period(summary_df: DataFrame) -> DataFrame:
    """Sort a monthly table by year, then month."""
    return summary_df.orderBy("year", "month")


def restatements(published_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the months that differ between two monthly summaries, with the new metrics and the ride count delta."""
    scd_config = ScdConfig(
        keys=("year", "month"), checked=(*COUNT_COLUMNS, "average_duration")
    )
    diff_df = classify_changes(published_df, recomputed_df, scd_config)
    new_counts = {name: coalesce(col("new")[name], lit(0)) for name in COUNT_COLUMNS}
    return diff_df.filter(col("change") != "unchanged").select(
        "year",
        "month",
        first_matching_label(
            {"added": isnull("old"), "removed": isnull("new")}, "revised"
        ).alias("change"),
        *alias_columns(new_counts),
        "new.average_duration",
        (new_counts["total_rides"] - coalesce("old.total_rides", lit(0))).alias(
            "total_delta"
        ),
    )


def outlier_impact(
    rides: DataFrame, max_duration: float = MAX_DURATION_MINUTES
) -> DataFrame:
    """Compute each place's monthly average duration with and without the rides longer than `max_duration`."""
    duration = col("duration")
    return rides.groupBy("place_id", *start_month()).agg(
        count("*").alias("total_rides"),
        count_if(duration > max_duration).alias("long_rides"),
        count_if(duration <= 0).alias("nonpositive_rides"),
        exact_mean(duration).alias("average_duration"),
        exact_mean(when(duration <= max_duration, duration)).alias(
            "average_within_limit"
        ),
    )


def monthly_series(rides: DataFrame) -> DataFrame:
    """Return each place's monthly `total_rides`, zero-filled from first to last ride; `number` is the month index."""
    counts_df = rides.groupBy(
        "place_id",
        to_month_index(col("start_year"), col("start_month")).alias("ridden"),
    ).count()
    fill_until = coalesce(
        lead("ridden").over(Window.partitionBy("place_id").orderBy("ridden")) - 1,
        col("ridden"),
    )
    return (
        counts_df.withColumn("until", fill_until)
        .withColumn("number", explode(sequence("ridden", "until")))
        .select(
            "place_id",
            "number",
            *alias_columns(from_month_index(col("number"))),
            when(col("number") == col("ridden"), col("count"))
            .otherwise(0)
            .alias("total_rides"),
        )
    )


def monthly_growth(rides: DataFrame) -> DataFrame:
    """Compute each place's month-over-month growth, year-over-year growth and year-to-date rides."""
    place_window = Window.partitionBy("place_id").orderBy("number")

    def compute_growth(lag_months: int) -> Column:
        return (
            try_divide("total_rides", lag("total_rides", lag_months).over(place_window))
            - 1
        )

    year_to_date = F.sum("total_rides").over(
        Window.partitionBy("place_id", "year").orderBy("number")
    )
    metrics = {
        "month_growth": compute_growth(1),
        "year_growth": compute_growth(12),
        "year_to_date_rides": year_to_date,
    }
    return monthly_series(rides).withColumns(metrics).drop("number")


def cube(rides: DataFrame) -> DataFrame:
    """Cube ride counts and average duration by place, year, rider type and bike type. Null marks a subtotal."""
    dimensions = ["place_id", "start_year", "member_casual", "rideable_type"]
    measures = {
        "total_rides": count("*"),
        "duration_hundredths": F.sum(to_hundredths(col("duration"))),
    }
    # The cube expands each input row 16 times, so pre-aggregate the rides to the finest grain first.
    preaggregated_df = rides.groupBy(*dimensions).agg(*alias_columns(measures))
    return with_average_duration(
        preaggregated_df.cube(*dimensions).agg(*sum_columns(*measures))
    )


def weekly_profile(rides: DataFrame) -> DataFrame:
    """Count each place's rides for all 168 hours of the week, in local time. Weekday 1 is Monday."""
    hour_of_week = weekday("started_at") * 24 + hour("started_at")
    counts_df = rides.groupBy("place_id", hour_of_week.alias("slot")).agg(
        *ride_counts(bike_types=())
    )
    count_cols = counts_df.drop("place_id", "slot").columns
    # A place has at most 168 rows, so they fit in a single map from which the missing hours can be zero-filled.
    count_maps_df = counts_df.groupBy("place_id").agg(
        map_from_entries(collect_list(struct("slot", struct(*count_cols)))).alias(
            "by_slot"
        ),
        F.sum("total_rides").alias("place_rides"),
    )
    filled_counts = {
        name: coalesce(try_element_at("by_slot", "slot")[name], lit(0))
        for name in count_cols
    }
    return count_maps_df.withColumn(
        "slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    ).select(
        "place_id",
        (floor(col("slot") / 24) + 1).cast("int").alias("weekday"),
        (col("slot") % 24).alias("hour"),
        *alias_columns(filled_counts),
        (filled_counts["total_rides"] / col("place_rides")).alias("share"),
    )


def straight_line_km() -> Column:
    """Return the distance between a ride's start and end coordinates; null unless both are valid."""
    start = (col("start_lat"), col("start_lng"))
    end = (col("end_lat"), col("end_lng"))
    return when(
        is_valid_coordinate(*start) & is_valid_coordinate(*end),
        distance_km(*start, *end),
    )


def distance_and_speed(rides: DataFrame) -> DataFrame:
    """Aggregate straight-line distance and speed by place and bike type, excluding round trips."""
    total_hours = F.sum(to_hundredths(col("duration"))) / 100 / 60
    return (
        filter_plausible_durations(rides)
        .filter(col("start_station_id") != col("end_station_id"))
        .withColumn("km", straight_line_km())
        .filter(col("km").isNotNull())
        .groupBy("place_id", "rideable_type")
        .agg(
            count("*").alias("n_rides"),
            F.sum("km").alias("total_km"),
            avg("km").alias("mean_km"),
            (F.sum("km") / total_hours).alias("speed_kmh"),
        )
    )


def peak_concurrency(rides: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent rides per place and day, and when it was first reached.

    A ride that spans midnight is counted again at the start of the new day, so days can be processed independently.
    """
    started_at = col("started_at")
    ended_at = col("ended_at")
    day = col("ride_day")
    midnight = day.cast("timestamp_ntz")
    start_event = struct(
        greatest(started_at, midnight).alias("instant"), lit(1).alias("change")
    )
    end_event = struct(
        when(ended_at.cast("date") == day, ended_at).alias("instant"),
        lit(-1).alias("change"),
    )
    deltas_df = (
        drop_duration_outliers(rides)
        .filter(ended_at > started_at)
        .withColumn(
            "days_later", explode(sequence(lit(0), datediff(ended_at, started_at)))
        )
        .withColumn("ride_day", date_add(started_at, col("days_later")))
        .filter(midnight < ended_at)
        .select("place_id", day, inline(array(start_event, end_event)))
        .filter(col("instant").isNotNull())
        .groupBy("place_id", day, "instant")
        .agg(F.sum("change").alias("change"))
    )
    peaks_df = running_peak(
        deltas_df,
        ["place_id", "ride_day"],
        "instant",
        col("change"),
        bucket=hour("instant"),
    )
    return peaks_df.withColumnRenamed("peak", "peak_rides")
