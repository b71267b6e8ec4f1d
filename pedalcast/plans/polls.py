"""Current weather: parse polled JSON documents into observations, and track changes and feed health.

`poll_seq` is the arrival order. An observation's `date` is local event time and may repeat or arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from pedalcast import schemas
from pedalcast.functions.comfort import comfort_index
from pedalcast.functions.labels import all_of, any_of, first_matching_label
from pedalcast.functions.times import (
    WEEK_SECONDS,
    calendar_parts,
    floor_to_hour,
    parse_minute,
    seconds_between,
    to_epoch,
)
from pedalcast.operators.cleaning import keep_latest, nullify_missing
from pedalcast.operators.columns import (
    with_pushdown_barrier,
    conform_to_schema,
    alias_columns,
    union_by_name,
)
from pedalcast.operators.documents import holds_number_or_null, with_json_object
from pedalcast.operators.ordered import (
    BUCKET_ROWS,
    with_position,
    with_preceding_max,
    with_next,
    with_previous,
)
from pedalcast.schemas import MEASURES
from pedalcast.workspace import materialize

# The fields read from a document's `current` object, mapped to their SQL types and output columns.
JSON_FIELDS = {
    "last_updated": ("STRING", "date"),
    "temp_f": ("DOUBLE", "temp"),
    "feelslike_f": ("DOUBLE", "temp_feel"),
    "humidity": ("DOUBLE", "humidity"),
    "precip_mm": ("DOUBLE", "rain"),
}
DOCUMENT_SCHEMA = (
    "current STRUCT<"
    + ", ".join(f"{field} {data_type}" for field, (data_type, _) in JSON_FIELDS.items())
    + ">"
)
_VARIANT_DOCUMENT_SCHEMA = (
    "current STRUCT<" + ", ".join(f"{field} VARIANT" for field in JSON_FIELDS) + ">"
)

REJECT_REASONS = ("not_json", "no_current", "missing_key", "bad_value", "bad_time")
FEED_OUTCOMES = ("rejected", "undated", "advanced", "went_back", "repeated", "revised")


def parse(polls: DataFrame) -> DataFrame:
    """Add each poll's `date` and measures, or its rejection `reason`. Only rejected polls keep their `body`."""
    field_exprs = (
        f"coalesce(_typed.current.{field}, try_cast(_untyped.{field} AS {data_type})) AS {name}"
        for field, (data_type, name) in JSON_FIELDS.items()
    )
    output_cols = ["reason", "date", *MEASURES]
    parsed_df = (
        _with_parsed_documents(polls)
        .selectExpr("*", *field_exprs)
        .withColumns({"_written": col("date"), "date": parse_minute(col("date"))})
        .withColumn("reason", _reject_reason())
        .select(*polls.columns, *output_cols)
    )
    return with_pushdown_barrier(parsed_df, output_cols).withColumn(
        "body", when(isnotnull("reason"), col("body"))
    )


def _with_parsed_documents(polls: DataFrame) -> DataFrame:
    """Parse each body into `_typed` using the declared schema.

    A missing key, a JSON null and a type mismatch all parse as null. Only the few documents with a null field are
    parsed again to distinguish these cases: `_object` holds the raw text of `current` (the last one, if the key is
    duplicated), and `_untyped` holds its fields as VARIANT.
    """
    body = col("body")
    has_null_field = expr(
        " OR ".join(f"_typed.current.{field} IS NULL" for field in JSON_FIELDS)
    )
    typed_df = with_json_object(polls, "_typed", body, DOCUMENT_SCHEMA).withColumn(
        "_has_gap", has_null_field
    )
    reparsed_df = with_json_object(
        typed_df, "_object", when(col("_has_gap"), body), "current STRING"
    )
    is_object = col("_object.current").startswith("{")
    return reparsed_df.withColumn(
        "_untyped",
        when(is_object, from_json(body, _VARIANT_DOCUMENT_SCHEMA)["current"]),
    )


def _reject_reason() -> Column:
    _, *numeric_fields = fields = [col(f"_untyped.{field}") for field in JSON_FIELDS]
    error_conditions = {
        "not_json": isnull("_object"),
        "no_current": isnull("_untyped"),
        "missing_key": any_of(map(isnull, fields)),
        "bad_value": ~all_of(map(holds_number_or_null, numeric_fields)),
    }
    has_invalid_time = isnotnull("_written") & isnull("date")
    return coalesce(
        when(col("_has_gap"), first_matching_label(error_conditions)),
        when(has_invalid_time, "bad_time"),
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid polls as observations with `polled_at`. Duplicate, late and undated records are kept."""
    valid_df = parsed_df.filter(isnull("reason")).withColumns(
        calendar_parts(col("date"))
    )
    return valid_df.select(*schemas.OBSERVATIONS.names, "polled_at")


def observations(polls: DataFrame) -> DataFrame:
    """One row of the current-weather table for each usable poll."""
    return accepted(parse(polls)).drop("polled_at")


def normalize_stored_weather(stored_df: DataFrame) -> DataFrame:
    """Conform previously loaded data to the weather schema and replace NaN with null."""
    enriched_df = stored_df.withColumns(calendar_parts(col("observed_at")))
    return nullify_missing(
        conform_to_schema(
            enriched_df, schemas.WEATHER, {"observed_at": "date", "temp_f": "temp"}
        ),
        MEASURES,
    )


def drop_undated(weather: DataFrame) -> DataFrame:
    """Drop rows with a null `date`."""
    return weather.filter(isnotnull("date"))


def with_comfort(weather: DataFrame) -> DataFrame:
    """Add the `comfort_index` column."""
    return weather.withColumn("comfort_index", comfort_index())


def get_latest_per_place(observations_df: DataFrame) -> DataFrame:
    """Return each place's latest observation by arrival order, even if an earlier arrival has a later date."""
    return keep_latest(observations_df, ["place_id"], "poll_seq")


def get_latest_per_place_and_date(observations_df: DataFrame) -> DataFrame:
    """Return the latest observation by arrival order for each place and date."""
    return keep_latest(drop_undated(observations_df), ["place_id", "date"], "poll_seq")


def hourly_rollup(latest_df: DataFrame) -> DataFrame:
    """Aggregate the output of `get_latest_per_place_and_date` by place and local hour."""
    return latest_df.groupBy(
        "place_id", floor_to_hour(col("date")).alias("hour_start")
    ).agg(
        count("*").alias("n_observations"),
        avg("temp").alias("temp_mean"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        avg("humidity").alias("humidity_mean"),
        F.max("rain").alias("rain_max"),
    )


def find_temperature_spikes(
    observations_df: DataFrame, threshold: float = 15, within_minutes: int = 120
) -> DataFrame:
    """Find likely sensor faults: readings more than `threshold` degrees above, or below, both adjacent readings."""
    readings = materialize(
        get_latest_per_place_and_date(observations_df)
        .filter(isnotnull("temp"))
        .select("place_id", "date", "temp")
    )
    partition_cols = ["place_id"]
    epoch_seconds = to_epoch(col("date"))
    value_cols = ["date", "temp"]
    temp_deltas = [col("temp") - col(f"{side}.temp") for side in ("previous", "next")]
    return (
        with_next(
            with_previous(
                readings, partition_cols, epoch_seconds, value_cols, WEEK_SECONDS
            ),
            partition_cols,
            epoch_seconds,
            value_cols,
            WEEK_SECONDS,
        )
        .filter(
            seconds_between(col("previous.date"), col("next.date"))
            <= within_minutes * 60
        )
        .filter(
            (least(*temp_deltas) > threshold) | (greatest(*temp_deltas) < -threshold)
        )
        .selectExpr(
            "place_id",
            "date",
            "temp",
            "previous.temp AS temp_before",
            "next.temp AS temp_after",
        )
    )


def summarize_feed_health(parsed_df: DataFrame) -> DataFrame:
    """Count polls per place and UTC day by outcome, comparing each poll with the previous valid, dated one."""
    is_valid_and_dated = isnull("reason") & isnotnull("date")
    reading = when(is_valid_and_dated, struct("poll_seq", "date", *MEASURES))
    outcome_conditions = {
        "rejected": isnotnull("reason"),
        "undated": isnull("date"),
        "advanced": isnull("previous") | (col("date") > col("previous.date")),
        "went_back": col("date") < col("previous.date"),
        "repeated": _is_duplicate_of_previous(),
    }
    return (
        with_preceding_max(
            parsed_df, ["place_id"], col("poll_seq"), reading, "previous"
        )
        .withColumn("outcome", first_matching_label(outcome_conditions, "revised"))
        .groupBy("place_id", col("polled_at").cast("date").alias("poll_day"))
        .agg(
            count("*").alias("n_polls"),
            *alias_columns(
                {name: count_if(col("outcome") == name) for name in FEED_OUTCOMES}
            ),
        )
    )


def versions(observations_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each place's current weather from `accepted` polls in arrival order.

    A dated observation that differs from the previous one opens a version at its `polled_at` and closes the prior one.
    """
    partition_cols = ["place_id"]
    row_position = col("turn")
    numbered_df = with_position(
        drop_undated(observations_df), partition_cols, col("poll_seq"), "turn"
    )
    changes_df = with_previous(
        numbered_df, partition_cols, row_position, ["date", *MEASURES], BUCKET_ROWS
    ).filter(~_is_duplicate_of_previous())
    return with_next(
        changes_df.drop("previous"),
        partition_cols,
        row_position,
        ["polled_at"],
        BUCKET_ROWS,
    ).select(
        *schemas.OBSERVATIONS.names,
        col("polled_at").alias("valid_from"),
        col("next.polled_at").alias("valid_to"),
    )


def _is_duplicate_of_previous() -> Column:
    return all_of(
        col(name).eqNullSafe(col("previous")[name]) for name in ("date", *MEASURES)
    )


def select_comfort_readings(observations_df: DataFrame) -> DataFrame:
    """Return dated observations with only the columns that `comfort_changes` needs."""
    return with_comfort(drop_undated(observations_df)).select(
        "poll_seq", "place_id", "date", "comfort_index"
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return each place's latest reading by date, the only state `comfort_changes` needs between batches."""
    return (
        readings.groupBy("place_id")
        .agg(F.max(_date_ordered_reading()).alias("newest"))
        .select("place_id", "newest.*")
    )


def comfort_changes(
    readings: DataFrame, state_df: DataFrame | None = None
) -> DataFrame:
    """Return the readings that change their place's comfort index, resuming from any prior readings in `state_df`.

    Late readings, dated before an earlier arrival, are ignored. One with an equal date may be a revision and counts.
    """
    flagged_df = readings.withColumn("is_new", lit(True))
    combined_df = (
        flagged_df if state_df is None else union_by_name(flagged_df, state_df)
    )
    is_in_order = isnull("newest") | (col("date") >= col("newest.date"))
    previous_index = col("newest.comfort_index")
    return (
        with_preceding_max(
            combined_df,
            ["place_id"],
            col("poll_seq"),
            _date_ordered_reading(),
            "newest",
        )
        .filter(
            col("is_new")
            & is_in_order
            & ~previous_index.eqNullSafe(col("comfort_index"))
        )
        .select(
            "poll_seq",
            "place_id",
            "date",
            previous_index.alias("previous_index"),
            "comfort_index",
        )
    )


def _date_ordered_reading() -> Column:
    return struct("date", "poll_seq", "comfort_index")


def compute_poll_intervals(
    parsed_df: DataFrame, open_intervals_df: DataFrame | None = None
) -> DataFrame:
    """Compute the intervals between each place's consecutive valid polls, counting the `rejected_polls` in each.

    `since` and `until` identify the two valid polls; `until` is null while the interval is still open. Pass those
    rows back as `open_intervals_df` to continue them with later polls.
    """
    valid_poll = when(isnull("reason"), struct("poll_seq", "polled_at"))
    events_df = parsed_df.select(
        "place_id",
        "poll_seq",
        valid_poll.alias("good"),
        isnull(valid_poll).cast("long").alias("rejected_polls"),
    )
    if open_intervals_df is not None:
        resumed_df = open_intervals_df.select(
            "place_id", "since.poll_seq", col("since").alias("good"), "rejected_polls"
        )
        events_df = union_by_name(events_df, resumed_df)

    # A rejected poll counts toward the current interval. A valid poll closes that interval and opens the next.
    close_event = struct(
        col("earlier").alias("since"),
        col("good").alias("until"),
        lit(0).alias("rejected_polls"),
    )
    count_event = struct(
        coalesce("good", "earlier").alias("since"),
        lit(None).alias("until"),
        "rejected_polls",
    )
    return (
        with_preceding_max(
            events_df, ["place_id"], col("poll_seq"), col("good"), "earlier"
        )
        .select("place_id", inline(array(close_event, count_event)))
        .filter(isnotnull("since"))
        .groupBy("place_id", "since")
        .agg(
            F.max("until").alias("until"),
            F.sum("rejected_polls").alias("rejected_polls"),
        )
    )


def find_outages(intervals_df: DataFrame, threshold_minutes: float = 45) -> DataFrame:
    """Return the closed poll intervals longer than `threshold_minutes`. The default suits a half-hourly feed."""
    gap_seconds = seconds_between(col("since.polled_at"), col("until.polled_at"))
    return intervals_df.filter(gap_seconds > threshold_minutes * 60).select(
        "until.poll_seq",
        "place_id",
        col("since.polled_at").alias("last_good_at"),
        col("until.polled_at").alias("recovered_at"),
        floor(gap_seconds).alias("gap_seconds"),
        "rejected_polls",
    )
