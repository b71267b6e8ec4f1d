import json
import random
import re
from datetime import datetime, timedelta

from pedalcast import schemas
from pedalcast.jobs.weather import create_current_weather, merge_observations
from pedalcast.plans import polls
from pedalcast.sources.formats import JSON_LINES
from pedalcast.sources.landing import Landing
from tests.builders import START, at, make_weather_json, make_df, poll
from tests.compare import rows_of

VALID_BODY = make_weather_json()
CURRENT_JSON = json.dumps(json.loads(VALID_BODY)["current"])

# Synthetic response bodies, most of them deliberately malformed, mapped to their rejection reason (None if valid).
BODIES = {
    VALID_BODY: None,
    json.dumps(json.loads(VALID_BODY), indent=2) + "\r\n": None,
    make_weather_json(None, temp_f=None): None,
    f'{{"current": 5, "_checksum": "x", "items": [], "current": {CURRENT_JSON}}}': None,
    VALID_BODY.replace('"temp_f"', '"temp_f": "warm", "temp_f"'): None,
    VALID_BODY.replace("temp_f", "temp\\u005ff"): None,
    None: "not_json",
    "": "not_json",
    "null": "not_json",
    '""': "not_json",
    "<html>No answer</html>": "not_json",
    VALID_BODY[:-1]: "not_json",
    f"[{VALID_BODY}]": "not_json",
    f"{VALID_BODY} trailing": "not_json",
    f"{VALID_BODY},{VALID_BODY}": "not_json",
    f'{VALID_BODY},{{"_checksum":0}}]}}': "not_json",
    VALID_BODY.replace('"', "'"): "not_json",
    VALID_BODY.replace("37.9", "NaN"): "not_json",
    VALID_BODY.replace("42", "042"): "not_json",
    "{}": "no_current",
    '{"error": {"code": 1}}': "no_current",
    f'{{"current": [{CURRENT_JSON}]}}': "no_current",
    f'{{"Current": {CURRENT_JSON}}}': "no_current",
    json.dumps({"current": CURRENT_JSON}): "no_current",
    f'{{"current": {CURRENT_JSON}, "current": 5}}': "no_current",
    f'{{"current": {CURRENT_JSON}, "current": null}}': "no_current",
    '{"current": {}}': "missing_key",
    VALID_BODY.replace("temp_f", "Temp_F"): "missing_key",
    make_weather_json("nonsense", temp_f="37.9"): "bad_value",
    make_weather_json(humidity=True): "bad_value",
    make_weather_json(humidity=""): "bad_value",
    make_weather_json(precip_mm=[0]): "bad_value",
    make_weather_json(precip_mm="NaN"): "bad_value",
    VALID_BODY.replace('"humidity": 42', '"humidity": 42, "humidity": {}'): "bad_value",
    make_weather_json(""): "bad_time",
    make_weather_json("null"): "bad_time",
    make_weather_json("2024-02-30 10:00"): "bad_time",
    make_weather_json(1733412600): "bad_time",
}


def parse_polls(spark, rows):
    return polls.parse(make_df(spark, schemas.POLLS, rows))


def expected_parse_result(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_json"
    if not isinstance(current := document.get("current"), dict):
        return "no_current"
    if not polls.JSON_FIELDS.keys() <= current.keys():
        return "missing_key"
    timestamp, *measures = (current[field] for field in polls.JSON_FIELDS)
    if any(type(measure) not in (int, float, type(None)) for measure in measures):
        return "bad_value"
    try:
        if timestamp is not None:
            timestamp = datetime.strptime(
                re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", timestamp)[0],
                "%Y-%m-%d %H:%M",
            )
    except (TypeError, ValueError):
        return "bad_time"
    return (timestamp, *measures)


def test_parse_assigns_first_matching_rejection_reason(spark):
    reasons = rows_of(
        parse_polls(spark, map(poll, range(len(BODIES)), BODIES)), "poll_seq", "reason"
    )
    assert {
        body: reason for body, (_, reason) in zip(BODIES, reasons, strict=True)
    } == BODIES


def test_parse_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(1)
    tokens = [
        *'{}[]",:\\ \n-.e019',
        "",
        "",
        "null",
        "true",
        '"x":1,',
        '"temp_f":',
        '"current":',
        "{}",
        "[]",
    ]
    bodies = []
    for _ in range(8_000):
        body = VALID_BODY
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(body) + 1)
            body = (
                body[:start]
                + rng.choice(tokens)
                + body[start + rng.choice([0, 0, 1, 2, 4]) :]
            )
        bodies.append(body)
    actual = rows_of(
        parse_polls(spark, map(poll, range(len(bodies)), bodies)),
        "poll_seq",
        "reason",
        "date",
        *schemas.MEASURES,
    )
    for body, (_, reason, *values) in zip(bodies, actual, strict=True):
        assert (reason or tuple(values)) == expected_parse_result(body), body


def test_valid_body_yields_one_observation(spark):
    observations_df = polls.observations(
        make_df(spark, schemas.POLLS, [poll(7, VALID_BODY)])
    )
    assert rows_of(observations_df) == [
        (7, 1, at("2024-12-05 15:30"), 37.9, 27.5, 42.0, 0.0, 2024, 12, 5, 15)
    ]


def test_feed_health_compares_with_previous_dated_poll(spark):
    bodies = [
        VALID_BODY,
        None,
        make_weather_json(None),
        VALID_BODY,
        make_weather_json(temp_f=None),
        make_weather_json(temp_f=None),
        make_weather_json("2024-12-05 15:00"),
        VALID_BODY,
    ]
    health = (
        polls.summarize_feed_health(
            parse_polls(spark, map(poll, range(len(bodies)), bodies))
        )
        .first()
        .asDict()
    )
    expected_counts = {
        "rejected": 1,
        "undated": 1,
        "advanced": 2,
        "went_back": 1,
        "repeated": 2,
        "revised": 1,
    }
    assert health == {
        "place_id": 1,
        "poll_day": START.date(),
        "n_polls": 8,
        **expected_counts,
    }


def test_only_gaps_over_45_minutes_are_outages(spark):
    seconds_and_bodies = [
        (0, None),
        (60, VALID_BODY),
        (2760, VALID_BODY),
        (3000, "{}"),
        (4000, None),
        (5460.5, make_weather_json(None)),
        (20_000, None),
    ]
    rows = [
        poll(seq, body, polled_at=START + timedelta(seconds=seconds))
        for seq, (seconds, body) in enumerate(seconds_and_bodies)
    ]
    outages_df = polls.find_outages(
        polls.compute_poll_intervals(parse_polls(spark, rows))
    )
    assert rows_of(outages_df, "poll_seq", "gap_seconds", "rejected_polls") == [
        (5, 2700, 2)
    ]


def test_merge_updates_all_matching_rows_and_records_rejected_polls(
    spark, tmp_path, table
):
    existing_rows = [(1, at("2024-12-05 15:30"), 1.0, 1.0, 1.0, 1.0)] * 2 + [
        (1, None, float("nan"), 2.0, 2.0, 2.0)
    ]
    create_current_weather(
        make_df(spark, schemas.DATA_FOLDER_SCHEMAS["weather_stored"], existing_rows),
        table,
    )
    landing = Landing(spark, str(tmp_path / "landing"), JSON_LINES)
    new_polls = [
        poll(1, VALID_BODY),
        poll(2, make_weather_json(temp_f=50)),
        poll(3, make_weather_json(None)),
        poll(4, "{}"),
    ]
    landing.land(make_df(spark, schemas.POLLS, new_polls))
    merge_observations(landing, table)
    assert rows_of(table.read(), "hour", "temp") == [
        (None, None),
        (None, 37.9),
        (15, 50.0),
        (15, 50.0),
    ]
    assert rows_of(
        table.companion("rejected_polls").read(), "poll_seq", "body", "reason"
    ) == [(4, "{}", "no_current")]
