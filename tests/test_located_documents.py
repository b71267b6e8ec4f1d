import json

from pedalcast import schemas
from pedalcast.jobs.weather import ingest_documents
from pedalcast.plans import located
from pedalcast.sources.formats import WHOLE_TEXTS
from pedalcast.sources.landing import Landing
from tests.builders import at, make_weather_json, make_df, make_place
from tests.compare import rows_of

LOCATION = {
    "name": "Tówn",
    "lat": 40,
    "lon": -74.25,
    "tz_id": "America/New_York",
    "localtime_epoch": 1733430900,
}
PLACES_SCHEMA = schemas.DATA_FOLDER_SCHEMAS["places"]


def make_located_document(location=LOCATION, indent=None, **current_fields):
    """Return a synthetic weather API response with the given location, as a JSON string."""
    document = json.loads(
        make_weather_json(**{"last_updated_epoch": 1733430600, **current_fields})
    )
    return json.dumps(document | {"location": location}, indent=indent)


def test_ingests_json_documents_with_location_and_conditions(spark, tmp_path, table):
    (tmp_path / "landing").mkdir()
    for name, body in {
        "one": make_located_document(),
        "many_lines": make_located_document(indent=2),
        "error": '{"error": {"code": 1006}}',
    }.items():
        (tmp_path / "landing" / f"{name}.json").write_text(body)
    landing = Landing(spark, str(tmp_path / "landing"), WHOLE_TEXTS)
    assert (
        ingest_documents(
            landing, make_df(spark, PLACES_SCHEMA, [make_place(7)]), table
        ).inputs_skipped
        == 1
    )
    timestamps = at("2024-12-05 20:35"), at("2024-12-05 20:30"), at("2024-12-05 15:30")
    assert (
        rows_of(table.read())
        == [(7, "Tówn", 40, -74.25, "America/New_York", *timestamps, 37.9, 27.5, 42, 0)]
        * 2
    )
    ((path, reason),) = rows_of(
        table.companion("rejected_documents").read(), "file_path", "reason"
    )
    assert path.endswith("error.json") and reason == "no_current"


def test_field_with_wrong_type_becomes_null_without_dropping_row(spark):
    invalid_location = {
        "name": 5,
        "lat": "40",
        "Lon": 1,
        "tz_id": ["UTC"],
        "localtime_epoch": 1.5,
    }
    bodies = [
        make_located_document(invalid_location, last_updated_epoch="1733430600"),
        make_located_document([LOCATION], last_updated_epoch=253402300800),
        make_located_document(json.dumps(LOCATION), last_updated_epoch=10**30),
        make_located_document(last_updated_epoch=None)[:-1] + ', "location": 5}',
    ]
    parsed_df = located.parse(
        make_df(spark, schemas.DOCUMENTS, [(body,) for body in bodies])
    )
    assert (
        rows_of(located.observations(parsed_df))
        == [(*[None] * 6, at("2024-12-05 15:30"), 37.9, 27.5, 42, 0)] * 4
    )


def test_matches_nearest_place_within_half_degree_and_breaks_ties_by_lowest_id(
    spark, without_broadcasts
):
    coordinates = {
        3: (40.0, -74.0),
        2: (40.0, -74.0),
        4: (40.375, -74.0),
        5: (80.0, 10.5),
        6: (80.25, 10.0),
    }
    places_df = make_df(
        spark,
        PLACES_SCHEMA,
        [
            make_place(place_id, latitude=lat, longitude=lng)
            for place_id, (lat, lng) in coordinates.items()
        ],
    )
    expected = [
        (None, None, -74.0),
        (None, 39.499, -74.0),
        (2, 39.5, -73.5),
        (4, 40.25, -74.0),
        (5, 80.0, 10.0),
    ]
    points_df = make_df(
        spark, "latitude DOUBLE, longitude DOUBLE", [row[1:] for row in expected]
    )
    assert rows_of(located.with_nearest_place(points_df, places_df)) == expected
