"""Test that publishing and describing a warehouse reuse cached results and metadata instead of rescanning rows."""

from unittest.mock import patch

import pytest

from pedalcast import schemas
from pedalcast.jobs.catalog import create_catalog_session, describe_tables
from pedalcast.jobs.history import rebuild_current_weather_history
from pedalcast.jobs.weather import ingest_observations
from pedalcast.plans import polls
from pedalcast.queries.refreshes import warehouse_catalog
from pedalcast.sources.formats import PARQUET
from pedalcast.sources.landing import Landing
from pedalcast.sources.warehouse import Warehouse
from tests.builders import (
    START,
    make_weather_json,
    make_df,
    payload,
    poll,
    raw_ride,
    write_folder,
)
from tests.compare import get_physical_plan, rows_of


def test_parses_polls_once_and_pushes_down_counts_for_tables_without_strings(
    spark, tmp_path
):
    response = payload(1, "2024-01-01 00:00", [1, 2])
    folder = write_folder(
        tmp_path,
        rides_raw=[raw_ride("a")],
        hourly_payloads=[response],
        hourly_reloads=[response | {"run_at": START}],
        weather_polls=[
            poll(1, make_weather_json()),
            poll(2, make_weather_json(temp_f=None)),
        ],
    )
    with patch.object(polls, "parse", wraps=polls.parse) as parse_spy:
        catalog_df = warehouse_catalog(spark, folder)
    assert parse_spy.call_count == 1
    assert get_physical_plan(catalog_df).count("PushedAggregation: [COUNT(*)") == 6
    assert rows_of(
        catalog_df.filter("column_name = 'temp'"), "table_name", "n_rows", "n_nulls"
    ) == [
        ("weather_comfort", 2, 1),
        ("weather_current", 2, 1),
        ("weather_current_history", 2, 1),
        ("weather_hourly", 2, 0),
        ("weather_hourly_history", 2, 0),
    ]


@pytest.mark.parametrize(
    ("schema", "rows", "counts"),
    [
        ("a INT, b DOUBLE", [], [("a", 0, 0), ("b", 0, 0)]),
        (
            "a INT, b DOUBLE",
            [(None, float("nan")), (None, None), (None, None)],
            [("a", 3, 3), ("b", 3, 2)],
        ),
        ("a INT, b STRING", [(1, "z" * 10_000), (1, None)], [("a", 2, 0), ("b", 2, 1)]),
        (
            "a STRUCT<x: INT, y: INT>, b INT",
            [({"x": None, "y": None}, 1)],
            [("a", 1, 0), ("b", 1, 0)],
        ),
        ("`a.b` INT, `c d` INT", [(1, None)], [("a.b", 1, 0), ("c d", 1, 1)]),
    ],
    ids=["empty", "nulls and NaN", "long text", "nested", "odd names"],
)
def test_catalog_counts_match_full_scan_for_edge_case_tables(
    spark, warehouse, schema, rows, counts
):
    warehouse.table("raw_data", "odd").replace(make_df(spark, schema, rows).coalesce(1))
    for session in (create_catalog_session(spark), spark.newSession()):
        catalog_df = describe_tables(Warehouse(session, warehouse.root))
        assert rows_of(catalog_df, "column_name", "n_rows", "n_nulls") == counts


def test_history_from_cached_polls_matches_history_from_landing_zone(
    spark, tmp_path, table
):
    # The malformed and duplicate polls are synthetic test data.
    poll_rows = [
        poll(1, make_weather_json()),
        poll(1, make_weather_json()),
        poll(2, None),
        poll(3, "{"),
        poll(4, make_weather_json(None)),
    ]
    poll_rows += [
        poll(5, make_weather_json(temp_f=None)),
        poll(6, make_weather_json(), place_id=None),
        poll(7, make_weather_json(), polled_at=None),
    ]
    landing = Landing(spark, str(tmp_path / "landing"), PARQUET)
    landing.land(make_df(spark, schemas.POLLS, poll_rows))
    history_from_cache = table.companion("shared")
    history_from_landing = table.companion("alone")
    ingest_observations(
        landing,
        table,
        then=lambda parsed_df: rebuild_current_weather_history(
            landing, history_from_cache, parsed_df
        ),
    )
    rebuild_current_weather_history(landing, history_from_landing)
    assert rows_of(history_from_cache.read()) == rows_of(history_from_landing.read())
    assert rows_of(history_from_cache.read(), "poll_seq") == [(1,), (5,), (6,), (7,)]
