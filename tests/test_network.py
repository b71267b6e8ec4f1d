"""Compare graph queries with single-machine reference implementations on synthetic networks."""

import itertools
import random
from functools import partial

import pytest

from pedalcast.operators.communities import communities
from pedalcast.queries import stations as queries
from pedalcast.workspace import run_concurrently
from tests import networks
from tests.builders import make_df, raw_ride, write_folder
from tests.compare import rows_of

DROPPED_RIDES = [
    raw_ride("twice", route="XY"),
    raw_ride("twice", route="XY"),
    raw_ride(None, route="XZ"),
]


def generate_clustered_routes(rng, n_clusters, cluster_size, n_rides, mixing_rate):
    for _ in range(n_rides):
        src_cluster = rng.randrange(n_clusters)
        dst_cluster = (
            rng.randrange(n_clusters) if rng.random() < mixing_rate else src_cluster
        )
        yield f"{rng.randrange(cluster_size)}-{src_cluster}", f"{rng.randrange(cluster_size)}-{dst_cluster}"


def build_places():
    rng = random.Random(1)
    chain = rng.sample([f"{i:02d}" for i in range(12)], 12)
    routes_by_place = {
        1: [
            *generate_clustered_routes(rng, 4, 8, 1_500, 0.1),
            ("0-0", "dead end"),
            ("source", "1-1"),
        ],
        2: list(generate_clustered_routes(rng, 1, 25, 500, 0)),
        3: list(itertools.pairwise(chain)) * 3,
        4: [("hub", f"spoke {i}") for i in range(6)] * 3,
        5: [("only", "only")],
        6: [("é", "z"), ("z", "é"), ("é", "z")],
    }
    return {
        place_id: [(*route, rng.choice([1, 2, 3, 4.5])) for route in routes]
        for place_id, routes in routes_by_place.items()
    }


PLACES = build_places()


def write_rides(path, rides_by_place):
    raw_rides = [
        raw_ride(f"{place_id}-{i}", minutes=minutes, route=route, place_id=place_id)
        for place_id, rides in rides_by_place.items()
        for i, (*route, minutes) in enumerate(rides)
    ]
    return write_folder(path, rides_raw=raw_rides + DROPPED_RIDES)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_rides(tmp_path_factory.mktemp("network"), PLACES)


def test_pagerank_matches_exact_solution_within_tolerance(spark, folder):
    assert rows_of(queries.station_rank(spark, folder)) == networks.expected_pagerank(
        PLACES
    )


def test_connected_components_match_reference_including_long_chain(spark, tmp_path):
    chain = random.Random(2).sample([f"{i:03d}" for i in range(400)], 400)
    rides_by_place = {
        **PLACES,
        7: [(src, dst, 1) for src, dst in itertools.pairwise(chain)] * 3,
    }
    assert rows_of(
        queries.station_components(spark, write_rides(tmp_path, rides_by_place))
    ) == networks.expected_components(rides_by_place)


def test_travel_times_match_dijkstra(spark, folder):
    assert rows_of(
        queries.hub_travel_times(spark, folder)
    ) == networks.expected_travel_times(PLACES)


def test_communities_beat_heaviest_neighbour_baseline_and_recover_planted_clusters(
    spark, folder
):
    actual = rows_of(queries.station_communities(spark, folder))
    networks.assert_valid_communities(actual, PLACES)
    assert all(
        community == f"0-{station[-1]}"
        for place_id, station, _, community, _ in actual
        if place_id == 1 and "-" in station
    )


def test_large_grid_communities_have_high_modularity_regardless_of_partitioning(spark):
    nodes = set(itertools.product(range(60), repeat=2))
    offsets = [(0, 1), (1, 0), (1, 1), (1, -1)]
    candidate_edges = [
        ((x, y), (x + dx, y + dy)) for x, y in sorted(nodes) for dx, dy in offsets
    ]
    rows = [(1, str(src), str(dst), 1) for src, dst in candidate_edges if dst in nodes]
    edges_df = make_df(
        spark, "place_id BIGINT, src STRING, dst STRING, weight BIGINT", rows
    )
    input_dfs = edges_df, edges_df.repartition(5, "dst")
    result, repartitioned_result = map(
        rows_of,
        run_concurrently(
            spark, *(partial(communities, df, ["place_id"]) for df in input_dfs)
        ),
    )
    assert (
        result == repartitioned_result
        and len(result) == 3_600
        and result[0][-1] >= 0.85
    )
