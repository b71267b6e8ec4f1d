"""Single-machine reference implementations of the graph queries. Each ride is a (start, end, minutes) tuple."""

import heapq
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest


def get_stations(rides):
    return sorted({station for ride in rides for station in ride[:2]})


def group_connected_stations(stations, edges):
    components = {station: {station} for station in stations}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def expected_pagerank(rides_by_place):
    """Compute PageRank by solving the linear system. Scores compare with a relative tolerance of 1e-3."""
    rows = []
    for place, rides in rides_by_place.items():
        station_index = {station: i for i, station in enumerate(get_stations(rides))}
        counts = np.zeros((len(station_index), len(station_index)))
        for src, dst, _ in rides:
            counts[station_index[src], station_index[dst]] += 1
        counts[counts.sum(axis=1) == 0] = 1
        transition_matrix = (counts / counts.sum(axis=1, keepdims=True)).T
        scores = np.linalg.solve(
            np.eye(len(station_index)) - 0.85 * transition_matrix,
            np.full(len(station_index), 0.15 / len(station_index)),
        )
        rows += [
            (place, station, pytest.approx(scores[i], rel=1e-3))
            for station, i in station_index.items()
        ]
    return rows


def expected_components(rides_by_place):
    rows = []
    for place, rides in rides_by_place.items():
        counts = Counter(tuple(sorted(ride[:2])) for ride in rides)
        components = group_connected_stations(
            get_stations(rides), (edge for edge, count in counts.items() if count >= 3)
        )
        rows += [
            (place, station, min(component), len(component))
            for station, component in components.items()
        ]
    return rows


def expected_travel_times(rides_by_place):
    """Compute shortest travel times from each place's hub using Dijkstra's algorithm."""
    rows = []
    for place, all_rides in rides_by_place.items():
        rides = [ride for ride in all_rides if 0 < ride[2] <= 1500]
        routes = defaultdict(lambda: defaultdict(list))
        for src, dst, minutes in rides:
            routes[src][dst].append(round(minutes * 100))
        _, hub = min(
            (-count, station)
            for station, count in Counter(ride[0] for ride in rides).items()
        )
        shortest_paths, queue = {}, [(0, 0, hub)]
        while queue:
            centiminutes, n_legs, station = heapq.heappop(queue)
            if station not in shortest_paths:
                shortest_paths[station] = (centiminutes / 100, n_legs)
                for neighbour, durations in routes[station].items():
                    if len(durations) >= 3:
                        heapq.heappush(
                            queue,
                            (
                                centiminutes + statistics.median_low(durations),
                                n_legs + 1,
                                neighbour,
                            ),
                        )
        rows += [
            (place, station, hub, *shortest_paths.get(station, (None, None)))
            for station in get_stations(rides)
        ]
    return rows


def modularity(weights, community_by_station):
    total_weight = sum(weights.values())
    internal_weight = Counter()
    degree = Counter()
    for (src, dst), weight in weights.items():
        degree[community_by_station[src]] += weight
        internal_weight[community_by_station[src]] += weight * (
            community_by_station[src] == community_by_station[dst]
        )
    return sum(
        internal_weight[label] / total_weight - (degree[label] / total_weight) ** 2
        for label in degree
    )


def assert_valid_communities(actual_rows, rides_by_place):
    """Check community labels, degrees and modularity, which must be no worse than a heaviest-neighbour baseline."""
    for place, rides in rides_by_place.items():
        edges = [
            edge
            for src, dst, _ in rides
            if src != dst
            for edge in ((src, dst), (dst, src))
        ]
        weights, degrees = Counter(edges), Counter(src for src, _ in edges)
        rows = [row[1:] for row in actual_rows if row[0] == place]
        assert [row[:2] for row in rows] == sorted(degrees.items())

        community_by_station = {station: label for station, _, label, _ in rows}
        members = group_connected_stations(degrees, community_by_station.items())
        assert community_by_station == {
            station: min(group) for station, group in members.items()
        }
        score = modularity(weights, community_by_station)
        assert all(row[3] == pytest.approx(score, abs=1e-9) for row in rows)

        heaviest_neighbour = {
            src: dst
            for (src, dst), _ in sorted(
                weights.items(), key=lambda item: (-item[1], item[0]), reverse=True
            )
        }
        baseline = {
            station: min(group)
            for station, group in group_connected_stations(
                degrees, heaviest_neighbour.items()
            ).items()
        }
        assert score >= max(0, modularity(weights, baseline)) - 1e-12
