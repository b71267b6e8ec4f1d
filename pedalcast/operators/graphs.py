"""Graph algorithms implemented as iterative joins and aggregations.

Edges have `src` and `dst` columns, nodes have `node`, and `graph` lists the key columns that identify each graph. All
graphs are processed together and partitioned by node rather than by graph, so graph sizes may be heavily skewed. Edges
are distinct pairs, so even a hub node sends a task no more rows than its graph has nodes.

Intermediate results are checkpointed to shared storage, which truncates lineage and limits recomputation after an
executor is lost. Static edges are shuffled once and cached on the executors.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from pedalcast.functions.aggregates import sum_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.workspace import cached, materialize, materialize_with_metric

_CHECKPOINT_INTERVAL = 6


def get_nodes(edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return the distinct nodes that are the source or destination of an edge."""
    return edges.select(*graph, explode(array("src", "dst")).alias("node")).distinct()


def page_rank(
    edges: DataFrame,
    graph: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each node's PageRank `score` to a relative error of `tolerance`. Edges must have a positive `weight`.

    A dangling node distributes its score uniformly across all nodes. That only rescales the solution of
    mass = 1 + damping * received, so this system is iterated and each graph is normalized once, at the end.
    """
    # The previous iteration's masses solve the system exactly if its constant 1 is replaced by `source_term`. The
    # solution is monotonic in that term, so the max/min ratio of `source_term` bounds every node's relative error.
    source_term = 1 + col("mass_before") - col("mass")
    within_tolerance = coalesce(
        F.max(source_term) <= F.min(source_term) * (1 + tolerance), lit(True)
    )
    update_aggs = [
        (1 + damping * F.sum(col("mass") * col("share"))).alias("mass"),
        F.max(when(col("src") == col("dst"), col("mass"))).alias("mass_before"),
    ]

    transitions = materialize(_transition_probabilities(edges, graph))
    masses = transitions.filter("src = dst").select(
        *graph, "src", lit(1 / (1 - damping)).alias("mass")
    )
    converged = False
    with cached(transitions.repartition(*graph, "src")) as edges_by_source:
        while not converged:
            for _ in range(_CHECKPOINT_INTERVAL):
                contributions = edges_by_source.join(
                    masses.hint("shuffle_hash"), [*graph, "src"]
                )
                masses = (
                    contributions.groupBy(*graph, "dst")
                    .agg(*update_aggs)
                    .withColumnRenamed("dst", "src")
                )
            masses, converged = materialize_with_metric(masses, within_tolerance)

    with_totals = skew_safe_join(
        masses, masses.groupBy(*graph).agg(F.sum("mass").alias("total")), graph
    )
    return with_totals.selectExpr(*graph, "src AS node", "mass / total AS score")


def _transition_probabilities(edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Compute each edge's `share` of its source's out-weight. Zero-weight self-loops stop joins from dropping nodes."""
    self_loops = get_nodes(edges, graph).selectExpr(
        *graph, "node AS src", "node AS dst", "0 AS weight"
    )
    out_weights = edges.groupBy(*graph, "src").agg(F.sum("weight").alias("outgoing"))
    return (
        self_loops.unionByName(edges.select(*self_loops.columns))
        .groupBy(*graph, "src", "dst")
        .agg(*sum_columns("weight"))
        .join(out_weights, [*graph, "src"], "left")
        .selectExpr(*graph, "src", "dst", "coalesce(weight / outgoing, 0) AS share")
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Label each node with its `component`, the smallest node reachable from it when edges are treated as undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The number of iterations grows with the logarithm of a component's size, not with its diameter.
    """
    oriented = edges.filter("src <> dst").selectExpr(
        *graph, "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    links = materialize(oriented.distinct())
    while not _is_star_forest(links, graph):
        links = materialize(_small_star(_large_star(links, graph), graph))
    with_roots = nodes.join(
        links.withColumnRenamed("high", "node"), [*graph, "node"], "left"
    )
    return with_roots.withColumn("component", coalesce("low", "node")).drop("low")


def _min_neighbours(links: DataFrame, graph: Sequence[str], join_key: str) -> DataFrame:
    return (
        links.groupBy(*graph, "high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Replace each link's `low` endpoint with that endpoint's smallest lower neighbour, if it has one."""
    joined = links.join(_min_neighbours(links, graph, "low"), [*graph, "low"], "left")
    return joined.selectExpr(*graph, "high", "coalesce(lowest, low) AS low")


def _small_star(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Link each node and all its lower neighbours to the smallest of them."""
    joined = links.join(_min_neighbours(links, graph, "high"), [*graph, "high"])
    return joined.selectExpr(
        *graph, "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame, graph: Sequence[str]) -> bool:
    """Check whether every node with a lower neighbour has exactly one neighbour."""
    endpoints = links.unpivot(list(graph), ["high", "low"], "end", "node")
    violates_star = (count("*") > 1) & bool_or(col("end") == "high")
    return (
        endpoints.groupBy(*graph, "node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def shortest_paths(
    sources: DataFrame, edges: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Return every node reachable from `sources`, with its minimum total `cost` and the fewest `hops` at that cost.

    Costs must be non-negative integers. Each iteration writes only the nodes whose distance improved, and the next
    iteration expands only that frontier.
    """
    node_key = [*graph, "node"]
    distance = struct("cost", "hops")

    def keep_shortest(paths: DataFrame) -> DataFrame:
        return (
            paths.groupBy(*node_key)
            .agg(F.min(distance).alias("best"))
            .select(*node_key, "best.*")
        )

    known_paths = frontier = sources.selectExpr(*node_key, "0L AS cost", "0 AS hops")
    with cached(
        edges.selectExpr(*graph, "src AS node", "dst", "cost AS edge_cost").repartition(
            *node_key
        )
    ) as edges_by_source:
        for iteration in itertools.count(1):
            frontier_edges = edges_by_source.join(
                frontier.hint("shuffle_hash"), node_key
            )
            candidates = frontier_edges.selectExpr(
                *graph, "dst AS node", "cost + edge_cost AS cost", "hops + 1 AS hops"
            )
            joined = keep_shortest(candidates).join(
                known_paths.select(*node_key, distance.alias("known")), node_key, "left"
            )
            with_best_known = joined.groupBy(*candidates.columns).agg(
                F.min("known").alias("known")
            )
            improved = with_best_known.filter(
                isnull("known") | (distance < col("known"))
            ).drop("known")
            frontier, n_improved = materialize_with_metric(improved, count("*"))
            if not n_improved:
                return keep_shortest(known_paths)
            known_paths = known_paths.unionByName(frontier)
            if iteration % _CHECKPOINT_INTERVAL == 0:
                known_paths = materialize(keep_shortest(known_paths))
