"""Louvain community detection on weighted, undirected graphs.

Each node moves to the neighbouring community with the highest modularity gain. Communities are then contracted into
nodes and clustered recursively until no merge improves modularity (Blondel et al., "Fast Unfolding of Communities in
Large Networks", 2008). As the recursion unwinds, another round of local moves refines the boundaries at each level.
Nodes move in parallel, but only in combinations guaranteed to increase modularity, so the algorithm terminates. The
result is deterministic for a given set of edges.

An *assignments* DataFrame has one row per `node` with its `degree`, its `community` and its graph's `volume`, the sum
of all degrees.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    ceil,
    col,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from pedalcast.functions.aggregates import deterministic_max_by, sum_columns, total
from pedalcast.operators.columns import union_by_name
from pedalcast.operators.graphs import connected_components
from pedalcast.operators.joins import skew_safe_join
from pedalcast.workspace import (
    materialize,
    materialize_alone,
    materialize_with_metric,
    run_concurrently,
)

# Once an iteration gains less than this fraction of the level's total gain, contracting the graph converges faster.
_TOLERANCE_DECAY = 0.3

# Gains are summed as integer multiples of this unit, so that summation order cannot affect the result.
_GAIN_UNIT = 1e-10


def communities(
    edges: DataFrame, graph: Sequence[str], tolerance: float = 1e-4
) -> DataFrame:
    """Return each node's `degree`, its `community` (identified by its smallest node) and its graph's `modularity`.

    `edges` must have `src`, `dst` and an integer `weight`, and no self-loops. The weights of both directions of a pair
    are summed. Refinement converges when an iteration adds less than `tolerance` to the total modularity of all
    graphs. Each graph scores at least as well as the baseline of linking every node to its heaviest neighbour.
    """
    arcs = materialize(_build_symmetric_edges(edges, graph))
    degrees = materialize(
        arcs.groupBy(*graph, col("src").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
    )
    nodes = skew_safe_join(
        degrees, degrees.groupBy(*graph).agg(F.sum("degree").alias("volume")), graph
    )
    methods = partial(_optimize_modularity, nodes, arcs, graph, tolerance), partial(
        _group_by_heaviest_edge, nodes, arcs, graph
    )
    candidates = enumerate(
        run_concurrently(
            edges.sparkSession,
            *(partial(materialize_alone, method) for method in methods),
        )
    )
    return _best(
        union_by_name(*(df.withColumn("method", lit(i)) for i, df in candidates)),
        arcs,
        graph,
    )


def _build_symmetric_edges(edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return each edge in both directions. Zero-weight self-loops make every node a neighbour of its own community."""
    arc_fields = [
        ("src", "dst", "weight"),
        ("dst", "src", "weight"),
        ("src", "src", "0L"),
        ("dst", "dst", "0L"),
    ]
    structs = ", ".join(
        f"struct({src} AS src, {dst} AS dst, {weight} AS weight)"
        for src, dst, weight in arc_fields
    )
    return (
        edges.selectExpr(*graph, f"inline(array({structs}))")
        .groupBy(*graph, "src", "dst")
        .agg(*sum_columns("weight"))
    )


def _optimize_modularity(
    nodes: DataFrame, arcs: DataFrame, graph: Sequence[str], tolerance: float
) -> DataFrame:
    assignments, gain = _apply_best_moves(
        nodes.withColumn("community", col("node")), arcs, graph
    )
    if not gain:
        return assignments
    total_gain = gain
    while gain > max(_TOLERANCE_DECAY * total_gain, tolerance):
        assignments, gain = _apply_best_moves(assignments, arcs, graph)
        total_gain += gain

    coarse_assignments = _optimize_modularity(
        *_aggregate_communities(assignments, arcs, graph), graph, tolerance
    )
    community_mapping = coarse_assignments.selectExpr(
        *graph, "node AS part", "community"
    )
    assignments = (
        assignments.withColumnRenamed("community", "part")
        .join(community_mapping, [*graph, "part"])
        .drop("part")
    )
    while True:
        assignments, gain = _apply_best_moves(assignments, arcs, graph)
        if gain <= tolerance:
            return assignments


def _aggregate_communities(
    assignments: DataFrame, arcs: DataFrame, graph: Sequence[str]
) -> list[DataFrame]:
    """Contract each community into a single node and return the nodes and arcs of the resulting graph."""
    nodes = assignments.groupBy(*graph, col("community").alias("node"), "volume").agg(
        *sum_columns("degree")
    )
    weight = F.sum(when(col("community") != col("other"), col("weight")).otherwise(0))
    community_arcs = (
        _with_community_labels(assignments, arcs, graph)
        .groupBy(*graph, "community", "other")
        .agg(weight)
    )
    contracted = nodes, community_arcs.toDF(*graph, "src", "dst", "weight")
    return run_concurrently(
        arcs.sparkSession, *(partial(materialize, df) for df in contracted)
    )


def _apply_best_moves(
    assignments: DataFrame, arcs: DataFrame, graph: Sequence[str]
) -> tuple[DataFrame, float]:
    """Apply non-conflicting moves from `_propose_moves`. Return the assignments and a lower bound on modularity gain.

    In one iteration a community either loses or gains nodes, as decided by the highest-gain move involving it.
    Simultaneous moves then differ from isolated ones only by the total degree of the moves ranked before them, so each
    move's gain is penalized accordingly.
    """
    is_joining = col("joins")
    degree = col("degree")
    gain_window = Window.partitionBy(*graph, "at").orderBy(
        desc("gain"), xxhash64("node", "other"), "node"
    )
    preceding_window = gain_window.rowsBetween(Window.unboundedPreceding, -1)
    joining_degree, leaving_degree = (
        F.sum(when(condition, degree)).over(preceding_window)
        for condition in (is_joining, ~is_joining)
    )
    preceding_degree = when(is_joining, joining_degree).otherwise(leaving_degree)
    net_gain = col("gain") - degree.cast("double") * total("ahead")
    updated = (
        _propose_moves(assignments, arcs, graph)
        .withColumn("at", explode(array_compact(array("community", "other"))))
        .withColumn("joins", col("at") != col("community"))
        .withColumns(
            {
                "is_allowed": is_joining == first(is_joining).over(gain_window),
                "ahead": preceding_degree,
            }
        )
        .groupBy(*assignments.columns, "other", "gain")
        .agg(when(bool_and("is_allowed") & (net_gain > 0), net_gain).alias("net_gain"))
        .withColumn(
            "community",
            when(isnotnull("net_gain"), col("other")).otherwise(col("community")),
        )
    )
    gain_units = ceil(2 * col("net_gain") / col("volume") / col("volume") / _GAIN_UNIT)
    updated, total_gain_units = materialize_with_metric(
        updated.select(*assignments.columns, "net_gain"), total(gain_units)
    )
    return updated.drop("net_gain"), total_gain_units * _GAIN_UNIT


def _propose_moves(
    assignments: DataFrame, arcs: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Add each node's best target community (`other`), if any, and the integer-valued `gain` of moving it alone."""
    labels = assignments.selectExpr(
        *graph, "node AS dst", "community AS other", "degree"
    )
    community_degrees = labels.groupBy(*graph, "other").agg(
        F.sum("degree").alias("other_degree")
    )
    is_current = col("other") == col("community")
    degree = col("degree").cast("double")
    null_model_term = degree * (
        col("other_degree") - when(is_current, degree).otherwise(0)
    )
    score = col("weight").cast("double") * col("volume") - null_model_term
    best = F.max(
        struct(score.alias("pull"), xxhash64("node", "other").alias("lot"), "other")
    )
    gain = best["pull"] - F.max(when(is_current, score))
    return (
        arcs.join(labels, [*graph, "dst"])
        .groupBy(*graph, col("src").alias("node"), "other")
        .agg(*sum_columns("weight"))
        .join(community_degrees, [*graph, "other"])
        .join(assignments, [*graph, "node"])
        .groupBy(*assignments.columns)
        .agg(when(gain > 0, best["other"]).alias("other"), gain.alias("gain"))
    )


def _group_by_heaviest_edge(
    nodes: DataFrame, arcs: DataFrame, graph: Sequence[str]
) -> DataFrame:
    heaviest_edges = arcs.groupBy(*graph, "src").agg(
        deterministic_max_by("dst", col("weight")).alias("dst")
    )
    return connected_components(nodes, heaviest_edges, graph).withColumnRenamed(
        "component", "community"
    )


def _with_community_labels(
    assignments: DataFrame,
    arcs: DataFrame,
    graph: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Label each arc with the communities of its source (`community`) and destination (`other`)."""
    sources = assignments.select(
        *graph, *extra_keys, col("node").alias("src"), "community", "volume"
    )
    destinations = assignments.select(
        *graph, *extra_keys, col("node").alias("dst"), col("community").alias("other")
    )
    return arcs.join(sources, [*graph, "src"]).join(
        destinations, [*graph, *extra_keys, "dst"]
    )


def _best(candidates: DataFrame, arcs: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Select each graph's highest-modularity candidate, or a single community (modularity 0) if none is positive."""
    internal_weight = F.sum(
        when(col("community") == col("other"), col("weight")).otherwise(0)
    )
    # Sums to modularity times the squared volume. Exact integer arithmetic resolves near-ties deterministically.
    scaled_modularity = internal_weight.cast("decimal(18,0)") * col("volume") - F.sum(
        "weight"
    ).cast("decimal(18,0)") * F.sum("weight")
    best_methods = (
        _with_community_labels(candidates, arcs, graph, ["method"])
        .groupBy(*graph, "method", "volume", "community")
        .agg(scaled_modularity.alias("surplus"))
        .groupBy(*graph, "method", "volume")
        .agg(
            (F.sum("surplus").cast("double") / col("volume") / col("volume")).alias(
                "modularity"
            )
        )
        .groupBy(*graph)
        .agg(F.max(struct("modularity", "method")).alias("best"))
        .select(*graph, "best.*")
    )
    # The single-community fallback is labelled with an empty array, which, unlike null, works as a join key.
    selected = skew_safe_join(
        candidates, materialize(best_methods), [*graph, "method"], "inner"
    ).select(
        *graph,
        "node",
        "degree",
        array_compact(array(when(col("modularity") > 0, col("community")))).alias(
            "label"
        ),
        greatest("modularity", lit(0.0)).alias("modularity"),
    )
    community_ids = selected.groupBy(*graph, "label").agg(
        F.min("node").alias("community")
    )
    return selected.join(community_ids, [*graph, "label"]).select(
        *graph, "node", "degree", "community", "modularity"
    )
