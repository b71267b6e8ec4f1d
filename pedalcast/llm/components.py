"""Cluster near-duplicates into connected components without materializing the full list of verified edges.

Each task summarises the edges it finds as one row per item: its degree and the smallest item in its local component.
The summary is linear in the number of items regardless of edge density, and it preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    unhex,
    when,
)

from pedalcast.llm.skew import salted_join
from pedalcast.llm.steps import store, store_with_metric

EDGE_SUMMARY_SCHEMA = "item long, root long, n_links long"


def summarise_edges(
    items: np.ndarray, n_copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Summarise the edges between `items[left]` and `items[right]`. Degrees count every copy of a neighbour."""
    endpoints = np.concatenate([left, right])
    node_ids, node_indices = np.unique(items[endpoints], return_inverse=True)
    degrees = np.bincount(
        node_indices, n_copies[np.concatenate([right, left])], len(node_ids)
    ).astype(np.int64)
    roots, (src, dst) = np.arange(len(node_ids)), node_indices.reshape(2, -1)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return np.stack([node_ids, node_ids[roots], degrees], axis=1)


def to_edge_summary_batch(summaries: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Combine results of `summarise_edges` into one record batch."""
    rows = np.concatenate([np.empty((0, 3), np.int64), *summaries])
    return pa.record_batch(list(rows.T.copy()), names=["item", "root", "n_links"])


def group_by_digest(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null `digest`, with its smallest id as the representative `item` and its `n_copies`."""
    grouped = df.filter("digest IS NOT NULL").groupBy("digest")
    return store(
        grouped.agg(F.min(key).cast("long").alias("item"), count("*").alias("n_copies"))
    )


def assign_components(
    df: DataFrame, key: str, digest_groups: DataFrame, edge_summary: DataFrame
) -> DataFrame:
    """Replace `digest` with `n_links`, `component_id` and a `kept` flag marking the smallest id in each component.

    The edge summary must count each edge between items once. Copies of the same item count as linked to each other.
    """
    edge_summary = store(
        edge_summary.groupBy("item", "root").agg(F.sum("n_links").alias("n_links"))
    )
    degrees = edge_summary.groupBy("item").agg(F.sum("n_links").alias("n_partners"))
    roots = find_connected_components(
        edge_summary.filter("item <> root").select("item", "root")
    )
    clusters = store(
        digest_groups.join(degrees, "item", "left").join(roots, "item", "left")
    )

    component = coalesce("root", "item", key)
    n_links = coalesce(col("n_copies") - 1, lit(0)) + coalesce("n_partners", lit(0))
    output_cols = (
        n_links.alias("n_links"),
        component.alias("component_id"),
        (component == col(key)).alias("kept"),
    )
    members = _fill_null_digests(df, key)
    joined = salted_join(
        members, clusters, ["digest"], size="n_copies", spread_by=[key], how="left"
    )
    return joined.select(*df.drop("digest").columns, *output_cols)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `item` to the smallest id in its component.

    The edges must be materialized, distinct and directed from an `item` to a smaller `root`. Each iteration attaches
    every item to its grandparent, where a parent is the smallest neighbour, and moves its other edges up to the
    parents. Path lengths halve, so the number of iterations is logarithmic in the component size.
    """
    while True:
        endpoints = edges.selectExpr("item", "root AS parent").union(
            edges.selectExpr("root", "CAST(NULL AS long)")
        )
        nodes = endpoints.groupBy("item").agg(
            F.min("parent").alias("parent"), count("*").alias("degree")
        )
        nodes, n_unconverged = store_with_metric(
            nodes, count_if(col("parent").isNotNull() & (col("degree") > 1))
        )
        if not n_unconverged:
            return edges
        for side in ("item", "root"):
            parents = nodes.selectExpr(
                f"item AS {side}", f"coalesce(parent, item) AS above_{side}", "degree"
            )
            edges = salted_join(
                edges, parents, [side], size="degree", spread_by=["item", "root"]
            ).drop("degree")
        new_src = when(col("root") == col("above_item"), col("item")).otherwise(
            col("above_item")
        )
        edges = edges.select(
            greatest(new_src, "above_root").alias("item"),
            least(new_src, "above_root").alias("root"),
        )
        edges = store(edges.filter("item <> root").distinct())


def _fill_null_digests(df: DataFrame, key: str) -> DataFrame:
    """Avoid null-key join skew by filling null digests with per-row placeholders too short to match a real digest."""
    return df.withColumn("digest", coalesce("digest", unhex(F.hex(key))))
