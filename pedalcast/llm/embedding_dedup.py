"""Near-duplicate detection for embeddings, using cross-polytope LSH and exact cosine verification.

Identical vectors are hashed once. Two vectors are candidates if one probes the other's primary bucket in any table.
Only ids are shuffled until a bucket is known to hold candidates. Large buckets are split into slices, and each pair of
slices is a bounded-size *tile* that any task can verify. A pair that collides several times is counted only once, at
its first collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from pedalcast.llm.batches import (
    Batches,
    split_batches,
    unflatten_lists,
    list_offsets,
    chunk_by_size,
)
from pedalcast.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    group_by_digest,
    to_edge_summary_batch,
    summarise_edges,
    assign_components,
)
from pedalcast.llm.cross_polytope import CrossPolytopeHash
from pedalcast.llm.documents import deduplicate_by_id
from pedalcast.llm.skew import salted_join
from pedalcast.llm.steps import leaving_only_result, store

_BUCKET_KEYS = ["scope", "bucket"]
_COMPONENTS_PER_BATCH = 1 << 16
_ROWS_PER_PRODUCT = 128


@leaving_only_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    /,
    threshold: float = 0.93,
    hashing: CrossPolytopeHash | None = None,
    slice_rows: int = 256,
) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`, `label`) of equal label and dimension with cosine similarity >= `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` for every
    vector. There are no false positives. By default the hashing is `tuned` to the most frequent label, for 99.9% recall
    at the threshold and higher recall for more similar pairs.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if any element is null or not
    finite. Ids are handled as in `deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if hashing is None:
        n_vectors = embeddings.groupBy("label").count().agg(F.max("count")).first()[0]
        hashing = CrossPolytopeHash.tuned(n_vectors or 0, threshold)
    vectors = _with_scope_and_digest(
        deduplicate_by_id(
            embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding"
        )
    )
    digest_groups = group_by_digest(vectors, "vec_id")
    items = vectors.selectExpr("bigint(vec_id) AS item", "scope", "embedding").join(
        digest_groups.drop("digest"), "item"
    )
    hashed = store(
        items.mapInArrow(
            partial(_hash_embeddings, hashing),
            f"{items.schema.toDDL()}, buckets array<long>",
        )
    )

    tiles = _build_tiles(hashed, hashing.probes, slice_rows)
    edge_summary = tiles.mapInArrow(
        partial(_verify_candidates, hashing, threshold), EDGE_SUMMARY_SCHEMA
    )
    return assign_components(
        vectors.select("vec_id", "digest"), "vec_id", digest_groups, edge_summary
    )


def _with_scope_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add `scope`, the blocking key for comparisons, and for valid vectors a `digest` shared by exact duplicates."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hash_parts = [
        lpad(F.hex(xxhash64(lit(seed), "scope", "embedding")), 16, "0")
        for seed in (0, 1)
    ]
    scoped = embeddings.withColumn("scope", xxhash64("label", size("embedding")))
    return scoped.withColumn("digest", when(is_valid, unhex(concat(*hash_parts))))


def _build_tiles(hashed: DataFrame, probes: int, slice_rows: int) -> DataFrame:
    """Return one row per tile, with its `members` and whether it compares a slice with itself (`is_diagonal`)."""
    entries = hashed.select(
        "item", "scope", posexplode("buckets").alias("slot", "bucket")
    )
    bucket_stats = entries.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("size"), F.min(col("slot") % probes).alias("probe")
    )
    candidate_buckets = store(
        bucket_stats.filter("size > 1 AND probe = 0").drop("probe")
    )

    n_slices = ceil(col("size") / slice_rows).cast("int")
    bucket_assignments = (
        salted_join(
            entries, candidate_buckets, _BUCKET_KEYS, size="size", spread_by=["item"]
        )
        .groupBy("item")
        .agg(
            collect_list(struct("slot", "bucket", n_slices.alias("n_slices"))).alias(
                "places"
            )
        )
    )
    member = struct("item", "n_copies", "slot", "slice", "embedding", "buckets")
    return (
        hashed.join(bucket_assignments, "item")
        .select(*hashed.columns, inline("places"))
        .withColumn("slice", pmod(F.hash("item"), col("n_slices")))
        .withColumn("opposite", explode(sequence(lit(0), col("n_slices") - 1)))
        .withColumns(
            {"low": least("slice", "opposite"), "high": greatest("slice", "opposite")}
        )
        .groupBy(*_BUCKET_KEYS, "low", "high")
        .agg(collect_list(member).alias("members"))
        .select((col("low") == col("high")).alias("is_diagonal"), "members")
    )


def _hash_embeddings(hashing: CrossPolytopeHash, batches: Batches) -> Batches:
    for batch in split_batches(batches, "embedding", _COMPONENTS_PER_BATCH):
        unit_vectors = _normalise_vectors(batch["embedding"])
        dims = np.diff(list_offsets(batch["embedding"]))
        buckets = np.empty((len(batch), hashing.tables, hashing.probes), np.int64)
        for dim in np.unique(dims):
            buckets[dims == dim] = hashing.buckets(unit_vectors[dims == dim, :dim])
        yield batch.append_column(
            "buckets",
            unflatten_lists(
                buckets.ravel(), np.arange(len(batch) + 1) * buckets[0].size
            ),
        )


def _verify_candidates(
    hashing: CrossPolytopeHash, threshold: float, batches: Batches
) -> Batches:
    for batch in batches:
        yield to_edge_summary_batch(_find_edges_in_tiles(hashing, threshold, batch))


def _find_edges_in_tiles(
    hashing: CrossPolytopeHash, threshold: float, tiles: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield an edge summary per chunk of tiles. Most tiles are tiny, so each chunk shares one matrix multiplication."""
    sizes = np.diff(list_offsets(tiles["members"]))
    is_diagonal = tiles["is_diagonal"].to_numpy(False)
    for start, stop in chunk_by_size(sizes, _ROWS_PER_PRODUCT):
        members = tiles["members"][start:stop].flatten()
        tile_ids = np.repeat(np.arange(start, stop), sizes[start:stop])
        *scalar_cols, embeddings, bucket_lists = members.flatten()
        items, n_copies, slots, slices = (column.to_numpy() for column in scalar_cols)
        buckets = (
            bucket_lists.flatten()
            .to_numpy()
            .reshape(-1, hashing.tables, hashing.probes)
        )
        unit_vectors, (tables, probes) = _normalise_vectors(embeddings), np.divmod(
            slots, hashing.probes
        )

        pair_mask = (tile_ids[:, None] == tile_ids) & (
            is_diagonal[tile_ids] | (slices[:, None] != slices)
        )
        queries, targets = np.nonzero(
            pair_mask & (probes == 0) & (unit_vectors @ unit_vectors.T >= threshold)
        )
        yield summarise_edges(
            items,
            n_copies,
            *_deduplicate_pairs(items, buckets, tables, queries, targets),
        )


def _deduplicate_pairs(
    items: np.ndarray,
    buckets: np.ndarray,
    tables: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier table. If both probe each other, keep the smaller id as the query."""

    def probes_primary_bucket(
        query: np.ndarray, target: np.ndarray, table: np.ndarray | int
    ) -> np.ndarray:
        return (buckets[query, table] == buckets[target, table, :1]).any(axis=1)

    for table_idx in range(buckets.shape[1]):
        seen = (table_idx < tables[queries]) & (
            probes_primary_bucket(queries, targets, table_idx)
            | probes_primary_bucket(targets, queries, table_idx)
        )
        queries, targets = queries[~seen], targets[~seen]
    keep_mask = (items[queries] < items[targets]) | ~probes_primary_bucket(
        targets, queries, tables[queries]
    )
    return queries[keep_mask], targets[keep_mask]


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return zero-padded, L2-normalised float64 vectors. Scaling first avoids overflow and underflow when squaring."""
    dims = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
