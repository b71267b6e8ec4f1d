"""An exact self-join on the Jaccard similarity of word shingles, using a token-group matrix.

The method follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021), with min-hashes in
place of a learned partitioning:

1. Identical sets are deduplicated into one item. Items with too many unique tokens to meet the threshold are pruned.
2. The remaining items are partitioned into bounded groups of similar sets, and each group's token union is stored.
3. Looking up the items' rarest tokens in the matrix's columns prunes nearly every group without scanning it.
4. For the remaining groups, a query's overlap with the union is an upper bound on its overlap with any member. Only
   groups that pass this bound have their members compared exactly.

A cluster of near-duplicates may span many groups. Its members are connected up front into a *local component* (the
`crowd` column), at a cost linear in their number, so groups in the same component need not be compared.

Every step prunes only what provably cannot change the connected components. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from pedalcast.llm.batches import (
    unflatten_lists,
    lengths_to_offsets,
    with_computed_columns,
)
from pedalcast.llm.components import (
    group_by_digest,
    find_connected_components,
    assign_components,
)
from pedalcast.llm.documents import deduplicate_by_id, text_or_empty
from pedalcast.llm.group_matrix import GroupMatrix
from pedalcast.llm.steps import leaving_only_result, store, store_large_rows
from pedalcast.llm.token_groups import compute_shingle_sets

# An item's blocking keys (`leaders`) are the smallest non-unique tokens among its first eight. Similar items share them.
_LEADING_TOKENS, _N_LEADERS = 8, 2


@leaving_only_result
def similar_documents(
    documents: DataFrame,
    /,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 128,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity greater than or equal to `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` for every
    document. With `count_links` it also returns `n_links`, which requires comparing all pairs within each cluster of
    near-duplicates.

    A null, empty or blank text has an empty set and no links. Ids are handled as in `deduplicate_by_id`, other columns
    are ignored, and empty input gives empty output. `group_size` bounds the work per task and never affects the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    matrix = GroupMatrix(shingle_words, share, group_size)
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    schema = "n_shingles long, digest binary, signature array<long>"
    signature_fn = partial(_compute_signatures, shingle_words, share)
    signatures = store(
        with_computed_columns(documents, text_or_empty(), schema, signature_fn)
    )
    digest_groups = group_by_digest(signatures, "doc_id")

    texts = documents.select(
        col("doc_id").cast("long").alias("item"), text_or_empty().alias("text")
    )
    items = store(
        texts.join(
            store(_find_candidates(signatures, digest_groups, share)).hint(
                "shuffle_hash"
            ),
            "item",
        )
    )
    local_components = _assign_local_components(
        items.filter(lit(not count_links)), matrix
    )
    keyed_items = items.join(local_components, "item", "left").withColumn(
        "leader", coalesce("crowd", xxhash64("leaders"))
    )
    groups = store_large_rows(matrix.groups(keyed_items))

    local_edges = local_components.selectExpr("item", "crowd AS root", "0L AS n_links")
    edge_summary = local_edges.union(
        matrix.links_within(groups.filter("crowd IS NULL"))
    ).union(matrix.links_across(groups))
    components = assign_components(
        signatures.drop("signature"), "doc_id", digest_groups, edge_summary
    )
    return components if count_links else components.drop("n_links")


def _find_candidates(
    signatures: DataFrame, digest_groups: DataFrame, share: Fraction
) -> DataFrame:
    """Return the items that could meet the threshold, each with its blocking keys (`leaders`).

    Signatures hold all tokens below a fixed hash cutoff, so a token found in only one signature is in only one set.
    """
    items = signatures.withColumnRenamed("doc_id", "item").join(
        digest_groups.drop("digest").hint("shuffle_hash"), "item"
    )
    postings = items.select("item", posexplode("signature").alias("rank", "token"))
    rank_bit = F.min(
        when(col("rank") < _LEADING_TOKENS, expr("shiftleft(1, rank)")).otherwise(0)
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("n"), F.min("item").alias("item"), rank_bit.alias("bit")
    )
    unique_stats = (
        token_stats.filter("n = 1")
        .groupBy("item")
        .agg(count("*").alias("n_own"), F.sum("bit").alias("own_bits"))
    )

    prefixes = items.select(
        "item",
        "n_copies",
        "n_shingles",
        F.slice("signature", 1, _LEADING_TOKENS).alias("leading"),
    )
    can_match = (col("n_shingles") - col("n_own")) * share.denominator >= col(
        "n_shingles"
    ) * share.numerator
    shared_tokens = F.filter("leading", lambda _, rank: bit_get("own_bits", rank) == 0)
    blocking_keys = F.slice(array_union(shared_tokens, "leading"), 1, _N_LEADERS)
    candidates = (
        prefixes.join(unique_stats, "item", "left")
        .fillna(0, ["n_own", "own_bits"])
        .filter(can_match)
    )
    return candidates.select(
        "item", "n_copies", "n_shingles", blocking_keys.alias("leaders")
    )


def _assign_local_components(items: DataFrame, matrix: GroupMatrix) -> DataFrame:
    """Map items to their local component (`crowd`): the smallest item reachable through within-group edges alone.

    An item joins one group for each of its blocking keys that spans several groups. These groups are partitioned
    independently and overlap, so their edges connect nearly all of a near-duplicate cluster. Any items they miss are
    left out of the local component.
    """
    exploded = items.withColumns(
        {"leader": explode("leaders"), "crowd": lit(None).cast("long")}
    )
    edges = matrix.links_within(
        store_large_rows(matrix.groups(exploded, split_only=True))
    ).filter("item <> root")
    roots = find_connected_components(store(edges.select("item", "root").distinct()))
    return roots.union(
        roots.selectExpr("root AS item", "root").distinct()
    ).withColumnRenamed("root", "crowd")


def _compute_signatures(
    shingle_words: int, share: Fraction, texts: pa.Array
) -> list[pa.Array]:
    """Return each set's size, digest and signature. A signature has about 1.6 times the tokens a match may lack."""
    sets = compute_shingle_sets(texts, shingle_words)
    hash_cutoff = (
        int(min(Fraction(8, 5) * (1 - share) + Fraction(1, 100), 1) * (2**64 - 1))
        - 2**63
    )
    signatures = [
        tokens[: tokens.searchsorted(hash_cutoff, "right")] for tokens in sets
    ]
    return [
        pa.array(map(len, sets), pa.int64()),
        pa.array(
            [
                xxhash.xxh3_128_digest(tokens) if len(tokens) else None
                for tokens in sets
            ],
            pa.binary(),
        ),
        unflatten_lists(
            np.concatenate(signatures), lengths_to_offsets([*map(len, signatures)])
        ),
    ]
