"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the `name` column).
Adjacent ids are paired and the pairs are assigned ids in the same way, until each text has a single id (Karp, Miller
and Rosenberg, "Rapid Identification of Repeated Patterns in Strings, Trees and Arrays", 1972). Hashes are used only for
partitioning. Equality is always decided by comparison, so two different texts can never share a content id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    replace,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pedalcast.llm.documents import WHITE_SPACE, deduplicate_by_id, text_or_empty
from pedalcast.llm.skew import find_skewed_keys, salted_join
from pedalcast.llm.steps import store, store_with_metric

_CONTENT_KEYS = ["level", "name"]


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`."""
    return reduce(lambda acc, char: replace(acc, lit(char), lit("")), WHITE_SPACE, text)


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = 1024, sort_buckets: int = 1 << 24
) -> DataFrame:
    """Group documents whose texts are equal ignoring whitespace, and select one to keep from each group.

    The document with the most code points is kept, with ties broken by smallest id. Returns `doc_id`, `keep_id`,
    `group_size` and `kept` for every document. Null, empty and blank texts form one group. Ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input gives empty output. A text of n bytes takes
    log2(n / `block_bytes`) rounds of pairing.
    """
    content_ids = compute_content_ids(
        deduplicate_by_id(documents.select("doc_id", "text")), block_bytes, sort_buckets
    )
    keep_id = min_by("doc_id", struct(-col("n_code_points"), "doc_id"))
    groups = store(
        content_ids.groupBy(*_CONTENT_KEYS).agg(
            keep_id.alias("keep_id"), count("*").alias("group_size")
        )
    )
    joined = salted_join(
        content_ids, groups, _CONTENT_KEYS, size="group_size", spread_by=["doc_id"]
    )
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
    )


def compute_content_ids(
    documents: DataFrame, block_bytes: int, sort_buckets: int
) -> DataFrame:
    """Return each document's `n_code_points`, the `level` at which it was reduced to one id, and that id as `name`."""
    if block_bytes < 1 or sort_buckets < 1:
        raise ValueError("block_bytes and sort_buckets must be positive")
    pieces = _split_into_blocks(documents, block_bytes)
    finished = []
    n_unfinished = None
    while n_unfinished != 0:
        piece_ids, n_unfinished = store_with_metric(
            _assign_piece_ids(pieces, sort_buckets), count_if(col("n_pieces") > 1)
        )
        level = lit(len(finished)).alias("level")
        finished.append(
            piece_ids.filter("n_pieces = 1").select(
                "doc_id", "n_code_points", level, "name"
            )
        )
        pieces = _pair_adjacent_ids(piece_ids.filter("n_pieces > 1"))
    return reduce(DataFrame.unionByName, finished)


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block of each normalised text. An empty text produces one empty block."""
    text = text_or_empty()
    normalised = documents.select(
        "doc_id",
        length(text).alias("n_code_points"),
        remove_white_space(text).cast("binary").alias("content"),
    )
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(block_bytes))
    blocks = transform(
        starts, lambda start: substring("content", start, lit(block_bytes))
    )
    with_blocks = normalised.select(
        "doc_id",
        "n_code_points",
        size(starts).alias("n_pieces"),
        blocks.alias("blocks"),
    )
    return with_blocks.select(
        "doc_id",
        "n_code_points",
        "n_pieces",
        posexplode_outer("blocks").alias("position", "piece"),
    )


def _pair_adjacent_ids(piece_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the pieces of the next level. A leftover final id is paired with null."""
    pair_ids = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    n_pairs = shiftright(col("n_pieces") + 1, 1)
    position = shiftright("position", 1)
    paired = piece_ids.groupBy(
        "doc_id", "n_code_points", n_pairs.alias("n_pieces"), position.alias("position")
    )
    return paired.agg(
        struct(pair_ids[0].alias("left"), pair_ids[1].alias("right")).alias("piece")
    )


def _assign_piece_ids(pieces: DataFrame, sort_buckets: int) -> DataFrame:
    """Replace each `piece` with an id (`name`) that encodes its bucket and its dense rank within that bucket.

    Skewed pieces are ranked once, in a separate bounded table with negative ids. Their rows get that id from a
    broadcast join and go through the main sort with a null `piece`, bucketed by document and position to avoid skew.
    """

    def hash_bucket(*columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(sort_buckets))

    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("piece")).cast("long")
    piece_id = rank * sort_buckets + col("bucket")
    is_skewed = col("crowded_name").isNotNull()
    skewed_pieces = find_skewed_keys(pieces, ["piece"]).withColumn(
        "bucket", hash_bucket("piece")
    )
    return (
        pieces.join(
            broadcast(skewed_pieces.select("piece", (-piece_id).alias("crowded_name"))),
            "piece",
            "left",
        )
        .withColumn(
            "bucket",
            when(is_skewed, hash_bucket("doc_id", "position")).otherwise(
                hash_bucket("piece")
            ),
        )
        .withColumn("piece", when(~is_skewed, col("piece")))
        .select(
            "doc_id",
            "n_code_points",
            "n_pieces",
            "position",
            coalesce("crowded_name", piece_id).alias("name"),
        )
    )
