"""Line-level deduplication: removes lines shared by many documents, using only DataFrame operations.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by document and position, so a single pass
over a hash's occurrences finds the first one and counts the documents. The result is a run-length-encoded keep bitmap
per document, which `apply_keep_bitmaps` applies to the text on demand.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    flatten,
    lag,
    length,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from pedalcast.llm.documents import (
    WHITE_SPACE,
    deduplicate_by_id,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from pedalcast.llm.skew import find_skewed_keys
from pedalcast.llm.steps import store

_HASH_COLUMNS = ["high", "low"]


def line_key(line: Column) -> Column:
    """Return a line's deduplication key: the line with surrounding whitespace trimmed and ASCII letters lowercased."""
    return translate(btrim(line, lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def compute_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Compute which lines of each document to keep. Returns `doc_id`, `n_lines`, `n_dropped` and `keep_runs`.

    A line is dropped if its key has at least `min_length` code points and appears in at least `min_documents`
    documents. With `keep_first`, the first occurrence in the document with the smallest id is kept. `keep_runs` encodes
    the bitmap as the zero-based `start` and the `length` of each run of kept lines. A null or empty text counts as one
    empty line. Ids are handled as in `deduplicate_by_id`, so duplicate rows count as one document. Other columns are
    ignored.
    """
    lines = store(
        _hash_lines(deduplicate_by_id(documents.select("doc_id", "text")), min_length)
    )
    occurrences = _with_occurrence_stats(
        lines.filter("high IS NOT NULL").select(*_HASH_COLUMNS, "doc_id", "position")
    )
    dropped = occurrences.filter(
        (col("n_documents") >= min_documents) & ~(lit(keep_first) & col("is_first"))
    )
    gaps = dropped.groupBy("doc_id").agg(
        sort_array(collect_list("position")).alias("gaps")
    )

    gaps_or_empty = coalesce("gaps", array().cast("array<int>"))
    runs = _gaps_to_runs(gaps_or_empty, col("n_lines"))
    doc_stats = (
        lines.filter("position = 0")
        .select("doc_id", "n_lines")
        .join(gaps, "doc_id", "left")
    )
    return doc_stats.select(
        "doc_id",
        "n_lines",
        size(gaps_or_empty).alias("n_dropped"),
        runs.alias("keep_runs"),
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each document's `text` and add the bitmap columns.

    Existing columns with the same names are overwritten. A null text stays null, and a text with all its lines dropped
    becomes empty.
    """
    joined = pack_columns(deduplicate_by_id(documents)).join(
        bitmaps.hint("shuffle_hash"), "doc_id"
    )
    bitmap_cols = {name: col(name) for name in ("n_lines", "n_dropped", "keep_runs")}

    def select_kept_lines(lines: Column) -> Column:
        return flatten(
            transform(
                "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )

    # Passing the lines as a lambda argument splits the text once, not once per run.
    kept_lines = transform(array(split("text", "\n")), select_kept_lines)[0]
    text = when(col("text").isNull() | (col("n_dropped") == 0), col("text")).otherwise(
        array_join(kept_lines, "\n")
    )
    return unpack_columns(joined, documents.columns, text=text, **bitmap_cols)


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return one row per line. Both hash columns are null if the line's key is shorter than `min_length`."""
    with_lines = documents.select("doc_id", split(text_or_empty(), "\n").alias("lines"))
    with_counts = with_lines.withColumn("n_lines", size("lines"))
    lines = with_counts.select(
        "doc_id", "n_lines", posexplode_outer("lines").alias("position", "line")
    )
    meets_min_length = length("key") >= min_length
    hash_parts = [
        when(meets_min_length, xxhash64(lit(seed), "key")).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return lines.withColumn("key", line_key(col("line"))).select(
        "doc_id", "n_lines", "position", *hash_parts
    )


def _with_occurrence_stats(occurrences: DataFrame) -> DataFrame:
    """Add `is_first`, marking each hash's first occurrence, and `n_documents`, the hash's document frequency.

    Skewed hashes are further partitioned by document. A window cannot span those partitions, so their statistics are
    pre-aggregated into a bounded table with one row per skewed hash.
    """
    location = struct("doc_id", "position")
    skewed = occurrences.join(
        broadcast(find_skewed_keys(occurrences, _HASH_COLUMNS)),
        _HASH_COLUMNS,
        "left_semi",
    )
    skewed_stats = skewed.groupBy(*_HASH_COLUMNS).agg(
        count_distinct("doc_id").alias("n_overall"), F.min(location).alias("earliest")
    )

    window = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy("doc_id", "position")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~col("doc_id").eqNullSafe(col("previous_id"))
    return (
        occurrences.join(broadcast(skewed_stats), _HASH_COLUMNS, "left")
        .withColumn("slice", when(col("n_overall").isNotNull(), col("doc_id")))
        .repartitionByRange(*_HASH_COLUMNS, "slice")
        .withColumn("previous_id", lag("doc_id").over(window))
        .withColumn(
            "is_first",
            coalesce(location == col("earliest"), col("previous_id").isNull()),
        )
        .withColumn(
            "n_documents",
            coalesce("n_overall", count_if(is_new_document).over(unbounded_window)),
        )
    )


def _gaps_to_runs(gaps: Column, n_lines: Column) -> Column:
    """Convert the sorted dropped positions in `gaps` into runs of kept positions below `n_lines`."""

    def build_run(prev_gap: Column, next_gap: Column) -> Column:
        return struct(
            (prev_gap + 1).alias("start"), (next_gap - prev_gap - 1).alias("length")
        )

    runs = zip_with(array_prepend(gaps, -1), array_append(gaps, n_lines), build_run)
    return F.filter(runs, lambda run: run["length"] > 0)
