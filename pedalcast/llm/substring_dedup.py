"""Remove long duplicate substrings, detected as matching adjacent entries in the suffix order of the corpus.

The order comes from a prefix-free parse (see `prefix_free`), and is built only where duplicates are possible:

1. Texts are parsed within their partitions. Only phrase fingerprints are shuffled.
2. A phrase with a unique closing trigger has no duplicate window. Phrases with the same *context* (the bytes covered by
   all their windows) are full duplicates and collapse to one row, which keeps highly repetitive text cheap.
3. Spark sorts the remaining parse suffixes, bucketed by their leading trigger. Identical windows always fall into the
   same bucket.
4. For each bounded chunk of buckets, a task sorts the suffixes of the chunk's dictionary and combines the two orders.
5. Skewed buckets (passages in very many documents) are split into slices, whose distinct windows match by fingerprint.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pedalcast.llm.batches import Batches, split_batches, flatten_bytes, concat_bytes
from pedalcast.llm.documents import deduplicate_by_id, text_or_empty
from pedalcast.llm.prefix_free import PrefixFreeParser, SuffixOrder
from pedalcast.llm.skew import salted_join
from pedalcast.llm.steps import leaving_only_result, store

_CONTEXT_KEYS = ["trigger_hash", "context_hash"]
_RANGE_COLUMNS = ["doc_id", "start", "end"]
_RANGE_SCHEMA = "doc_id long, start long, end long"
_PHRASES_PER_CHUNK = 2048


def remove_repeated_substrings(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs elsewhere in the input.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Returns `doc_id`, `n_bytes`, the maximal removed `spans` (zero-based `start`, exclusive `end`) and the
    `kept` bytes, which may be cut mid-character. Null text is treated as empty. Ids are handled as in
    `deduplicate_by_id`, so a duplicated row does not match itself. Other columns are ignored. Empty input gives no rows.
    """
    parser = PrefixFreeParser(min_bytes)
    text_bytes = text_or_empty().cast("binary").alias("bytes")
    texts = deduplicate_by_id(documents.select("doc_id", "text")).select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes
    )
    with_spans = texts.join(
        _find_repeated_spans(texts, parser).hint("shuffle_hash"), "doc_id", "left"
    )
    with_spans = with_spans.withColumn(
        "spans",
        coalesce("spans", array().cast("array<struct<start: long, end: long>>")),
    )
    return with_spans.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _bytes_outside_spans().alias("kept"),
    )


@leaving_only_result
def _find_repeated_spans(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    phrases = _phrases_with_shared_triggers(texts, parser)
    first_occurrence = F.min(struct("doc_id", "start", "trigger", "end")).alias("first")
    contexts = phrases.groupBy(*_CONTEXT_KEYS, "n_triggers").agg(
        count("*").alias("n_copies"), first_occurrence
    )
    contexts = store(
        contexts.select(*_CONTEXT_KEYS, "n_triggers", "n_copies", "first.*")
    )
    duplicate_contexts = contexts.filter("n_copies > 1").select(
        *_CONTEXT_KEYS, "n_copies"
    )
    full_repeats = salted_join(
        phrases,
        duplicate_contexts,
        _CONTEXT_KEYS,
        size="n_copies",
        spread_by=_RANGE_COLUMNS,
    ).select(_RANGE_COLUMNS)
    partial_repeats = _find_partial_repeats(
        texts, contexts.filter("n_copies < n_triggers"), parser
    )
    return _merge_ranges(full_repeats.union(partial_repeats))


def _phrases_with_shared_triggers(
    texts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    schema = f"{_RANGE_SCHEMA}, trigger long, trigger_hash long, context_hash long"
    phrases = store(texts.mapInArrow(partial(_parse_phrases, parser), schema))
    shared_triggers = store(
        phrases.groupBy("trigger_hash")
        .agg(count("*").alias("n_triggers"))
        .filter("n_triggers > 1")
    )
    return store(
        salted_join(
            phrases,
            shared_triggers,
            ["trigger_hash"],
            size="n_triggers",
            spread_by=_RANGE_COLUMNS,
        )
    )


def _find_partial_repeats(
    texts: DataFrame, contexts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Find byte ranges repeated across different contexts, reported in the first occurrence of each context."""
    n_slices = ceil(col("n_triggers") / _PHRASES_PER_CHUNK).alias("n_slices")
    locations = collect_list(
        struct("start", "trigger", "end", "trigger_hash", n_slices)
    )
    locations_by_doc = contexts.groupBy("doc_id").agg(locations.alias("places"))

    def extract_context(location: Column) -> Column:
        head = _slice_bytes(location["start"], location["trigger"])
        tail = _slice_bytes(location["trigger"], location["end"])
        return (
            location.dropFields("start", "end")
            .withField("head", head)
            .withField("tail", tail)
        )

    context_bytes = texts.join(locations_by_doc.hint("shuffle_hash"), "doc_id").select(
        "doc_id", inline(transform("places", extract_context))
    )
    slices = context_bytes.groupBy(
        "trigger_hash", pmod(F.hash("doc_id", "trigger"), "n_slices")
    )
    suffixes = sort_array(
        collect_list(struct("tail", "head", "doc_id", "trigger", "n_slices"))
    )
    sorted_suffixes = slices.agg(suffixes.alias("suffixes")).select("suffixes")
    ranges = store(
        sorted_suffixes.mapInArrow(
            partial(_compare_suffixes, parser), f"{_RANGE_SCHEMA}, fingerprint binary"
        )
    )

    candidates = ranges.filter("fingerprint IS NOT NULL")
    duplicate_fingerprints = store(
        candidates.groupBy("fingerprint").count().filter("count > 1")
    )
    cross_slice_repeats = salted_join(
        candidates,
        duplicate_fingerprints,
        ["fingerprint"],
        size="count",
        spread_by=_RANGE_COLUMNS,
    )
    return (
        ranges.filter("fingerprint IS NULL")
        .select(_RANGE_COLUMNS)
        .union(cross_slice_repeats.select(_RANGE_COLUMNS))
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into sorted `spans`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(previous_max_end, lit(-1)), col("start"))
    return (
        ranges.withColumn("opening", span_start)
        .select("doc_id", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans() -> Column:
    """Concatenate the `bytes` outside the `spans`. Joining them as strings neither validates nor alters the bytes."""
    starts = array_prepend("spans.end", lit(0).cast("long"))
    ends = array_append("spans.start", length("bytes").cast("long"))
    return array_join(
        zip_with(starts, ends, _slice_bytes).cast("array<string>"), ""
    ).cast("binary")


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("bytes", (start + 1).cast("int"), (end - start).cast("int"))


def _parse_phrases(parser: PrefixFreeParser, batches: Batches) -> Batches:
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        rows, starts, triggers, ends = parser.phrases(data, offsets)
        doc_positions = (
            batch_positions - offsets[rows]
            for batch_positions in (starts, ends, triggers)
        )
        hash_inputs = _iter_byte_slices(
            data, triggers, triggers + parser.trigger_bytes
        ), _iter_byte_slices(data, starts, ends)
        hashes = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, byte_slices), np.uint64).view(
                np.int64
            )
            for byte_slices in hash_inputs
        )
        yield pa.record_batch(
            [batch["doc_id"].take(rows), *doc_positions, *hashes],
            names=[*_RANGE_COLUMNS, "trigger", *_CONTEXT_KEYS],
        )


def _compare_suffixes(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """From sorted parse suffixes, yield ranges repeated within a slice and candidate windows for cross-slice matches."""
    for slices in split_batches(batches, "suffixes", _PHRASES_PER_CHUNK):
        chunk = pa.RecordBatch.from_struct_array(slices["suffixes"].flatten())
        order = parser.order(chunk["head"], chunk["tail"])
        yield _find_local_repeats(chunk, order, parser.window)
        yield _find_cross_slice_candidates(chunk, order, parser.window)


def _find_local_repeats(
    chunk: pa.RecordBatch, order: SuffixOrder, window: int
) -> pa.RecordBatch:
    """Return one range per phrase, from its first to its last repeated window, since a phrase's windows all overlap."""
    is_repeated = order.equals_previous | np.roll(order.equals_previous, -1)
    triggers = chunk["trigger"].to_numpy()
    max_lead = np.zeros(len(chunk), np.int64)
    min_lead = np.full(len(chunk), window)
    np.maximum.at(max_lead, order.row[is_repeated], order.lead[is_repeated])
    np.minimum.at(min_lead, order.row[is_repeated], order.lead[is_repeated])
    columns = [
        chunk["doc_id"],
        triggers - max_lead,
        triggers - min_lead + window,
        pa.nulls(len(chunk), pa.binary()),
    ]
    return pa.record_batch(columns, names=[*_RANGE_COLUMNS, "fingerprint"]).filter(
        max_lead > 0
    )


def _find_cross_slice_candidates(
    chunk: pa.RecordBatch, order: SuffixOrder, window: int
) -> pa.RecordBatch:
    """Return each distinct window that may also occur in another slice, with its fingerprint."""
    is_candidate = (
        ~order.equals_previous & (chunk["n_slices"].to_numpy() > 1)[order.row]
    )
    rows = order.row[is_candidate]
    leads = order.lead[is_candidate]

    data, offsets = flatten_bytes(concat_bytes(chunk["head"], chunk["tail"]))
    window_offsets = (
        offsets[rows] + pc.binary_length(chunk["head"]).to_numpy()[rows] - leads
    )
    digests = pa.array(
        map(
            xxhash.xxh3_128_digest,
            _iter_byte_slices(data, window_offsets, window_offsets + window),
        ),
        pa.binary(),
    )
    starts = chunk["trigger"].to_numpy()[rows] - leads
    return pa.record_batch(
        [chunk["doc_id"].take(rows), starts, starts + window, digests],
        names=[*_RANGE_COLUMNS, "fingerprint"],
    )


def _iter_byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> map:
    return map(memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist()))
