"""Shared helpers for document DataFrames, which have an integer `doc_id`, a `text`, and any other columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    regexp_count,
    struct,
    to_json,
)

from pedalcast.llm.steps import store_with_metric

# Whitespace characters that separate words. These are exactly the characters `\s` matches in Spark regexes.
WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in `text`."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators that reference rows by id.

    Rows with a null id cannot be referenced and are dropped. Rows that share an id are treated as versions of the same
    document, and the one with the greatest `content_col` is kept. The check for duplicates reads only the id column.
    """
    rows = rows.filter(col(id_col).isNotNull())
    duplicate_ids = rows.groupBy(id_col).count().filter("count > 1").select(id_col)
    duplicate_ids, n_duplicate_ids = store_with_metric(duplicate_ids, count("*"))
    if not n_duplicate_ids:
        return rows
    duplicates = rows.join(duplicate_ids, id_col, "left_semi").select(
        id_col, content_col, struct("*").alias("row")
    )
    deduped = duplicates.groupBy(id_col).agg(
        max_by("row", struct(content_col, to_json("row"))).alias("row")
    )
    return (
        rows.join(duplicate_ids, id_col, "left_anti")
        .unionByName(deduped.select("row.*"))
        .select(_quote_columns(rows.columns))
    )


def filter_by_doc_ids(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` appears in `selected`."""
    ids = selected.select("doc_id").hint("shuffle_hash")
    return documents.join(ids, "doc_id", "left_semi").select(
        _quote_columns(documents.columns)
    )


def apply_text_transform(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that rewrites `text` and drop its other outputs. Recompute `n_chars` if it is present."""
    recomputed = (
        {"n_chars": length("text").cast("long")}
        if "n_chars" in documents.columns
        else {}
    )
    return unpack_columns(
        transform(pack_columns(documents)), documents.columns, **recomputed
    )


def pack_columns(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and an `other` struct of all non-text columns, avoiding name collisions with operators."""
    other_cols = [name for name in documents.columns if name.lower() != "text"]
    return documents.select(
        "doc_id", "text", struct(*_quote_columns(other_cols)).alias("other")
    )


def unpack_columns(
    rows: DataFrame, names: Sequence[str], **results: Column
) -> DataFrame:
    """Reverse `pack_columns`: select `names`, then `results`. A result overwrites a column of the same name."""
    columns = {name.lower(): col("other")[name].alias(name) for name in names}
    columns |= {
        name: column.alias(name)
        for name, column in ({"text": col("text")} | results).items()
    }
    return rows.select(*columns.values())


def _quote_columns(names: Sequence[str]) -> list[Column]:
    return [col("`" + name.replace("`", "``") + "`") for name in names]
