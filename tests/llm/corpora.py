"""Test corpus builders and reference implementations. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "One",
    "ÄÖ äö x 漢字 🚲\x00",
    "a" * 700,
    None,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "other row count size key name kept score toxic spans epoch n_lines position item digest _salt a.b".split()


def corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    rows = [
        (index, text, "en", sources[index % len(sources)], len(text or ""))
        for index, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_dirty_documents(documents: DataFrame) -> DataFrame:
    """Add a duplicate and a null-ID copy of every row, plus extra columns with conflicting names."""
    null_id_df = documents.withColumn("doc_id", lit(None).cast("long"))
    return (
        documents.union(documents)
        .union(null_id_df)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def classes_of(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return each node's degree and the smallest node ID in its connected component."""
    degrees, roots = [0] * n_nodes, list(range(n_nodes))
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return list(zip(degrees, roots, strict=True))


def _make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no ru".split()[int(digit)] for digit in str(word_id)
    )
