from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pedalcast.llm.components import find_connected_components
from pedalcast.llm.documents import deduplicate_by_id
from pedalcast.llm.skew import find_skewed_keys, salted_join
from tests.builders import make_df
from tests.compare import max_partition_size, rows_of
from tests.llm.corpora import classes_of


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (3, "", 5),
        (None, "c", 6),
    ]
    documents = make_df(spark, "doc_id long, text string, `a.b` int", rows)
    assert rows_of(deduplicate_by_id(documents)) == [
        (1, "b", 2),
        (2, None, 4),
        (3, "", 5),
    ]


def test_skewed_key_is_detected_and_salted_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS key"
    )
    assert rows_of(find_skewed_keys(skewed_df, ["key"])) == [(-1,)]
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("key").count(),
        ["key"],
        size="count",
        spread_by=["doc_id"],
    )
    assert joined_df.agg(count("*"), F.sum("count")).first() == (
        60_000,
        20_000**2 + 40_000,
    )
    assert max_partition_size(joined_df) < 12_000


def test_finds_connected_components_in_path_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(400), 400)
    edges = {
        tuple(sorted(edge, reverse=True)) for edge in itertools.pairwise(nodes[:150])
    }
    edges |= {
        tuple(sorted(rng.sample(nodes[150:], 2), reverse=True)) for _ in range(180)
    }
    expected = [
        (node, root)
        for node, (_, root) in enumerate(classes_of(400, edges))
        if node != root
    ]
    assert (
        rows_of(
            find_connected_components(make_df(spark, "item long, root long", edges))
        )
        == expected
    )
