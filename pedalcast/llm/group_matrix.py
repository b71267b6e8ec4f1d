"""Spark jobs for the token-group matrix: building its rows, probing its columns and verifying candidate groups.

Each group has a `group_id`, its `sets` as a `TokenGroup` and, if the sets are already known to be connected, the id of
their local component (`crowd`).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from pedalcast.llm.batches import Batches, list_offsets
from pedalcast.llm.components import EDGE_SUMMARY_SCHEMA, to_edge_summary_batch
from pedalcast.llm.skew import salted_join
from pedalcast.llm.steps import store
from pedalcast.llm.token_groups import TokenGroup, compute_shingle_sets

_TOKENS_PER_GROUP = 1 << 20


@dataclass(frozen=True)
class GroupMatrix:
    """Finds pairs of shingle sets whose Jaccard similarity is at least `share`."""

    shingle_words: int
    share: Fraction
    group_size: int

    def groups(self, items: DataFrame, split_only: bool = False) -> DataFrame:
        """Hash-partition the items of each `leader` key into small groups and compute each group's token union.

        With `split_only`, keys that need only one group are skipped.
        """
        n_groups = ceil(
            greatest(
                count("*") / self.group_size, F.sum("n_shingles") / _TOKENS_PER_GROUP
            )
        )
        key_stats = items.groupBy("leader").agg(
            count("*").alias("n_items"), n_groups.alias("n_groups")
        )
        split_keys = store(key_stats.filter("n_groups > 1"))
        join_type = "inner" if split_only else "left"
        joined = salted_join(
            items,
            split_keys,
            ["leader"],
            size="n_items",
            spread_by=["item"],
            how=join_type,
        )

        group_id = xxhash64(
            "leader", "crowd", pmod(xxhash64("leader", "item"), col("n_groups"))
        )
        members = collect_list(struct("item", "n_copies", "text"))
        grouped = joined.groupBy(group_id.alias("group_id"), "crowd").agg(members)
        schema = f"group_id long, crowd long, sets {TokenGroup.spark_type()}"
        return grouped.mapInArrow(
            partial(_build_token_groups, self.shingle_words), schema
        )

    def links_within(self, groups: DataFrame) -> DataFrame:
        """Compare the members within each group and return an edge summary."""
        multi_item_groups = groups.filter("size(sets.items) > 1").select("sets")
        return multi_item_groups.mapInArrow(
            partial(_compare_within_groups, self.share), EDGE_SUMMARY_SCHEMA
        )

    def links_across(self, groups: DataFrame) -> DataFrame:
        """Compare members across candidate pairs of the materialised `groups` and return an edge summary."""
        pairs = self.qualifying_pairs(groups)
        for role in ("queries", "target"):
            pairs = pairs.join(
                groups.selectExpr(f"group_id AS {role}_id", f"sets AS {role}"),
                f"{role}_id",
            )
        return pairs.select("queries", "target").mapInArrow(
            partial(_compare_across_groups, self.share), EDGE_SUMMARY_SCHEMA
        )

    def qualifying_pairs(self, groups: DataFrame) -> DataFrame:
        """Return the group pairs that the matrix cannot prune. The members of the smaller group are the queries.

        Two similar sets both probe the column of their rarest shared token, and each is within the other's size bound
        (`reach`). The smaller set is then within its own bound too, so only such probes are indexed. Probes are joined
        to whole local components first and to their groups second, so pairs within a component are never generated.
        """
        probes = store(self._probes(groups))
        probe_info = struct("n_tokens", "group_id", "side", "smallest", "reach")
        indexed = probes.filter("reach >= smallest")
        left = col("one")
        right = col("other")
        size_bounds = struct(
            F.min("smallest").alias("smallest"), F.max("reach").alias("reach")
        )
        size_filter = (left["reach"] >= right["smallest"]) & (
            right["reach"] >= left["smallest"]
        )
        return (
            probes.select("column", probe_info.alias("one"))
            .join(
                indexed.groupBy("column", "side").agg(size_bounds.alias("other")),
                "column",
            )
            .filter((left["side"] != col("side")) & size_filter)
            .drop("other")
            .join(
                indexed.select("column", "side", probe_info.alias("other")),
                ["column", "side"],
            )
            .filter(size_filter)
            .select(least(left, right)["group_id"], greatest(left, right)["group_id"])
            .toDF("queries_id", "target_id")
            .distinct()
        )

    def _probes(self, groups: DataFrame) -> DataFrame:
        """Return the matrix columns each group probes. Identical columns match the same groups and are deduplicated."""
        matrix = groups.select(
            "group_id", posexplode("sets.union").alias("slot", "token")
        )
        columns = matrix.groupBy("token").agg(
            count("*").alias("n_groups"), bit_xor("group_id").alias("column")
        )
        shared_columns = store(columns.filter("n_groups > 1"))
        cells = salted_join(
            matrix, shared_columns, ["token"], size="n_groups", spread_by=["group_id"]
        )
        rows = cells.groupBy("group_id").agg(
            collect_list(struct("slot", "n_groups", "column")).alias("cells")
        )

        component_id = coalesce("crowd", "group_id").alias("side")
        group_info = struct(
            size("sets.union").alias("n_tokens"), "group_id", component_id
        )
        probe_inputs = groups.join(rows, "group_id").select(
            group_info.alias("outline"), "sets", "cells"
        )
        schema = f"{probe_inputs.select('outline').schema.toDDL()}, column long, smallest long, reach long"
        probes = probe_inputs.mapInArrow(partial(_choose_probes, self.share), schema)
        return probes.select("outline.*", "column", "smallest", "reach")


def _build_token_groups(shingle_words: int, batches: Batches) -> Batches:
    for group_ids, component_ids, member_lists in (batch.columns for batch in batches):
        (items, n_copies, texts), offsets = (
            member_lists.flatten().flatten(),
            list_offsets(member_lists),
        )
        items, n_copies, sets = (
            items.to_numpy(),
            n_copies.to_numpy(),
            compute_shingle_sets(texts, shingle_words),
        )
        groups = [
            TokenGroup.of(items[span], n_copies[span], sets[span])
            for span in map(slice, offsets, offsets[1:])
        ]
        yield pa.record_batch(
            {
                "group_id": group_ids,
                "crowd": component_ids,
                "sets": TokenGroup.to_arrow(groups),
            }
        )


def _choose_probes(share: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        cells, offsets = [
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        ], list_offsets(batch["cells"])
        rows = zip(
            TokenGroup.from_arrow(batch["sets"]),
            map(slice, offsets, offsets[1:]),
            strict=True,
        )
        probes = [
            group.probes(*(field[span] for field in cells), share)
            for group, span in rows
        ]
        group_info = batch["outline"].take(
            np.repeat(np.arange(len(batch)), [*map(len, probes)])
        )
        yield pa.record_batch(
            [group_info, *np.vstack(probes).T.copy()],
            names=["outline", "column", "smallest", "reach"],
        )


def _compare_within_groups(share: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        yield to_edge_summary_batch(
            group.links_to(group, share)
            for group in TokenGroup.from_arrow(batch["sets"])
        )


def _compare_across_groups(share: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(
            TokenGroup.from_arrow(batch["queries"]),
            TokenGroup.from_arrow(batch["target"]),
            strict=True,
        )
        yield to_edge_summary_batch(
            queries.links_to(target, share) for queries, target in pairs
        )
