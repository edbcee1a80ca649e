"""Exact set-similarity join using a token-group matrix, based on Li, Yu and Koudas, "LES3" (2021).

Similar sets are assigned to groups of bounded size, each stored with the union of its members' tokens.
A set's overlap with the union is an upper bound on its overlap with any member, so it is compared with
the members only if that bound is high enough. Prefix filtering keeps the matrix sparse: matching sets
must share one of their rarest tokens, so only those get entries, and joining on them finds candidate groups.

A cluster of n near-duplicates has O(n^2) edges, but a spanning tree gives the same connectivity. Large
clusters are therefore connected first, with a few comparisons per group, and groups found to be in the
same connected component are never compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.shingles import Similarity
from emberlake.llm.tasks import Columns, map_batches
from emberlake.llm.texts import concat_ranges
from emberlake.operators.graphs import connected_components
from emberlake.operators.joins import lookup
from emberlake.storage.scratch import materialize, materialize_narrow

# Target number of sets per group. Groups are smaller if they would otherwise exceed the token budget.
GROUP_MEMBERS = 256
GROUP_TOKENS = 1 << 16

_CONTENT_FIELDS = ("nodes", "sizes", "union", "holds")
_GROUP_SCHEMA = (
    "group bigint, component bigint, probes array<bigint>, is_indexed array<boolean>, "
    f"content struct<{', '.join(f'`{name}`: binary' for name in _CONTENT_FIELDS)}>"
)


def link_components(sets_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``node`` but the smallest of its ``component``, given materialized ``rank_shared_tokens`` output."""
    members_df = sets_df.withColumn("component", F.lit(None).cast("long"))
    oversized_df = _find_oversized_families(members_df)
    components_df = None
    if not oversized_df.isEmpty():
        groups = _form_groups(members_df, oversized_df, "inner", similarity)
        components_df = connected_components(
            _open(groups, _initial_candidate_pairs(groups), similarity)
        )
        large_components_df = (
            components_df.groupBy("component")
            .count()
            .filter(F.col("count") >= GROUP_MEMBERS // 4)
        )
        members_df = sets_df.join(
            lookup(components_df, large_components_df, "component", "semi"),
            "node",
            "left",
        )
        oversized_df = _find_oversized_families(members_df)
    groups = _form_groups(members_df, oversized_df, "left", similarity)
    edges_df = _open(groups, _candidate_pairs(groups), similarity)
    return connected_components(
        edges_df if components_df is None else edges_df.union(components_df)
    )


@dataclass(frozen=True)
class Group:
    """Sets with their full ``sizes``, the ``union`` of their shared tokens, and a membership matrix (``holds``)."""

    nodes: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    holds: np.ndarray

    @classmethod
    def unpack(cls, content: dict[str, bytes]) -> Group:
        nodes, sizes, union = (
            np.frombuffer(content[name], np.int64) for name in _CONTENT_FIELDS[:3]
        )
        membership = np.unpackbits(
            np.frombuffer(content["holds"], np.uint8), count=len(nodes) * len(union)
        )
        return cls(nodes, sizes, union, membership.reshape(len(nodes), -1))

    def pack(self) -> dict[str, bytes]:
        arrays = (self.nodes, self.sizes, self.union, np.packbits(self.holds))
        return {name: array.tobytes() for name, array in zip(_CONTENT_FIELDS, arrays)}

    def qualifying(self, columns: np.ndarray, similarity: Similarity) -> Group:
        """Project the group onto the given token columns, keeping the sets that still meet the minimum overlap."""
        membership = self.holds[:, columns]
        can_match = membership.sum(axis=1, dtype=np.int64) >= similarity.least_overlap(
            self.sizes
        )
        return Group(
            self.nodes[can_match],
            self.sizes[can_match],
            self.union[columns],
            membership[can_match],
        )


def _find_oversized_families(members_df: DataFrame) -> DataFrame:
    """Find the families (sets with the same signature and known component) that need multiple ``groups``."""
    capacity_fraction = F.greatest(
        F.size("tokens") / GROUP_TOKENS, F.lit(1 / GROUP_MEMBERS)
    )
    by_family = members_df.groupBy(F.struct("signature", "component").alias("family"))
    return materialize_narrow(
        by_family.agg(F.ceil(F.sum(capacity_fraction)).alias("groups")).filter(
            "groups > 1"
        )
    )


def _form_groups(
    members_df: DataFrame, oversized_df: DataFrame, how: str, similarity: Similarity
) -> DataFrame:
    joined_df = lookup(
        members_df.withColumn("family", F.struct("signature", "component")),
        oversized_df,
        "family",
        how,
    )
    grouped_df = joined_df.groupBy(
        "signature", "component", F.pmod(F.xxhash64("node"), "groups")
    ).agg(F.collect_list(F.struct("node", "size", "tokens")).alias("members"))
    return materialize(
        map_batches(
            grouped_df.select("component", "members"),
            partial(_build_group_rows, similarity),
            _GROUP_SCHEMA,
        )
    )


def _build_group_rows(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build one row per group, keyed by its smallest node, with its token-group matrix entries.

    A set shares one of its ``probes`` with every match, and a probe flagged ``is_indexed`` with every
    match of equal or greater size. Unshared tokens, which are the rarest, have already been removed.
    """
    for batch in batches:
        result = {
            "group": [],
            "component": batch["component"],
            "probes": [],
            "is_indexed": [],
            "content": [],
        }
        for members in batch["members"]:
            nodes, sizes, tokens = members.values.flatten()
            nodes = nodes.to_numpy()
            sizes = sizes.to_numpy()
            counts = tokens.value_lengths().to_numpy()
            union, columns = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
            membership = np.zeros((len(nodes), len(union)), bool)
            membership[np.repeat(np.arange(len(nodes)), counts), columns] = True

            starts, (is_probe, is_indexed) = np.cumsum(counts) - counts, np.zeros(
                (2, len(union)), bool
            )
            is_probe[
                columns[
                    concat_ranges(starts, counts - similarity.least_overlap(sizes) + 1)
                ]
            ] = True
            indexed_counts = np.maximum(
                counts - similarity.least_overlap_between(sizes, sizes) + 1, 0
            )
            is_indexed[columns[concat_ranges(starts, indexed_counts)]] = True
            result["group"].append(nodes.min())
            result["probes"].append(union[is_probe])
            result["is_indexed"].append(is_indexed[is_probe])
            result["content"].append(Group(nodes, sizes, union, membership).pack())
        yield result


def _build_token_index(groups: DataFrame) -> DataFrame:
    """Return one row per probe token and group. Groups with the same ``label`` need not be compared."""
    label = F.coalesce(-1 - F.col("component"), "group").alias("label")
    entries_df = groups.select(
        "group", label, F.inline(F.arrays_zip("probes", "is_indexed"))
    )
    return entries_df.withColumnRenamed("probes", "token")


def _initial_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with the lowest and highest group IDs that share a probe token with it."""
    entries_df = _build_token_index(groups)
    min_max_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    token_bounds_df = (
        entries_df.withColumns({"first": F.col("group"), "last": F.col("group")})
        .groupBy("token")
        .agg(*min_max_aggs)
    )
    group_bounds_df = (
        lookup(entries_df, token_bounds_df.filter("first < last"), "token")
        .groupBy("group")
        .agg(*min_max_aggs)
    )
    return group_bounds_df.select(
        "group", F.explode(F.array("first", "last")).alias("other")
    )


def _candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return every group pair that may contain a new edge, joining on labels before expanding them to groups."""
    entries_df = _build_token_index(groups)
    indexed_df = entries_df.filter("is_indexed").selectExpr(
        "token", "label AS other_label", "group AS other"
    )
    return (
        entries_df.join(indexed_df.select("token", "other_label").distinct(), "token")
        .filter("label <> other_label")
        .join(indexed_df, ["token", "other_label"])
        .select("group", "other")
    )


def _open(groups: DataFrame, pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return spanning edges for the matches between paired groups and within groups with no known component."""
    pairs = (
        pairs.filter("group <> other")
        .select(F.greatest("group", "other"), F.least("group", "other"))
        .distinct()
    )
    inter_group_df = (
        pairs.toDF("high", "low")
        .join(groups.selectExpr("group AS high", "content AS first"), "high")
        .join(groups.selectExpr("group AS low", "content AS second"), "low")
        .select("first", "second")
    )
    intra_group_df = groups.filter("component IS NULL").selectExpr("content AS first")
    comparisons_df = inter_group_df.unionByName(
        intra_group_df, allowMissingColumns=True
    )
    return map_batches(
        comparisons_df,
        partial(_compare_group_pairs, similarity),
        "node bigint, neighbour bigint",
    )


def _compare_group_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for first_packed, second_packed in zip(batch["first"], batch["second"]):
            first = Group.unpack(first_packed.as_py())
            if second_packed.is_valid:
                second = Group.unpack(second_packed.as_py())
                _, first_cols, second_cols = np.intersect1d(
                    first.union, second.union, assume_unique=True, return_indices=True
                )
                first = first.qualifying(first_cols, similarity)
                second = second.qualifying(second_cols, similarity)
            else:
                first = second = first.qualifying(
                    np.flatnonzero(first.holds.sum(axis=0) > 1), similarity
                )
            if len(first.nodes) and len(second.nodes):
                edges.append(_spanning_links(first, second, similarity))
        yield dict(zip(("node", "neighbour"), np.concatenate(edges, axis=1)))


def _spanning_links(first: Group, second: Group, similarity: Similarity) -> np.ndarray:
    """Compute exact pairwise overlaps, then connect each set to its smallest reachable node by label propagation."""
    exact_dtype = np.float32 if len(first.union) < 1 << 24 else np.float64
    overlaps = first.holds.astype(exact_dtype) @ second.holds.astype(exact_dtype).T
    is_match = overlaps >= similarity.least_overlap_between(
        first.sizes[:, None], second.sizes
    )
    is_match |= first.nodes[:, None] == second.nodes

    first_labels = first.nodes
    previous_labels = None
    sentinel = np.iinfo(np.int64).max
    while not np.array_equal(first_labels, previous_labels):
        second_labels = np.minimum(
            second.nodes,
            np.where(is_match, first_labels[:, None], sentinel).min(axis=0),
        )
        first_labels, previous_labels = (
            np.minimum(
                first_labels, np.where(is_match, second_labels, sentinel).min(axis=1)
            ),
            first_labels,
        )
    edges = np.stack(
        [np.append(first.nodes, second.nodes), np.append(first_labels, second_labels)]
    )
    return edges[:, edges[0] != edges[1]]
