"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

The result is exact. Identical shingle sets are deduplicated, sets with too many unique shingles are pruned,
and the rest are joined through the token-group matrix in ``token_groups``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.documents import select_keyed_rows, select_keyed_texts
from emberlake.llm.shingles import (
    Similarity,
    describe_sets,
    find_isolated_sets,
    rank_shared_tokens,
)
from emberlake.llm.token_groups import link_components
from emberlake.operators.joins import lookup, sparse_lookup
from emberlake.storage.scratch import materialize, materialize_narrow


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A text shorter than the shingle size counts as one shingle, and long texts are not truncated. Null
    texts and texts without words have no shingles and match nothing. There is one output row per input
    row: duplicate rows match like any identical texts, but a shared id alone is not a match.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    return _assign_components(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per connected component (smallest id, nulls first), plus all rows without words."""
    duplicate_keys = materialize_narrow(
        _assign_components(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    rows = select_keyed_rows(docs)
    keys_to_dedupe = duplicate_keys.filter("stays")
    deduped = sparse_lookup(rows, duplicate_keys.select("key"), "key", "anti")
    if not keys_to_dedupe.isEmpty():
        deduped = deduped.unionByName(
            sparse_lookup(rows, keys_to_dedupe, "key", "semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_id`` and ``keeper``, the minimum key in its component."""
    texts = select_keyed_texts(docs)
    set_stats = materialize(describe_sets(texts, similarity))
    isolated_sets = find_isolated_sets(
        texts.select("text"), similarity, _total_tokens(set_stats)
    )
    # Materialize the generated node ids so that they stay stable in all downstream steps.
    candidates = materialize_narrow(
        set_stats.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            F.min("key.doc_id").alias("least_id"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .join(isolated_sets, "fingerprint", "anti")
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidate_texts = sparse_lookup(texts, candidates.select("key", "node"), "key")
    ranked_tokens = materialize(
        rank_shared_tokens(candidate_texts, similarity, _total_tokens(candidates))
    )

    labeled = candidates.join(
        link_components(ranked_tokens, similarity), "node", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    canonical = labeled.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.min("key").alias("keeper")
    )
    components = lookup(labeled, canonical, "component").select(
        "fingerprint", "component_id", "keeper"
    )
    return lookup(
        set_stats, materialize_narrow(components), "fingerprint", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "key.doc_id"),
            "keeper": F.coalesce("keeper", "key"),
        }
    )


def _total_tokens(shingle_sets: DataFrame) -> int:
    return shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
