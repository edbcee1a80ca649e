"""Graph algorithms that traverse to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so plans stay short and a lost executor costs at most
the current iteration. Neighbours are aggregated with ``min`` and joined back, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators.joins import lookup
from emberlake.storage.scratch import materialize, materialize_narrow


def trace_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and its distance in ``hops``, given one ``(node, parent)`` row per node.

    A root is a parent that has no row of its own. Both columns are null if the path reaches a cycle.
    Uses pointer jumping: each iteration advances to the ancestor's ancestor, doubling the distance covered.
    """
    parents = materialize(parents)
    non_roots = parents.select(
        F.col("node").alias("parent"), F.lit(True).alias("_open")
    )
    paths = lookup(parents, non_roots, "parent", "left").fillna({"_open": False})
    paths = materialize(
        paths.withColumns({"root": F.col("parent"), "hops": F.lit(1).cast("long")})
    )
    is_unresolved = F.col("_open")

    previous_count = None
    # While any unresolved path leads to a root, each iteration resolves the shortest such path.
    while (unresolved_count := paths.filter(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        ancestors = paths.select(
            F.col("node").alias("root"),
            F.struct("root", "hops", "_open").alias("_next"),
        )
        hops = (F.col("hops") + F.col("_next.hops")).alias("hops")
        extended_paths = lookup(paths.filter(is_unresolved), ancestors, "root")
        extended_paths = extended_paths.select(
            "node", "parent", "_next.root", "_next._open", hops
        )
        paths = materialize(
            paths.filter(~is_unresolved).unionByName(extended_paths).hint("rebalance")
        )
        previous_count = unresolved_count

    root_columns = [
        F.when(~is_unresolved, F.col(name)).alias(name) for name in ("root", "hops")
    ]
    return paths.select("node", "parent", *root_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected ``(node, neighbour)`` edges.

    A component is identified by its smallest node, which has no output row. This is the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    canonical_edges = materialize_narrow(
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            F.greatest("node", "neighbour").alias("high"),
            F.least("node", "neighbour").alias("low"),
        )
        .distinct()
    )
    while not _are_stars(canonical_edges):
        canonical_edges = materialize_narrow(_small_star(_large_star(canonical_edges)))
    return canonical_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = lookup(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, min_neighbours, "high")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select("high", F.explode(F.array("high", "low")).alias("node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("node") == F.col("high")).alias("has_smaller"),
    )
    return degrees.filter(F.col("has_smaller") & (F.col("degree") > 1)).isEmpty()
