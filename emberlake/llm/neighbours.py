"""Approximate nearest neighbour search by inner product, using windows on shifted space-filling curves.

Spark range-partitions rows and queries by their keys on several Hilbert curves and assigns each a position.
Rows within ``reach`` positions of a query on any curve are scored exactly, and the top matches are merged.

The required search radius, ``reach``, depends on the data: small for clustered vectors, large for uniformly
distributed ones. It is therefore calibrated with a brute-force search over a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.curves import HilbertCurves
from emberlake.llm.tasks import Columns, flat, map_batches, map_cogroups
from emberlake.operators.joins import lookup
from emberlake.operators.ranking import with_prefix_sums
from emberlake.storage.scratch import materialize

# Sample sizes: rows used to centre the curves, and queries used to calibrate the search radius.
FIT_SAMPLE_ROWS = 2048
MEASURED_QUERIES = 256

# Per-task limits on consecutive rows from one curve, and on queries.
SLAB_ROWS = 1 << 13
SLAB_QUERIES = 1 << 12
_QUERIES_PER_MATMUL = 64

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    curves: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches found per query.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision inner product, ties
    are broken by the smaller id, and a query never matches the row with its own id. The search windows
    are sized to achieve the target ``recall`` on the sampled queries.

    Rows are excluded if their id is null, or their vector is null, zero, contains a null or non-finite
    value, or differs from the most common dimension. Duplicate ids keep the lexicographically smallest vector.
    The result is empty if there are no rows or no queries. Other columns are ignored.
    """
    index = CurveIndex.build(vectors, queries, curves, seed)
    if index is None:
        return _top_k_matches(
            vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        )
    return index.search(k, index.reach_for(k, recall))


@dataclass(frozen=True)
class CurveIndex:
    """Index of ``rows`` and ``queries``. ``places`` counts the rows and queries preceding each entry on each curve."""

    rows: DataFrame
    queries: DataFrame
    places: DataFrame
    row_count: int

    @classmethod
    def build(
        cls, vectors: DataFrame, queries: DataFrame, count: int, seed: int = 0
    ) -> CurveIndex | None:
        """Sort the valid rows and queries along ``count`` curves. Return ``None`` if either set is empty."""
        rows, queries = materialize(_clean_vectors(vectors)), materialize(
            _clean_vectors(queries)
        )
        dim_stats = rows.groupBy(F.size("embedding").alias("length")).agg(
            F.count("*").alias("rows"), F.max("norm")
        )
        dim, row_count, max_norm = dim_stats.orderBy(
            F.desc("rows"), "length"
        ).first() or (0, 0, 0)
        rows, queries = (
            df.filter(F.size("embedding") == dim).drop("norm") for df in (rows, queries)
        )
        if not row_count or queries.isEmpty():
            return None

        curves = HilbertCurves.fit(
            _to_embedding_matrix(_sample(rows, FIT_SAMPLE_ROWS)), max_norm, count, seed
        )
        schema = "curve int, key bigint, is_row int, is_query int, vec_id bigint"
        keys = map_batches(rows, partial(_keys, curves, False), schema)
        keys = materialize(
            keys.union(map_batches(queries, partial(_keys, curves, True), schema))
        )
        # Queries sort before rows with the same key, so among many duplicates the window covers the smallest ids.
        counts = {"place": "is_row", "turn": "is_query"}
        positions = with_prefix_sums(
            keys, ["curve"], ["key", "is_row", "vec_id"], counts
        )
        return cls(
            rows,
            queries,
            materialize(positions.select("curve", "is_row", "vec_id", *counts)),
            row_count,
        )

    def reach_for(self, k: int, recall: float) -> int:
        """Return the smallest search radius above ``k`` that achieves ``recall`` at ``k`` on the sampled queries."""
        query_sample = _sample(self.queries, MEASURED_QUERIES)
        ground_truth = materialize(
            _top_k_matches(
                map_batches(
                    self.rows,
                    partial(_brute_force_search, query_sample, k),
                    _MATCH_SCHEMA,
                ),
                k,
            )
        )
        query_positions = self.places.filter("is_row = 0").selectExpr(
            "vec_id AS query_id", "curve", "place AS start"
        )
        query_ids = ground_truth.groupBy("vec_id").agg(
            F.collect_list("query_id").alias("askers")
        )
        pairs = lookup(
            self.places.filter("is_row = 1"), query_ids, "vec_id"
        ).withColumn("query_id", F.explode("askers"))
        distance = F.greatest(
            F.col("place") - F.col("start") + 1, F.col("start") - F.col("place")
        )
        min_distances = (
            pairs.join(query_positions, ["query_id", "curve"])
            .groupBy("query_id", "vec_id")
            .agg(F.min(distance))
        )
        reaches = sorted(reach for _, _, reach in min_distances.collect())
        return max([k + 1, *reaches[: math.ceil(recall * len(reaches))]])

    def search(self, k: int, reach: int) -> DataFrame:
        """Return each query's top ``k`` matches among the ``reach`` rows before and after it on every curve."""
        first_slab = F.floor(F.greatest(F.col("place") - reach, F.lit(0)) / SLAB_ROWS)
        last_slab = F.floor(
            F.least(F.col("place") + reach - 1, F.lit(self.row_count - 1)) / SLAB_ROWS
        )
        group_keys = ["curve", "slab", "shift"]
        query_slabs = self.places.filter("is_row = 0").select(
            "vec_id",
            "place",
            "curve",
            F.floor(F.col("turn") / SLAB_QUERIES).alias("shift"),
            F.explode(F.sequence(first_slab, last_slab)).alias("slab"),
        )
        row_slabs = self.places.filter("is_row = 1").withColumn(
            "slab", F.floor(F.col("place") / SLAB_ROWS)
        )
        row_slabs = row_slabs.join(
            query_slabs.select(group_keys).distinct(), ["curve", "slab"]
        ).select(query_slabs.columns)
        inputs = query_slabs.join(self.queries, "vec_id"), row_slabs.join(
            self.rows, "vec_id"
        )
        return _top_k_matches(
            map_cogroups(
                *inputs, group_keys, partial(_search_partition, k, reach), _MATCH_SCHEMA
            ),
            k,
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.struct("embedding", F.sqrt(squared_norm).alias("norm")).alias("v"),
    )
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & (F.col("v.norm") > 0)
        & (F.col("v.norm") < math.inf)
    )
    return rows.groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.*")


def _sample(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(size).toArrow().sort_by("vec_id")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate matches, where a pair may repeat with the same score. Tasks emit only their local top k."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flat(rows["embedding"]).astype(np.float64).reshape(rows.num_rows, -1)


def _keys(
    curves: HilbertCurves, are_queries: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for curve, keys in enumerate(
            curves.keys(_to_embedding_matrix(batch), are_queries)
        ):
            constants = {
                "curve": curve,
                "is_row": int(not are_queries),
                "is_query": int(are_queries),
            }
            constant_columns = {
                name: np.full(len(keys), value) for name, value in constants.items()
            }
            yield {"key": keys, "vec_id": batch["vec_id"], **constant_columns}


def _brute_force_search(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield _rerank(
            queries, batch["vec_id"].to_numpy(), _to_embedding_matrix(batch), True, k
        )


def _search_partition(k: int, reach: int, queries: pa.Table, rows: pa.Table) -> Columns:
    queries = queries.sort_by("place")
    rows = rows.sort_by("place")
    results = []
    positions = rows["place"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(rows)
    for query_batch in queries.to_batches(_QUERIES_PER_MATMUL):
        centres = query_batch["place"].to_numpy()[:, None]
        row_slice = slice(
            *np.searchsorted(positions, [centres.min() - reach, centres.max() + reach])
        )
        is_in_window = (positions[row_slice] >= centres - reach) & (
            positions[row_slice] < centres + reach
        )
        results.append(
            _rerank(query_batch, ids[row_slice], vectors[row_slice], is_in_window, k)
        )
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }


def _rerank(
    queries: pa.Table | pa.RecordBatch,
    ids: np.ndarray,
    vectors: np.ndarray,
    is_candidate: np.ndarray | bool,
    k: int,
) -> Columns:
    """Return the top ``k`` candidate rows for each query.

    Matrix multiplication can round the same pair differently between calls, so it is only used to build a
    shortlist. Final scores are summed one dimension at a time so that identical vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_embedding_matrix(queries)
    is_candidate = is_candidate & (query_ids[:, None] != ids)
    approx_scores = np.where(is_candidate, query_vectors @ vectors.T, -np.inf)
    kth = max(len(ids) - k, 0)
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    query_idx, row_idx = np.nonzero(
        is_candidate
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )

    scores = np.zeros(len(query_idx))
    for dim in range(query_vectors.shape[1]):
        scores += query_vectors[query_idx, dim] * vectors[row_idx, dim]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": ids[row_idx[top_k]],
        "score": scores[top_k],
    }
