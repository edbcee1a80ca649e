"""Test nearest-neighbour search against an exact brute-force search."""

import math
from itertools import product

import numpy as np
import pytest

from emberlake.llm import neighbours
from emberlake.llm.curves import hilbert_keys
from emberlake.llm.neighbours import CurveIndex, nearest_neighbours
from emberlake.llm.queries import embedding_neighbours
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, make_dataframe, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_indices = [
            index
            for index in np.lexsort((ids, -scores))[: k + 1]
            if ids[index] != query_id
        ][:k]
        results += [
            (query_id, rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(top_indices, 1)
        ]
    return results


def compute_recall(result_df, ground_truth):
    scores_by_pair = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_rows(result_df)
    }
    assert len(scores_by_pair) == len(ground_truth)
    return np.mean(
        [
            scores_by_pair.get((query_id, vec_id)) == pytest.approx(score)
            for query_id, _, vec_id, score in ground_truth
        ]
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, 1]),
        (4, [-1, 0]),
        (7, [0, 1e-30]),
        (8, [3e38, -3e38]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (3, [9, 9]),
        (None, [5, 5]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors_df = with_conflicting_columns(make_dataframe(spark, rows, VECTORS_SCHEMA))
    assert_rows(
        nearest_neighbours(vectors_df, vectors_df),
        find_exact_neighbours(valid_rows, dict(valid_rows), 20),
    )


def test_returns_empty_result_without_candidates_or_queries(spark):
    single_row_df = make_dataframe(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = make_dataframe(spark, [], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        result_df = nearest_neighbours(vectors_df, queries_df)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )


def test_narrow_windows_meet_recall_on_clustered_vectors_beyond_calibration_queries(
    spark, no_broadcast, monkeypatch
):
    for name, value in {
        "SLAB_ROWS": 700,
        "SLAB_QUERIES": 100,
        "MEASURED_QUERIES": 64,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 32))[rng.integers(100, size=6000)] + rng.normal(
        0, 0.1, (6000, 32)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_dataframe(spark, rows, VECTORS_SCHEMA)
    index = CurveIndex.build(vectors_df, vectors_df.filter("vec_id % 20 = 0"), count=8)
    window_radius = index.reach_for(10, 0.95)
    assert window_radius < 60
    assert (
        compute_recall(
            index.search(10, window_radius),
            find_exact_neighbours(rows, range(0, 6000, 20), 10),
        )
        >= 0.9
    )


def test_query_meets_recall_target_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    ground_truth = find_exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    assert compute_recall(embedding_neighbours(spark, sample_dir), ground_truth) >= 0.9
