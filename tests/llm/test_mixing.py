"""Test that source mixing meets its targets, preserves inclusion probabilities and is independent of partitioning."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from emberlake.llm import mixing
from emberlake.llm.mixing import (
    run_flight_phase,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)
from emberlake.llm.queries import source_mix
from tests.brute_force import group_by_key
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows, split_words
from tests.support import assert_rows, make_dataframe, collect_rows


def compute_source_targets(rows):
    sizes = {
        source: sum(word_counts)
        for source, word_counts in group_by_key(
            (row[3], len(split_words(row[1]))) for row in rows
        ).items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        targets |= {
            source: min(weights.pop(source) * words_per_weight, 3.0 * sizes[source])
            for source in capped_sources or list(weights)
        }
    return sizes, targets


def assert_meets_targets(plan_df, rows):
    sizes, targets = compute_source_targets(rows)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_rows(plan_df.select("doc_id", "size", "source_size", "target"), expected)
    for source, source_rows in group_by_key(
        (row.source, row) for row in plan_df.collect()
    ).items():
        rate = targets[source] / max(sizes[source], 1)
        assert all(
            abs(row.copies - rate) < 1
            and row.taken == row.copies * row.size <= 3 * row.size
            for row in source_rows
        )
        max_unit_size = max(
            row.size * count for row, count in Counter(source_rows).items()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_unit_size / 2 + 1e-6
        )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_edge_case_rows_are_sampled_according_to_plan(spark, no_broadcast, rows):
    docs_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    plan_df = plan_mix(docs_df, weights_df)
    mixed_df = mix_sources(docs_df, weights_df)
    assert_meets_targets(plan_df, rows)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "source"), expected)


def test_large_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 16)
    rng = Random(1)
    sources = rng.choices(["a", "b", "c", "d"], [60, 30, 1, 9], k=1500)
    rows = [
        (doc_id, "w " * rng.randint(1, 200), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert_meets_targets(plan_df, rows)
    for source_rows in group_by_key(
        (row.source, row) for row in plan_df.collect()
    ).values():
        assert (
            abs(sum(row.copies - row.target / row.source_size for row in source_rows))
            < 2
        )
    assert_rows(
        plan_mix(docs_df.repartition(7), assign_cyclic_weights(docs_df, (1, 2, 3))),
        collect_rows(plan_df),
    )


def test_source_without_weight_is_excluded(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "a b", "en", "wanted" if doc_id < 10 else "other")
            for doc_id in range(40)
        ],
    )
    mixed_df = mix_sources(
        docs_df,
        make_dataframe(spark, [("wanted", 1.0)], "source string, weight double"),
        budget=0.5,
    )
    assert_rows(mixed_df.select("doc_id"), [(doc_id,) for doc_id in range(10)] * 2)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(2)
    probs = rng.random(12)
    row_counts = np.ones(12)
    word_counts = np.array([900.0, 50, 50, 50, 7, 7, 7, 3, 2, 1, 0, 0])
    results = np.array(
        [run_flight_phase(probs, row_counts, word_counts, rng) for _ in range(2000)]
    )
    assert results @ word_counts == pytest.approx(
        probs @ word_counts
    ) and results @ row_counts == pytest.approx(probs @ row_counts)
    assert ((results > 0) & (results < 1)).sum(axis=1).max() <= 2
    assert results.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "lang", "source")
    assert_meets_targets(source_mix(spark, sample_dir), rows)
