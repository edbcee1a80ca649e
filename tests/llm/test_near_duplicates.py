"""Test near-duplicate connected components against a brute-force comparison of all document pairs."""

from itertools import combinations
from random import Random

import pytest

from emberlake.llm import token_groups
from emberlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from emberlake.llm.queries import near_duplicate_classes
from emberlake.llm.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_document_rows,
    prose,
    run_reference_query,
    split_words,
)
from tests.support import assert_rows, collect_rows


def expected_similarity_classes(rows, similarity):
    shingle_sets = []
    shingle_size = similarity.shingle_words
    for _, text, *_ in rows:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_shingles and components[left] is not components[right]:
            overlap = len(left_shingles & right_shingles)
            if 100 * overlap >= similarity.percent * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                for index in (merged := components[left] | components[right]):
                    components[index] = merged
    component_doc_ids = [
        [rows[index][0] for index in members if rows[index][0] is not None]
        for members in components
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, component_doc_ids)
    ]


def make_near_duplicate_texts():
    """Generate near-threshold clusters, a chain of edits, shared boilerplate, and short texts with a tiny vocabulary."""
    rng = Random(1)
    chain = [prose("chain", 150)]
    footer = prose("footer", 80)
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 1))
    clustered_texts = [
        apply_random_edits(prose(index % 3, 100), index, rng.randrange(6))
        for index in range(300)
    ]
    boilerplate_texts = [
        f"{prose(('own', index // 2), rng.randrange(1, 30))} {footer}"
        for index in range(80)
    ]
    short_texts = [
        " ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(200)
    ]
    return rng.sample(
        texts := chain + clustered_texts + boilerplate_texts + short_texts, len(texts)
    )


@pytest.mark.parametrize(
    ("similarity", "group_members"),
    [(Similarity(4, 85), 256), (Similarity(5, 80), 8), (Similarity(2, 90), 16)],
)
def test_components_match_brute_force(
    spark, no_broadcast, monkeypatch, similarity, group_members
):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", group_members)
    rows = make_document_rows(make_near_duplicate_texts())
    assert_rows(
        find_near_duplicates(documents(spark, rows), similarity),
        expected_similarity_classes(rows, similarity),
    )


def test_similarity_threshold_is_inclusive(spark):
    first_words = split_words(prose("first", 103))
    second_words = split_words(prose("second", 103))
    rows = make_document_rows(
        map(" ".join, (first_words, first_words[:88], second_words, second_words[:87]))
    )
    expected = [(0, 100, 0), (1, 85, 0), (2, 100, 2), (3, 84, 3)]
    assert_rows(
        find_near_duplicates(documents(spark, rows), Similarity(4, 85)), expected
    )


def test_large_cluster_needs_few_comparisons_per_group(spark, monkeypatch):
    pair_counts = []
    original_open = token_groups._open

    def open_and_count_pairs(groups, pairs, similarity):
        pair_counts.append(pairs.distinct().count())
        return original_open(groups, pairs, similarity)

    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 16)
    monkeypatch.setattr(token_groups, "_open", open_and_count_pairs)
    rows = make_document_rows(
        apply_random_edits(prose("crowd", 200), seed, 1) for seed in range(1600)
    )
    assert_rows(
        find_near_duplicates(documents(spark, rows)).select("component_id"),
        [(0,)] * 1600,
    )
    assert sum(pair_counts) < 4 * 1600 / 16


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_are_assigned_to_components(spark, rows):
    assert_rows(
        find_near_duplicates(documents(spark, rows)),
        expected_similarity_classes(rows, Similarity()),
    )


def test_deduplication_keeps_one_row_per_component_and_all_blank_documents(
    spark, no_broadcast
):
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (5, 2**63 - 1)
    ] + EDGE_CASE_ROWS[:2]
    assert_rows(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[:2])),
        collect_rows(documents(spark, expected)),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows(
        near_duplicate_classes(spark, sample_dir),
        run_reference_query("near_duplicate_classes", sample_dir),
    )
