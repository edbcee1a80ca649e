"""Tests for text statistics against a Python reference, and outlier detection on synthetic and labelled data."""

from collections import Counter

import numpy as np
import pytest

from emberlake.llm.covariance import chi_squared_quantile, fit_robust_models
from emberlake.llm.quality import drop_low_quality, evaluate_quality
from emberlake.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, make_dataframe, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_row(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_applies_only_base_rules_when_too_few_documents_to_fit_model(spark, rows):
    expected = [
        (*expected_base_row(*row), not expected_base_row(*row)[-1], None)
        for row in rows
    ]
    assert_rows(
        evaluate_quality(documents(spark, rows)).select(
            *BASE_COLUMNS, "kept", "distance"
        ),
        expected,
    )
    valid_rows = [row for row in rows if not expected_base_row(*row)[-1]]
    assert_rows(
        drop_low_quality(documents(spark, rows)),
        collect_rows(documents(spark, valid_rows)),
    )


def test_detects_outliers_per_source(spark, any_size):
    def make_table_texts(count):
        return [prose(("table", i), 100).replace(" ", " | ") for i in range(count)]

    inliers = make_document_rows((prose(i, 60 + 9 * i) for i in range(45)), None, None)
    inliers += make_document_rows(make_table_texts(30), None, "tables", first=100)
    inliers += [(200 + i, prose(("small", i), 90), "de", f"site{i}") for i in range(25)]
    outliers = make_document_rows(
        [*make_table_texts(14), prose("loud", 99).upper()], None, None, first=300
    )
    outliers += make_document_rows(make_table_texts(1), "de", first=400)
    assert_rows(
        drop_low_quality(documents(spark, inliers + outliers)).select("doc_id"),
        [row[:1] for row in inliers],
    )


def test_document_with_boilerplate_in_half_its_lines_is_an_outlier(spark):
    # The menu line is synthetic boilerplate.
    def make_text_with_menu(seed, num_menu_lines):
        return prose(seed, 240).replace("\n", "\nmenu\n", num_menu_lines)

    inliers = make_document_rows(
        [*(prose(i, 200 + i) for i in range(40)), make_text_with_menu("few", 5)]
    )
    outliers = make_document_rows([make_text_with_menu("many", 19)], first=100)
    assert_rows(
        drop_low_quality(documents(spark, inliers + outliers)).select("doc_id"),
        [row[:1] for row in inliers],
    )


def test_estimate_is_robust_to_one_third_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -1], covariance, 4000),
            rng.normal([3, 5], 0.2, (2000, 2)),
        ]
    )
    rows = [("spoilt", point) for point in points.tolist()] + [
        ("flat", [1.0, 2.0])
    ] * 30
    models_df = fit_robust_models(
        make_dataframe(spark, rows, "cohort string, point array<double>"), [0.01, 0.01]
    )
    constant_model, contaminated_model = models_df.orderBy("cohort").collect()
    whitening_matrix = np.reshape(contaminated_model.whitener, (2, 2))
    assert contaminated_model.centre == pytest.approx([5, -1], abs=0.1)
    assert np.linalg.inv(whitening_matrix.T @ whitening_matrix) == pytest.approx(
        covariance, rel=0.15
    )
    assert constant_model.centre + constant_model.whitener == pytest.approx(
        [1, 2, 100, 0, 0, 100], abs=1e-6
    )


def test_chi_squared_quantiles_match_reference_values():
    assert [
        chi_squared_quantile(*case) for case in ((0.95, 1), (0.999, 5))
    ] == pytest.approx([3.841, 20.515], abs=1e-3)


def test_query_matches_exact_counts_and_held_out_labels(spark, larger_sample_dir):
    verdicts_df = quality_verdicts(spark, larger_sample_dir)
    rows = read_sample_rows(larger_sample_dir, "documents", "doc_id", "text")
    assert_rows(
        verdicts_df.select(BASE_COLUMNS), [expected_base_row(*row) for row in rows]
    )
    kept_by_doc = dict(
        collect_rows(verdicts_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in read_sample_rows(larger_sample_dir, "labels", "doc_id", "quality")
        if row[0] in kept_by_doc
    ]
    assert (
        np.mean([kept_by_doc[doc_id] for doc_id, quality in labels if quality]) > 0.99
    )
    assert (
        np.mean([kept_by_doc[doc_id] for doc_id, quality in labels if not quality])
        < 0.2
    )
