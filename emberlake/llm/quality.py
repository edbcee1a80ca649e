"""Filter out documents that are too short, too repetitive, or outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.covariance import (
    chi_squared_quantile,
    fit_robust_models,
    squared_distance,
)
from emberlake.llm.documents import KEY_SCHEMA, select_keyed_rows, select_keyed_texts
from emberlake.llm.tasks import Columns, map_texts
from emberlake.llm.texts import (
    Texts,
    combine,
    coverage_mask,
    hash_spans,
    is_capital,
    reduce_sliding_windows,
    find_runs,
    sums,
)
from emberlake.operators.joins import lookup, sparse_lookup
from emberlake.storage.scratch import materialize, materialize_narrow

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

# Ratio features as (numerator, denominator), each with the spread below which differences are insignificant.
# Spreads are in radians because ratios go through the variance-stabilizing arcsine square root transform.
RATIO_MIN_SPREADS = {
    ("n_symbols", "word_chars"): 0.03,
    ("n_capitals", "word_chars"): 0.05,
    ("n_dup_lines", "n_lines"): 0.1,
    ("n_repeat_words", "n_words"): 0.15,
}
MIN_LOG_WORD_LENGTH_SPREAD = 0.08

# Subtracted from a ratio's numerator. One duplicate line is normal in good prose but skews a short document's ratio.
_COUNT_ALLOWANCES = {"n_dup_lines": 1}

_COHORT_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules (``min_words`` and ``max_repeat_percent``) and for outlier detection.

    ``support`` is the fraction of a cohort assumed to be inliers, and ``false_alarm_rate`` is the
    fraction of normally distributed documents that would be rejected. ``min_cohort`` is the minimum
    number of documents needed to fit a model.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    false_alarm_rate: float = 1e-4
    min_cohort: int = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``STATISTICS``, ``base_failed``, ``kept`` and ``distance``.

    Documents that pass the base rules are grouped into cohorts by ``lang`` and ``source``. A document is
    kept unless its Mahalanobis ``distance`` from the cohort's robust estimate marks it as an outlier. Small
    cohorts are pooled by language; if the pool is still too small, its documents are kept with a null distance.

    A null or empty text has no words and fails the base rules. A null language or source is grouped
    like any other value. Duplicate rows are each counted and get the same result, null ids are
    preserved, and other columns are ignored.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *STATISTICS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    rejected_keys = materialize_narrow(
        _apply_quality_rules(docs, rules)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return sparse_lookup(
        select_keyed_rows(docs, _COHORT_COLUMNS), rejected_keys, "key", "anti"
    ).select("row.*")


def text_statistics(texts: Texts, _: pa.Table | None = None) -> Columns:
    """Compute the ``STATISTICS`` for each text.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts
    those that duplicate an earlier line, and ``n_repeat_words`` counts words in any repeated trigram.
    """
    data, words = texts.data, texts.words
    is_symbol = np.zeros(len(data), bool)
    for symbol in SYMBOLS:
        is_symbol |= data == symbol

    lines = find_runs(data != ord("\n"), texts.offsets)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    doc_idx = lines.owners[has_word]
    line_hashes = combine(
        doc_idx, hash_spans(data, lines.starts[has_word], lines.ends[has_word])
    )
    n_lines = np.bincount(doc_idx, minlength=len(texts))
    n_distinct_lines = np.bincount(
        doc_idx[np.unique(line_hashes, return_index=True)[1]], minlength=len(texts)
    )

    starts = words.window_starts(REPEAT_WORDS)
    repeats = starts[
        _duplicate_mask(
            reduce_sliding_windows(texts.word_hashes, REPEAT_WORDS)[starts]
            + words.owners[starts]
        )
    ]
    return {
        "n_words": words.counts,
        "word_chars": sums(words.ends - words.starts, words.bounds)
        - texts.count_bytes(data & 0xC0 == 0x80),
        "n_symbols": texts.count_bytes(is_symbol),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sums(
            coverage_mask(repeats, repeats + REPEAT_WORDS, len(words.starts)),
            words.bounds,
        ),
        "n_lines": n_lines,
        "n_capitals": texts.count_bytes(is_capital(data)),
    }


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    equal_pairs = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[equal_pairs]] = is_duplicate[order[equal_pairs + 1]] = True
    return is_duplicate


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    schema = f"{KEY_SCHEMA}, lang string, source string, " + ", ".join(
        f"{name} bigint" for name in STATISTICS
    )
    n_words = F.col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    doc_stats = materialize(
        map_texts(
            select_keyed_texts(docs, _COHORT_COLUMNS), text_statistics, schema
        ).select(
            "key",
            *STATISTICS,
            F.struct(*_COHORT_COLUMNS).alias("origin"),
            base_failed.alias("base_failed"),
            F.when(~base_failed, _feature_vector()).alias("point"),
        )
    )

    with_cohorts = lookup(
        doc_stats,
        _assign_cohorts(doc_stats.filter("NOT base_failed"), rules.min_cohort),
        "origin",
        "left",
    )
    min_spreads = [MIN_LOG_WORD_LENGTH_SPREAD, *RATIO_MIN_SPREADS.values()]
    models = fit_robust_models(
        with_cohorts.select("cohort", "point").dropna(), min_spreads, rules.support
    )
    max_distance = (
        chi_squared_quantile(1 - rules.false_alarm_rate, len(min_spreads)) ** 0.5
    )
    return (
        lookup(with_cohorts, models, "cohort", "left")
        .withColumn("distance", F.sqrt(squared_distance(len(min_spreads))))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
        )
    )


def _feature_vector() -> Column:
    adjusted_counts = {
        name: F.greatest(F.col(name) - _COUNT_ALLOWANCES.get(name, 0), F.lit(0))
        for name, _ in RATIO_MIN_SPREADS
    }
    ratios = (
        F.asin(F.sqrt(adjusted_counts[numerator] / F.greatest(denominator, F.lit(1))))
        for numerator, denominator in RATIO_MIN_SPREADS
    )
    return F.array(
        F.log(F.greatest("word_chars", "n_words") / F.col("n_words")), *ratios
    )


def _assign_cohorts(doc_stats: DataFrame, min_size: int) -> DataFrame:
    """Map each ``origin`` to its ``cohort``, omitting cohorts still smaller than ``min_size`` after pooling."""
    meets_min_size = F.col("count") >= min_size
    cohort = F.to_json(
        F.struct("origin.lang", F.when(meets_min_size, F.col("origin")).alias("origin"))
    )
    origin_cohorts = doc_stats.groupBy("origin").count().withColumn("cohort", cohort)
    valid_cohorts = (
        origin_cohorts.groupBy("cohort")
        .agg(F.sum("count").alias("count"))
        .filter(meets_min_size)
    )
    return materialize_narrow(
        origin_cohorts.join(valid_cohorts, "cohort", "semi").select("origin", "cohort")
    )
