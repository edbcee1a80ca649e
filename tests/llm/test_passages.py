"""Tests for passage deduplication against a brute-force reference that tracks every n-gram in the corpus."""

import re
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from emberlake.llm import passages
from emberlake.llm.passages import drop_repeated_passages, find_repeated_passages
from emberlake.llm.queries import repeated_passages
from emberlake.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_document_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, collect_rows


def expected_cuts(rows, width):
    distinct_docs = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    ngrams_by_doc = {
        row: list(zip(*(split_words(row[1])[offset:] for offset in range(width))))
        for row in distinct_docs
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    seen = set()
    cuts = {}
    for (doc_id, text), ngrams in ngrams_by_doc.items():
        removed, repeated = set(), set()
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeated.update(range(start, start + width))
                removed.update(range(start, start + width) if ngram in seen else ())
                seen.add(ngram)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(ngrams) + width), removed.__contains__
            )
            if is_removed
        ]
        leading_whitespace, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        cleaned_text = text and leading_whitespace + "".join(
            word for position, word in enumerate(words) if position not in removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        cuts[doc_id, text] = (doc_id, len(removed), len(repeated), spans, cleaned_text)
    return [cuts[row[:2]] for row in rows]


def make_overlapping_texts(width):
    """Generate near-duplicates, periodic texts, and excerpts of about ``width`` words from two sources."""
    rng = Random(width)
    sources = [split_words(prose(source, 4 * width)) for source in "ab"]
    texts = [
        apply_random_edits(prose("copied", 8 * width), seed, 3) for seed in range(15)
    ]
    texts += [" ".join(rng.choices("xy", [9, 1], k=3 * width)) for _ in range(15)]
    for seed in range(150):
        start = rng.randrange(3 * width)
        excerpt = " ".join(
            rng.choice(sources)[start : start + width + rng.randrange(-2, 9)]
        )
        texts.append(
            f"{prose(seed, rng.randrange(width))} {excerpt}\t{prose(-seed, rng.randrange(width))}"
        )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "bucket"), [(50, 2048), (50, 3), (7, 5), (1, 2048)])
def test_removes_all_but_first_occurrence(
    spark, no_broadcast, monkeypatch, width, bucket
):
    monkeypatch.setattr(passages, "SUFFIXES_PER_BUCKET", bucket)
    rows = make_document_rows(make_overlapping_texts(width))
    assert_rows(
        find_repeated_passages(documents(spark, rows), width),
        expected_cuts(rows, width),
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:6], []], ids=["odd", "no repeats", "empty"]
)
@pytest.mark.parametrize("bucket", [2048, 1])
def test_handles_edge_case_rows(spark, monkeypatch, rows, bucket):
    monkeypatch.setattr(passages, "SUFFIXES_PER_BUCKET", bucket)
    assert_rows(find_repeated_passages(documents(spark, rows)), expected_cuts(rows, 50))


def test_passage_in_every_document_does_not_skew_sort_partitions(spark, monkeypatch):
    captured_dfs = []
    original_map_groups = passages.map_groups

    def spy_map_groups(df, *args):
        captured_dfs.append(df)
        return original_map_groups(df, *args)

    monkeypatch.setattr(passages, "map_groups", spy_map_groups)
    rows = make_document_rows([prose("everywhere", 50)] * 1600)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert_rows(
            find_repeated_passages(documents(spark, rows)), expected_cuts(rows, 50)
        )
    partition_sizes = [
        size for _, size in collect_rows(captured_dfs[0].groupBy("part").count())
    ]
    assert sum(partition_sizes) == 1600 and max(partition_sizes) < 2 * 1600 / 16


def test_preserves_other_columns_and_drops_only_emptied_rows(spark):
    rows_with_cuts = zip(EDGE_CASE_ROWS, expected_cuts(EDGE_CASE_ROWS, 50))
    expected = [
        (row[0], cut[-1], *row[2:])
        for row, cut in rows_with_cuts
        if split_words(cut[-1]) or not cut[1]
    ]
    assert len(expected) == len(EDGE_CASE_ROWS) - 1
    assert_rows(
        drop_repeated_passages(documents(spark, EDGE_CASE_ROWS)),
        collect_rows(documents(spark, expected)),
    )


def test_query_removes_repeated_passages_from_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(repeated_passages(spark, sample_dir), expected_cuts(rows, 50))
