"""Tests that shards have exact sizes, contiguous slots and a uniformly random order."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.llm.hypergeometric import hypergeometric
from emberlake.llm.queries import shuffled_shards
from emberlake.llm.sharding import shuffle_into_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import assert_rows, get_physical_plan, collect_rows


def expected_shard_positions(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS, 40), (EDGE_CASE_ROWS[:1], 1), ([], 4)],
)
def test_assigns_unique_position_to_every_row(spark, rows, shards):
    docs_df = documents(spark, rows)
    result = shuffle_into_shards(
        docs_df.withColumn("shard", F.lit("old")), shards
    ).toArrow()
    assert_rows(
        result.select(["shard", "slot"]), expected_shard_positions(len(rows), shards)
    )
    assert_rows(result.drop(["shard", "slot"]), collect_rows(docs_df))


def test_order_is_random_and_depends_only_on_keys_and_seed(spark):
    def get_assignments(num_partitions, seed):
        shuffled_df = shuffle_into_shards(
            spark.range(0, 20_003, 1, num_partitions), 10, ["id"], seed
        )
        block = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(128))
        return np.array(sorted(collect_rows(shuffled_df.withColumn("block", block))))

    baseline = get_assignments(3, seed=1)
    assert (baseline == get_assignments(7, seed=1)).all() and (
        baseline != get_assignments(3, seed=2)
    )[:, 1].mean() > 0.85
    ids, shards, slots, blocks = baseline.T
    assert sorted(zip(shards, slots)) == sorted(expected_shard_positions(20_003, 10))
    # Two-sided chi-squared test: positions must be independent of the ID and source block, but not spread too evenly.
    for origin, position in (
        (ids % 128, shards),
        (blocks, shards),
        (blocks, slots * 10 // 2001),
        (blocks, slots % 10),
    ):
        counts = np.histogram2d(origin, position, [128, 10])[0]
        expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
        assert 0.85 < ((counts - expected) ** 2 / expected).sum() / (127 * 9) < 1.15


def test_duplicate_rows_are_assigned_to_shards_independently(spark):
    shuffled_df = shuffle_into_shards(
        spark.range(4000).select((F.col("id") % 2000).alias("doc_id")), 10
    )
    num_colocated_pairs = (
        shuffled_df.groupBy("doc_id", "shard").count().filter("count = 2").count()
    )
    assert num_colocated_pairs == pytest.approx(200, abs=50)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(num_samples, *params):
        sample_col = hypergeometric(
            *(F.lit(param).cast("long") for param in params), F.col("id")
        )
        return [
            value
            for (value,) in collect_rows(spark.range(num_samples).select(sample_col))
        ]

    for successes, frequency in Counter(draw_samples(20_000, 7, 4, 6)).items():
        assert frequency / 20_000 == pytest.approx(
            math.comb(7, successes) * math.comb(4, 6 - successes) / math.comb(11, 6),
            abs=0.012,
        )
    assert np.mean(draw_samples(20_000, 1, 99, 5)) == pytest.approx(0.05, abs=0.005)
    large_population_samples = draw_samples(300, 10**10, 3 * 10**10, 40_000)
    assert np.mean(large_population_samples) == pytest.approx(
        10_000, abs=20
    ) and np.std(large_population_samples) == pytest.approx(86.6, rel=0.15)


def test_query_shards_sample_without_python_udfs(spark, sample_dir):
    result_df = shuffled_shards(spark, sample_dir)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    table = result_df.toArrow()
    assert_rows(
        table.select(["shard", "slot"]), expected_shard_positions(len(texts), 40)
    )
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows(table.drop(["shard", "slot"]), expected)
    assert not re.search("Python|Arrow|RDD|Broadcast", get_physical_plan(result_df))
