"""A uniformly random shuffle into shards of exact sizes, without a global sort.

This follows Gustedt, "Efficient sampling of random permutations" (2008). A communication matrix specifies
how many rows each source block sends to each segment of a shard. Sampling it from the hypergeometric
distribution and ordering rows randomly within blocks and segments makes every permutation equally likely.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.hypergeometric import multivariate_hypergeometric
from emberlake.storage.scratch import materialize

# With at most sqrt(row count) blocks, the matrix has no more cells than the table has rows.
MAX_BLOCK_BITS = 16

# The matrix's row count doubles at each level, so it is repartitioned after this many levels.
_LEVELS_PER_SHUFFLE = 5


def shuffle_into_shards(
    df: DataFrame, num_shards: int, key_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard row counts differ by at most one.

    All randomness comes from hashing ``seed`` and ``key_cols``, so the result is deterministic across
    reruns, task retries and input layouts. ``df`` is scanned three times, twice for the key columns only.

    Every row gets a unique position regardless of its contents, and null is a valid key. If there are
    duplicate keys, the rows are first salted with a unique id and materialized, so any number of duplicates
    is shuffled independently; the order then depends on the input layout. Existing ``shard`` or ``slot``
    columns are replaced, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard")
    key_counts = df.groupBy(F.struct(*key_cols).alias("key")).count()
    num_rows, num_distinct_keys = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    block_bits = min(math.isqrt(max(num_rows, 1)).bit_length() - 1, MAX_BLOCK_BITS)
    segments = _Segments(
        num_rows, num_shards, per_shard=max(1, (1 << block_bits) // num_shards)
    )

    hashed_df = df.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), *key_cols).alias("lot")
    )
    if num_distinct_keys < num_rows:
        hashed_df = materialize(
            hashed_df.withColumn(
                "lot", F.xxhash64("lot", F.monotonically_increasing_id())
            )
        )
    hashed_df = hashed_df.withColumn("block", F.pmod("lot", F.lit(1 << block_bits)))
    matrix_df = _communication_matrix(hashed_df, block_bits, segments, seed)

    # Matrix rows are wide, so use a sort-merge join on the block instead of broadcasting them.
    ranked_df = hashed_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("block").orderBy("lot")) - 1
    )
    assigned_df = ranked_df.join(matrix_df.hint("merge"), "block").withColumn(
        "segment", F.lit(0)
    )
    for bit in reversed(range(segments.bits)):
        candidate = F.col("segment") + (1 << bit)
        should_advance = F.col("starts")[candidate] <= F.col("rank")
        assigned_df = assigned_df.withColumn(
            "segment", F.when(should_advance, candidate).otherwise(F.col("segment"))
        )

    segment = F.col("segment")
    segment_window = Window.partitionBy("segment").orderBy(
        F.xxhash64("lot", "rank"), "block", "rank"
    )
    return assigned_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ),
        segments.shard(segment).cast("int").alias("shard"),
        (segments.first_slot(segment) + F.row_number().over(segment_window) - 1).alias(
            "slot"
        ),
    )


@dataclass(frozen=True)
class _Segments:
    """Splits each shard into ``per_shard`` contiguous slot ranges so that no task has to sort a whole shard."""

    total: int
    shards: int
    per_shard: int

    @property
    def bits(self) -> int:
        """Log2 of the segment count, after padding it to a power of two with trailing empty segments."""
        return (self.shards * self.per_shard - 1).bit_length()

    def shard(self, segment: Column) -> Column:
        return F.floor(segment / self.per_shard)

    def first_slot(self, segment: Column) -> Column:
        shard_size = self.total // self.shards + (
            self.shard(segment) < self.total % self.shards
        ).cast("long")
        return F.call_function(
            "div", shard_size * (segment % self.per_shard), F.lit(self.per_shard)
        )

    def rows_before(self, segment: Column) -> Column:
        shard = self.shard(segment)
        shard_offset = shard * (self.total // self.shards) + F.least(
            shard, F.lit(self.total % self.shards)
        )
        return F.least(shard_offset + self.first_slot(segment), F.lit(self.total))


def _communication_matrix(
    hashed_df: DataFrame, block_bits: int, segments: _Segments, seed: int
) -> DataFrame:
    """Sample one matrix row per ``block``, where ``starts[i]`` counts the rows it sends to segments before ``i``.

    Start with the full range of blocks, which fills every segment, and bisect it repeatedly. At each split,
    sample the left half's share of the range's rows per segment and assign the remainder to the right half.
    """
    all_blocks = hashed_df.sparkSession.range(1 << block_bits).select(
        F.col("id").alias("block"), F.lit(0).alias("size")
    )
    block_sizes = (
        hashed_df.select("block", F.lit(1).alias("size"))
        .union(all_blocks)
        .groupBy("block")
        .sum("size")
    )
    block_ranges = block_sizes.agg(
        F.sort_array(F.collect_list(F.struct("*")))["sum(size)"].alias("sizes")
    ).select(
        F.lit(0).cast("long").alias("block"),
        "sizes",
        F.transform(
            F.sequence(F.lit(0), F.lit(1 << segments.bits)), segments.rows_before
        ).alias("starts"),
    )

    midpoint = F.shiftright(F.size("sizes"), 1)
    left_sizes = F.slice("sizes", 1, midpoint)
    right_sizes = F.slice("sizes", midpoint + 1, midpoint)
    left_row_count = F.aggregate(
        left_sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    split_seed = F.xxhash64(F.lit(seed), "block", midpoint)
    left_starts = multivariate_hypergeometric(
        F.col("starts"), segments.bits, left_row_count, split_seed
    )
    right_starts = F.zip_with("starts", "taken", lambda total, sampled: total - sampled)
    child_ranges = F.array(
        F.struct("block", left_sizes.alias("sizes"), F.col("taken").alias("starts")),
        F.struct(
            (F.col("block") + midpoint).alias("block"),
            right_sizes.alias("sizes"),
            right_starts.alias("starts"),
        ),
    )
    for level in range(block_bits):
        if level and level % _LEVELS_PER_SHUFFLE == 0:
            block_ranges = block_ranges.repartition(min(1 << level, 4096), "block")
        block_ranges = block_ranges.withColumn("taken", left_starts).select(
            F.inline(child_ranges)
        )
    return block_ranges.select("block", "starts")
