"""Partition and cluster rows to control output file layout."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

MAX_RANK_BITS = 12
SAMPLES_PER_RANK = 50

# Number of values sorted per task. Each takes at least eight bytes in memory, however well it compresses on disk.
VALUES_PER_SORT = 1 << 25


def sortable_file_count(df: DataFrame) -> int:
    """Return the minimum file count that bounds per-task sort memory in ``repartition_for_write``.

    ``df`` should be backed by stored files.
    """
    return math.ceil(df.count() * _count_leaf_fields(df.schema) / VALUES_PER_SORT)


def repartition_for_write(
    df: DataFrame,
    file_count: int,
    cluster_by: Sequence[str] = (),
    partition_by: str | None = None,
) -> DataFrame:
    """Repartition a file-backed DataFrame into ``file_count`` partitions, one per output file.

    Without clustering or partition columns, files are coalesced without a shuffle. One clustering column
    gives each file its own value range. Multiple columns are ordered along a Hilbert curve, so a filter
    on any of them can skip files.
    """
    if not cluster_by and not partition_by:
        return df.coalesce(file_count)
    keyed, sort_columns = df, list(cluster_by)
    if len(cluster_by) > 1 and file_count > 1:
        bits = min(file_count.bit_length() + 1, MAX_RANK_BITS, 63 // len(cluster_by))
        ranks = {column: f"_rank_{index}" for index, column in enumerate(cluster_by)}
        keyed = with_hilbert_position(
            _with_quantile_ranks(df, ranks, bits), list(ranks.values()), "_curve", bits
        )
        sort_columns.insert(0, "_curve")
    if partition_by:
        sort_columns.insert(0, partition_by)
    # Row position in the source files is stable across retries, and lets a single value span multiple files.
    keyed = keyed.withColumn("_position", F.monotonically_increasing_id())
    partitioned = keyed.repartitionByRange(file_count, *sort_columns, "_position")
    return partitioned.sortWithinPartitions(*sort_columns).select(df.columns)


def with_hilbert_position(
    df: DataFrame, axes: Sequence[str], output_col: str, bits: int
) -> DataFrame:
    """Replace integer coordinates of ``bits`` bits each with their position on a Hilbert curve.

    Unlike a Z-order curve it is continuous, so each segment covers narrower value ranges. Follows
    Skilling, "Programming the Hilbert curve" (2004): each level inverts or swaps the lower bits, and
    the interleaved bits then form the Gray code of the position.
    """
    first_axis = F.col(axes[0])
    for bit, axis in product(reversed(range(1, bits)), axes):
        low_mask = 2**bit - 1
        is_upper_half = F.getbit(axis, F.lit(bit)) == 1
        swap_mask = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
        masks = {
            axis: F.when(is_upper_half, 0),
            axes[0]: F.when(is_upper_half, low_mask),
        }
        df = df.withColumns(
            {
                name: F.col(name).bitwiseXOR(mask.otherwise(swap_mask))
                for name, mask in masks.items()
            }
        )

    gray_code = F.lit(0).cast("long")
    for bit, axis in product(reversed(range(bits)), axes):
        gray_code = gray_code * 2 + F.getbit(axis, F.lit(bit))
    shifted = (F.shiftright(output_col, shift) for shift in range(bits * len(axes)))
    position = reduce(lambda acc, term: acc.bitwiseXOR(term), shifted)
    return (
        df.withColumn(output_col, gray_code)
        .withColumn(output_col, position)
        .drop(*axes)
    )


def _count_leaf_fields(data_type: DataType) -> int:
    """Count leaf fields recursively, assuming one element per array or map."""
    if isinstance(data_type, StructType):
        return sum(_count_leaf_fields(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return _count_leaf_fields(data_type.keyType) + _count_leaf_fields(
            data_type.valueType
        )
    return (
        _count_leaf_fields(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 1
    )


def _with_quantile_ranks(
    df: DataFrame, ranks: Mapping[str, str], bits: int
) -> DataFrame:
    """Assign each column's values to one of ``2 ** bits`` quantile buckets by binary search.

    ``ranks`` maps input column names to output column names. Unlike raw values, ranks give every
    column equal weight regardless of its type or outliers.
    """
    boundaries = _compute_quantile_boundaries(df, list(ranks), 2**bits)

    def refine_rank(column: str, step: int) -> Column:
        rank = F.col(ranks[column])
        return F.when(
            F.col(column) > F.get(boundaries[column], rank + step), rank + step
        ).otherwise(rank)

    ranked = df.withColumns(dict.fromkeys(ranks.values(), F.lit(0)))
    for bit in reversed(range(bits)):
        ranked = ranked.withColumns(
            {
                rank_col: refine_rank(column, 2**bit)
                for column, rank_col in ranks.items()
            }
        )
    return ranked


def _compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], rank_count: int
) -> dict[str, Column]:
    """Return a constant array of quantile bucket lower bounds for each column.

    The bounds come from a sample whose size depends on ``rank_count`` rather than the input size.
    The sample affects only how evenly rows are distributed along the curve.
    """
    fraction = min(1.0, SAMPLES_PER_RANK * rank_count / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=1)
    sorted_sample = sample.agg(
        *(F.sort_array(F.collect_list(column)).alias(column) for column in columns)
    )

    def select_boundaries(array_col: str) -> Column:
        stride = F.array_size(array_col) / rank_count
        ranks = F.sequence(F.lit(0), F.lit(rank_count - 1))
        return F.transform(
            ranks, lambda rank: F.get(array_col, (rank * stride).cast("int"))
        )

    json_arrays = sorted_sample.select(
        [F.to_json(select_boundaries(column)) for column in columns]
    ).first()
    return {
        column: F.from_json(F.lit(json_array), ArrayType(df.schema[column].dataType))
        for column, json_array in zip(columns, json_arrays, strict=True)
    }
