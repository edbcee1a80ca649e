"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake.llm.texts import Texts, lengths_to_offsets, run_starts
from emberlake.session import get_shuffle_partitions
from emberlake.storage.scratch import get_shared_folder

Columns = Mapping[str, "np.ndarray | pa.Array | pa.ChunkedArray | Sequence"]

BATCH_BYTES = 1 << 20

# Spark's default 64 MB Arrow batches are costly, as several copies are held off-heap and in the worker.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20

_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``compute`` once per partition with an iterator over its non-empty record batches."""
    arrow_schema = _prepare_arrow_execution(rows.sparkSession, schema)

    def process_partition(batches):
        for result in compute(batch for batch in batches if batch.num_rows):
            yield from pa.table(result, arrow_schema).to_batches()
        release_free_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    compute: Callable[[Texts, pa.Table], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    once_per_key: bool = False,
) -> DataFrame:
    """Call ``compute`` on batches whose ``text`` column totals about ``batch_bytes``.

    Columns in ``schema`` that ``compute`` does not return are passed through from the input. With
    ``once_per_key``, each task deduplicates by ``key``, so a heavily duplicated row is processed once per task.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches_by_bytes(
            _deduplicate_by_key(batches) if once_per_key else batches, batch_bytes
        ):
            yield {**to_columns(batch), **compute(Texts.of(batch["text"]), batch)}

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Call ``compute`` on each group. The caller must choose keys that bound the group size."""
    arrow_schema = _prepare_arrow_execution(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(compute(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Call ``compute`` on the left and right groups for each key, one of which may be empty."""
    arrow_schema = _prepare_arrow_execution(left_df.sparkSession, schema)
    # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides derive from one DataFrame.
    cogrouped = (
        left_df.toDF(*left_df.columns)
        .groupBy(*keys)
        .cogroup(right_df.toDF(*right_df.columns).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(compute(left, right), arrow_schema), schema
    )


def batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows, ending each batch with the row that brings its text size to ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed overhead per row so that empty texts cannot grow a batch without bound.
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 64
        )
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= batch.num_rows:
            yield pa.Table.from_batches([*pending, batch.slice(start, stop - start)])
            pending = []
            remaining_bytes = target_bytes
            start = stop
        if start < batch.num_rows:
            pending.append(batch.slice(start))
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.Table.from_batches(pending)


def partition_count(
    spark: SparkSession, num_items: float, items_per_partition: int
) -> int:
    """Return enough partitions to stay within ``items_per_partition``, and at least the shuffle partition count."""
    return max(
        get_shuffle_partitions(spark), math.ceil(num_items / items_per_partition)
    )


def scatter(partition_ids: np.ndarray, **values: np.ndarray | pa.Array) -> Columns:
    """Pack values into one row per ``part`` to avoid per-row shuffle overhead."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = run_starts(partition_ids[order])
    bounds = np.append(starts, len(order))
    packed = {
        name: to_list_array(column.take(order), bounds)
        for name, column in values.items()
    }
    return {"part": partition_ids[order[starts]], **packed}


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, reversing the packing done by ``scatter``."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def to_columns(table: pa.Table) -> Columns:
    return dict(zip(table.column_names, table.columns))


def release_free_memory() -> None:
    """Release unused memory, as the Arrow and libc allocators would otherwise each retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _deduplicate_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_row_by_key, row_numbers = {}, count()
    for batch in batches:
        keys = zip(*(field.to_pylist() for field in batch["key"].flatten()))
        yield batch.filter(
            [
                first_row_by_key.setdefault(key, row) == row
                for key, row in zip(keys, row_numbers)
            ]
        )


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship this package to the executors and convert the DDL output schema to an Arrow schema.

    DataFrames are evaluated lazily, so the Arrow batch size is set session-wide unless already configured.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        package_root = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in package_root.rglob("*.py"):
                archive.write(source, source.relative_to(package_root.parent))
        folder = get_shared_folder(spark)
        zip_name = f"library_{uuid.uuid4().hex}.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / zip_name).path)
        _initialized_contexts.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))
