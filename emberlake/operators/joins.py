"""Many-to-one joins that avoid oversized broadcasts and spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from emberlake.session import get_shuffle_partitions
from emberlake.storage.scratch import materialize

# Batch queries need few salts because adaptive query execution (AQE) splits large partitions further.
# Stateful streams run without AQE, so they use one salt per shuffle partition, up to MAX_STREAM_SALTS.
BATCH_SALTS = 4
MAX_STREAM_SALTS = 64

# Maximum number of 64-bit words in the join key bitmap, regardless of table size.
MAX_BITMAP_WORDS = 1 << 21


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from input file sizes. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` unless its estimated size is already small enough to broadcast.

    An aggregate's size estimate is based on its input. Its actual size is often small enough to
    broadcast, which avoids a shuffle of the large side that AQE would already have started.
    Materializing also avoids rescanning a large input when a plan uses the table twice.
    """
    return table if fits_broadcast(table) else materialize(table)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup ``table`` that has one row per key.

    A small table is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return _salted_join(rows, table, keys, how)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` on wide rows with a low match rate, shuffling only candidate matches.

    A bitmap of the table's keys is broadcast as a prefilter, and only rows whose bit is set are joined.
    ``table`` is read several times and should be materialized; a left or anti join reads ``rows`` twice.
    """
    if fits_broadcast(table) or (key_count := table.count()) > 64 * MAX_BITMAP_WORDS:
        return lookup(rows, table, on, how)
    word_index = F.pmod(
        F.shiftright(F.xxhash64(on), 6), F.lit(min(key_count + 1, MAX_BITMAP_WORDS))
    )
    bit_index = F.pmod(F.xxhash64(on), F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    may_match = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    joined = lookup(rows.join(F.broadcast(bitmap), may_match, "semi"), table, on, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        rows.join(F.broadcast(bitmap), may_match, "anti"), allowMissingColumns=True
    )


def lookup_chain(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join a sequence of lookup tables, given as a mapping from join key to table.

    ``rows`` provides the first key and the tables provide the rest. Unless all tables can be broadcast,
    they are joined to each other first, so that ``rows`` is shuffled once rather than once per table.
    """
    (first_key, first_table), *remaining = tables.items()
    can_broadcast_all = all(map(fits_broadcast, tables.values()))
    joined = (
        lookup(rows, first_table, first_key, how) if can_broadcast_all else first_table
    )
    for key, table in remaining:
        joined = lookup(joined, table, key, how)
    return joined if can_broadcast_all else _salted_join(rows, joined, [first_key], how)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on ``keys`` plus a salt column.

    Salting spreads hot keys across tasks and gives the join its own shuffles: AQE only splits a
    skewed join that does not share a shuffle with an adjacent aggregation.

    The salt is a hash of the non-key timestamp columns, if any. The fallback, the partition id, also
    spreads the rows, but prevents filters after the join from being pushed down to the scan.
    """
    num_salts = (
        min(get_shuffle_partitions(rows.sparkSession), MAX_STREAM_SALTS)
        if rows.isStreaming
        else BATCH_SALTS
    )
    ts_cols = [
        field.name
        for field in rows.schema
        if field.dataType == TimestampType() and field.name not in keys
    ]
    salted = rows.withColumn(
        "_salt",
        F.pmod(
            F.hash(*ts_cols) if ts_cols else F.spark_partition_id(), F.lit(num_salts)
        ),
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
