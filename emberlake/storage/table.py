"""A Parquet catalog table supporting safe appends, streaming reads, upserts and compaction.

Data files are immutable and never deleted. Each append, replace, upsert or compaction is a regular
Spark write to a new batch directory, and the catalog controls which directories are visible to readers.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from emberlake.functions.times import DAY
from emberlake.operators.layout import repartition_for_write, sortable_file_count
from emberlake.session import get_shuffle_partitions
from emberlake.storage.batches import (
    REWRITE_WRITER_ID,
    BatchFolder,
    BatchId,
    BatchPartition,
)
from emberlake.storage.catalog import Database
from emberlake.storage.folders import ConcurrentWriteError, Folder
from emberlake.storage.scratch import cached
from emberlake.storage.versions import CatalogRegistration, TableVersion

MEBIBYTE = 1024 * 1024
TARGET_FILE_BYTES = 128 * MEBIBYTE

# Data skipping needs multiple files, so clustering writes several unless they would be too small.
CLUSTERED_FILES = 8
MIN_CLUSTERED_FILE_BYTES = 2 * MEBIBYTE

# Maximum number of tasks writing a file to each partition, unless its size requires more.
WRITERS_PER_PARTITION = 8

RETENTION_SECONDS = 7 * DAY

DEFINITION_PATH = "_definition"


def save_table_definition(
    batch_folder: BatchFolder, merge: Mapping[str, str] | None = None
) -> None:
    """Save the table definition, if absent, so that ``Table.stored`` can open it without an explicit schema."""
    if not (batch_folder.folder / DEFINITION_PATH).exists():
        definition = {
            "schema": batch_folder.schema.jsonValue(),
            "partition_by": batch_folder.partition_by,
            "merge": merge,
        }
        with suppress(ConcurrentWriteError), batch_folder.folder.publishing(
            DEFINITION_PATH
        ) as staging_dir:
            staging_dir.write_text("table.json", json.dumps(definition))


class Table:
    """Opens the table ``name`` in a database, creating or re-registering it as needed.

    Any number of writers may append concurrently with a single rewrite job. With ``partition_by``, a
    low-cardinality column such as a date, an upsert rewrites only the affected partitions. ``first_rows``
    seeds a table that has never been written to, before it becomes visible in the catalog.

    ``merge`` maps columns to SQL aggregates that give the same result when reapplied to partial results.
    The table is then merge-on-read, grouped by the remaining columns, so an append acts as an upsert
    whose cost depends only on the changed rows. Compaction materializes the merged rows.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        first_rows: DataFrame | None = None,
        merge: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = database.spark
        self._database = database
        self._name = name
        self._merge = dict(merge or {})
        self._declared = BatchFolder(database.folder / name, schema, partition_by)
        version = self._version()
        self._take_columns_of(version)
        save_table_definition(self._declared, self._merge)
        if first_rows is not None and not (version.number or self._files.batches()):
            self.replace(first_rows)
        else:
            self._register()

    @classmethod
    def stored(cls, database: Database, name: str) -> Table:
        """Open a table from its saved definition without writing any files."""
        definition = json.loads(
            (database.folder / name / DEFINITION_PATH).read_text("table.json")
        )
        return cls(
            database,
            name,
            **definition | {"schema": StructType.fromJson(definition["schema"])},
        )

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any added through schema evolution."""
        return self._files.schema

    def read(self) -> DataFrame:
        """Read the table through its catalog view."""
        return self._spark.table(self._catalog.view)

    def snapshot(self) -> DataFrame:
        """Return a point-in-time snapshot, unaffected by later appends or rewrites."""
        return self._merged(self._files.scan(self._parts_in_use()))

    def follow(
        self, checkpoint: Folder | None = None, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame of all appended rows, ignoring rewrites; see ``BatchFolder.follow``."""
        return self._files.follow(checkpoint, max_bytes_per_batch)

    def note_taken(self, checkpoint: Folder) -> None:
        """Record which batches a stream has consumed, to speed up its next start."""
        self._files.note_taken(checkpoint)

    def was_rewritten(self) -> bool:
        """Return whether any write other than an append has been committed."""
        return bool(self._version().number)

    def files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of each active data file."""
        paths = [self._files.folder_of(part).path for part in self._parts_in_use()]
        return (
            self._spark.read.format("binaryFile").load(paths).select("path", "length")
        )

    def next_batch(self, writer: str) -> BatchId:
        """Return the ID for a batch job's next append or upsert."""
        version, appended = self._state()
        batch_numbers = [batch.number for batch in appended if batch.writer == writer]
        return BatchId(
            writer, max(batch_numbers, default=version.last_number(writer)) + 1
        )

    def append(self, df: DataFrame, batch: BatchId) -> bool:
        """Append ``df`` unless the batch is already committed. Return whether it was written."""
        if self._version().holds(batch):
            return False
        is_new = self._files.append(self._by_partition(self._merged(df)), batch)
        self._catalog.add(self._files.parts(batch))
        return is_new

    def replace(self, df: DataFrame, keep_condition: Column | None = None) -> None:
        """Overwrite the table with ``df``, retaining existing rows that match ``keep_condition``."""
        version, appended = self._state()
        if keep_condition is not None:
            df = df.unionByName(
                self._files.scan(version.parts + self._parts_of(appended)).filter(
                    keep_condition
                )
            )
        self._rewrite(self._by_partition(df), version, kept=[], absorbed=appended)

    def widen(
        self,
        fields: Sequence[StructField],
        backfill: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Add columns, populating existing rows with ``backfill`` if given and with nulls otherwise.

        The schema change and backfill commit atomically. No job may append with the old schema meanwhile.
        """
        version, appended = self._state()
        evolved_version = replace(
            version, added=[*version.added, *(field.jsonValue() for field in fields)]
        )
        if backfill:
            backfilled_df = backfill(
                self._files.scan(version.parts + self._parts_of(appended))
            )
            self._rewrite(backfilled_df, evolved_version, kept=[], absorbed=appended)
        else:
            self._rewrite(
                evolved_version.widened(self._declared).scan([]),
                evolved_version,
                version.parts,
                absorbed=[],
            )

    def move_to(self, target: Table, condition: Column) -> None:
        """Move rows matching ``condition`` to another table, rewriting the affected partitions.

        The rows are first staged in the target's directory. The rewrite that removes them from this
        table records the staged batch ID, and only then is that batch committed. A retry after a crash
        therefore either starts over or only has to complete the final commit.
        """
        writer = f"{self._name}-to-{target._name}"
        self._finish_move(target, writer)
        version, appended = self._state()
        appended_parts = self._parts_of(appended)
        if affected := self._files.parts_with(
            version.parts + appended_parts, condition
        ):
            batch = BatchId(
                writer, max(time.time_ns(), version.last_number(writer) + 1)
            )
            target._files.write(
                self._files.scan(affected).filter(condition), target._incoming(batch)
            )
            remaining_df = self._files.scan(affected.union(appended_parts)).filter(
                ~condition.eqNullSafe(True)
            )
            self._rewrite(
                remaining_df,
                version,
                [part for part in version.parts if part not in affected],
                appended,
                [batch],
            )
            self._finish_move(target, writer)

    def upsert(
        self,
        updates_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId,
    ) -> bool:
        """Write ``merge(existing_df, updates_df)`` unless the batch is already committed. Return whether it was new.

        ``existing_df`` contains the current rows of the partitions affected by ``updates_df``.
        """
        version, appended = self._state()
        if version.holds(batch):
            self._register()
            return False
        schema = self._files.schema
        appended_parts = self._parts_of(appended)
        with cached(updates_df.select(schema.names).to(schema)) as conformed_df:
            affected = self._touched_by(conformed_df, version.parts + appended_parts)
            merged_df = merge(self._files.scan(affected), conformed_df)
            output_df = merged_df.unionByName(
                self._files.scan(
                    part for part in appended_parts if part not in affected
                )
            )
            retained_parts = [part for part in version.parts if part not in affected]
            self._rewrite(
                self._by_partition(output_df),
                version,
                retained_parts,
                absorbed=appended,
                upserted=[batch],
            )
        return True

    def compact(
        self,
        cluster_by: Sequence[str] = (),
        target_bytes: int = TARGET_FILE_BYTES,
        min_files: int = 1,
        full: bool = False,
        files_per_partition: int = 1,
    ) -> None:
        """Compact into files of about ``target_bytes``, optionally clustered for data skipping.

        Only batches appended since the last rewrite are read, so a scheduled run scales with new data
        rather than table size. ``full`` rewrites the whole table. Each file is sorted by a single task,
        so highly compressible sorted data produces smaller files.
        """
        version, appended = self._state()
        parts = self._parts_of(appended) + (version.parts if full else [])
        if not parts:
            return
        input_bytes = sum(self._files.folder_of(part).size() for part in parts)
        min_clustered_files = (
            min(CLUSTERED_FILES, input_bytes // MIN_CLUSTERED_FILE_BYTES)
            if cluster_by
            else 1
        )
        min_partition_files = files_per_partition * len({part.value for part in parts})
        file_count = max(
            min_files,
            min_clustered_files,
            min_partition_files,
            math.ceil(input_bytes / target_bytes),
        )
        input_df = self._files.scan(parts)
        if cluster_by or self._files.partition_by:
            file_count = max(file_count, sortable_file_count(input_df))
        output_df = repartition_for_write(
            self._merged(input_df), file_count, cluster_by, self._files.partition_by
        )
        self._rewrite(
            output_df, version, kept=[] if full else version.parts, absorbed=appended
        )

    def retire(self, retention_seconds: float = RETENTION_SECONDS) -> list[str]:
        """Drop partitions superseded at least ``retention_seconds`` ago from the catalog and return their paths.

        The retention period must be long enough for streaming readers to catch up and queries to finish.
        The directories are left in place for the storage retention job to delete.
        """
        version = TableVersion.latest(self._declared, retention_seconds)
        active_parts = set(version.parts)
        cutoff_batch = BatchId(REWRITE_WRITER_ID, version.number)
        superseded, removable = [], []
        for batch in self._files.batches() + self._files.batches(REWRITE_WRITER_ID):
            if version.holds(batch) or (
                batch.writer == REWRITE_WRITER_ID and batch < cutoff_batch
            ):
                parts = self._files.parts(batch)
                unused = [part for part in parts if part not in active_parts]
                superseded += unused
                removable += [BatchPartition(batch)] if unused == parts else unused
        self._catalog.drop(superseded)
        return [self._files.folder_of(part).path for part in removable]

    def _version(self) -> TableVersion:
        return TableVersion.latest(self._declared)

    def _state(self) -> tuple[TableVersion, list[BatchId]]:
        """Return the latest version and the batches appended after it."""
        version = self._version()
        if len(self.schema) < len(self._declared.schema) + len(version.added):
            self._take_columns_of(version)
        return version, [
            batch for batch in self._files.batches() if not version.holds(batch)
        ]

    def _take_columns_of(self, version: TableVersion) -> None:
        self._files = version.widened(self._declared)
        self._catalog = CatalogRegistration(
            self._database, self._name, self._files, self._merge
        )
        self._catalog.require_columns(self._files.stored_schema, version)

    def _merged(self, df: DataFrame) -> DataFrame:
        if not self._merge:
            return df
        keys = [name for name in self.schema.names if name not in self._merge]
        return df.groupBy(keys).agg(
            *(F.expr(agg_expr).alias(name) for name, agg_expr in self._merge.items())
        )

    def _incoming(self, batch: BatchId) -> Folder:
        return self._files.folder / "_incoming" / f"_{batch.writer}-{batch.number}"

    def _finish_move(self, target: Table, writer: str) -> None:
        self._register()
        batch = BatchId(writer, self._version().last_number(writer))
        if target._incoming(batch).exists():
            target._files.folder.publish(target._incoming(batch), batch.path)
        target._register()

    def _parts_of(self, batches: list[BatchId]) -> list[BatchPartition]:
        return [part for batch in batches for part in self._files.parts(batch)]

    def _parts_in_use(self) -> list[BatchPartition]:
        version, appended = self._state()
        return version.parts + self._parts_of(appended)

    def _touched_by(
        self, updates_df: DataFrame, parts: list[BatchPartition]
    ) -> set[BatchPartition]:
        if not (self._files.partition_by and parts):
            return set(parts)
        partition_col = F.col(self._files.partition_by).cast("string")
        values_df = (
            updates_df.filter(partition_col.isin({part.value for part in parts}))
            .select(partition_col)
            .distinct()
        )
        affected_values = {value for (value,) in values_df.collect()}
        return {part for part in parts if part.value in affected_values}

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition and salt so that each task does not write a small file to every partition."""
        if (
            not self._files.partition_by
            or get_shuffle_partitions(df.sparkSession) <= WRITERS_PER_PARTITION
        ):
            return df
        salted_df = df.withColumn(
            "_lane", F.spark_partition_id() % WRITERS_PER_PARTITION
        )
        return salted_df.hint("rebalance", self._files.partition_by, "_lane")

    def _rewrite(
        self,
        df: DataFrame,
        base_version: TableVersion,
        kept: list[BatchPartition],
        absorbed: Sequence[BatchId],
        upserted: Sequence[BatchId] = (),
    ) -> None:
        batch = BatchId(REWRITE_WRITER_ID, base_version.number + 1)
        with base_version.widened(self._declared).appending(df, batch) as staging_dir:
            new_parts = self._files.parts(batch, staging_dir)
            version = base_version.next(kept + new_parts, absorbed, upserted)
            version.save(staging_dir)
        if version.added:
            self._take_columns_of(version)
        self._catalog.add(new_parts)
        self._catalog.show(version)

    def _register(self) -> None:
        """Sync the catalog with storage, e.g. after a crash between a commit and its catalog update."""
        version, appended = self._state()
        self._catalog.add(version.parts + self._parts_of(appended))
        self._catalog.show(version)
