"""An append-only Parquet directory with atomic, idempotent batch writes.

Each batch is written to a staging directory and then renamed to ``writer_id=<writer>/batch_id=<number>``.
Readers never see a partial batch, and retrying a committed batch after a crash is a no-op.

Rewrites are stored in the hidden ``_rewrites`` directory. Streaming readers and path-based queries
therefore see each appended row once, in its original form, and never see rewritten rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlake.sources.files import create_file_stream_reader
from emberlake.storage.checkpoints import read_checkpoint_source_files, source_file
from emberlake.storage.folders import Folder

REWRITE_WRITER_ID = "_rewrite"

# Up to this many batches, relisting is cheaper than checking which ones a stream has already consumed.
RELISTED_BATCHES = 32


@dataclass(frozen=True, order=True)
class BatchId:
    """Idempotency key for a write. Batch numbers must increase monotonically per writer."""

    writer: str
    number: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.writer):
            raise ValueError(f"writer {self.writer!r} cannot be part of a folder name")

    @property
    def path(self) -> str:
        return f"{_writer_path(self.writer)}/batch_id={self.number}"


class BatchPartition(NamedTuple):
    """One partition of a batch, or the whole batch if ``value`` is ``None``."""

    batch: BatchId
    value: str | None = None


class BatchFolder:
    """Batch storage with a declared schema. ``partition_by`` must be a non-null date or integer column."""

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        self.folder = folder.create()
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.partition_by = partition_by

    @property
    def levels(self) -> StructType:
        """The schema of the partition columns, outermost first."""
        partition_schema = (
            StructType().add("writer_id", "string").add("batch_id", "long")
        )
        return (
            partition_schema.add(self.schema[self.partition_by])
            if self.partition_by
            else partition_schema
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema in Spark's read order: data columns, then partition columns."""
        data_fields = [
            field for field in self.schema if field.name != self.partition_by
        ]
        return StructType([*data_fields, *self.levels])

    def append(self, df: DataFrame, batch: BatchId) -> bool:
        """Append ``df`` unless the batch already exists. Return whether it was written."""
        if (self.folder / batch.path).exists():
            return False
        with self.appending(df, batch):
            return True

    @contextmanager
    def appending(self, df: DataFrame, batch: BatchId) -> Iterator[Folder]:
        """Stage the declared columns of ``df``, yield the staging directory, then commit it."""
        with self.folder.publishing(batch.path) as staging_dir:
            self.write(df, staging_dir)
            yield staging_dir

    def write(self, df: DataFrame, staging_dir: Folder) -> None:
        """Conform ``df`` to the declared schema and write it to a staging directory."""
        conformed_df = df.select(self.schema.names).to(self.schema)
        staging_dir.write_parquet(
            conformed_df, [self.partition_by] if self.partition_by else []
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._load(self.folder, [self.folder]).select(self.schema.names)

    def scan(self, parts: Iterable[BatchPartition]) -> DataFrame:
        """Read the given partitions without listing any other directory."""
        return self._scan_with_levels(parts).select(self.schema.names)

    def parts_with(
        self, parts: Iterable[BatchPartition], condition: Column
    ) -> set[BatchPartition]:
        """Return the partitions in ``parts`` with at least one row matching ``condition``."""
        partition_cols = [F.col(name).cast("string") for name in self.levels.names]
        matches = (
            self._scan_with_levels(parts)
            .filter(condition)
            .select(partition_cols)
            .distinct()
            .collect()
        )
        return {
            BatchPartition(BatchId(writer, int(number)), *value)
            for writer, number, *value in matches
        }

    def follow(
        self, checkpoint: Folder | None = None, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame of all appended rows, starting with the existing ones.

        Pass the query's ``checkpoint`` to exclude consumed batches from file listing, so that the
        cost of a trigger does not grow with the directory's history.
        """
        last_consumed = checkpoint and self.note_taken(checkpoint)
        pattern = (
            _glob_excluding_batches_up_to(last_consumed)
            if last_consumed
            else "writer_id=*"
        )
        reader = create_file_stream_reader(
            self.folder.spark, max_bytes_per_batch
        ).option("basePath", self.folder.path)
        return (
            reader.schema(self.stored_schema)
            .parquet(f"{self.folder.path}/{pattern}")
            .select(self.schema.names)
        )

    def note_taken(self, checkpoint: Folder) -> BatchId | None:
        """Return the high-water mark of fully consumed batches for the writer with the most batches.

        The mark is saved in the stream's checkpoint directory so that each batch is inspected only once.
        """
        if (
            not checkpoint.exists()
            or len(appended := self.batches()) <= RELISTED_BATCHES
        ):
            return None
        ((writer, _),) = Counter(batch.writer for batch in appended).most_common(1)
        marker_dir = checkpoint / "taken" / _writer_path(writer)
        last_consumed = max(
            map(int, marker_dir.partition_values("batch_id")), default=-1
        )
        new_batches = [
            batch
            for batch in appended
            if batch.writer == writer and batch.number > last_consumed
        ]
        if (
            len(new_batches) > RELISTED_BATCHES
            and (consumed_df := read_checkpoint_source_files(checkpoint)) is not None
        ):
            reader = self.folder.spark.read.format("binaryFile").option(
                "basePath", self.folder.path
            )
            files_df = reader.load(
                [(self.folder / batch.path).path for batch in new_batches]
            ).select("batch_id", source_file())
            (first_unconsumed,) = (
                files_df.join(consumed_df, "file", "anti")
                .agg(F.min("batch_id"))
                .first()
            )
            last_consumed = (
                new_batches[-1].number
                if first_unconsumed is None
                else first_unconsumed - 1
            )
            (marker_dir / f"batch_id={last_consumed}").create()
        return BatchId(writer, last_consumed) if last_consumed >= 0 else None

    def batches(self, *writers: str) -> list[BatchId]:
        """List the given writers' batches (default: all appended batches), sorted by writer and number."""
        return sorted(
            BatchId(writer, int(number))
            for writer in writers or self.folder.partition_values("writer_id")
            for number in (self.folder / _writer_path(writer)).partition_values(
                "batch_id"
            )
        )

    def parts(
        self, batch: BatchId, staging_dir: Folder | None = None
    ) -> list[BatchPartition]:
        """List the partitions of a committed batch, or of an uncommitted one in ``staging_dir``."""
        if not self.partition_by:
            return [BatchPartition(batch)]
        values = (staging_dir or self.folder / batch.path).partition_values(
            self.partition_by
        )
        return [BatchPartition(batch, value) for value in values]

    def folder_of(self, part: BatchPartition) -> Folder:
        batch_dir = self.folder / part.batch.path
        return (
            batch_dir
            if part.value is None
            else batch_dir / f"{self.partition_by}={part.value}"
        )

    def _scan_with_levels(self, parts: Iterable[BatchPartition]) -> DataFrame:
        append_dirs, rewrite_dirs = [], []
        for part in parts:
            (
                rewrite_dirs if part.batch.writer == REWRITE_WRITER_ID else append_dirs
            ).append(self.folder_of(part))
        if not rewrite_dirs:
            return self._load(self.folder, append_dirs)
        rewritten_df = self._load(self.folder / "_rewrites", rewrite_dirs)
        return (
            rewritten_df.union(self._load(self.folder, append_dirs))
            if append_dirs
            else rewritten_df
        )

    def _load(self, base: Folder, folders: list[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.stored_schema).option(
            "basePath", base.path
        )
        return reader.parquet(*(folder.path for folder in folders))


def _writer_path(writer: str) -> str:
    return (
        f"_rewrites/writer_id={writer}"
        if writer == REWRITE_WRITER_ID
        else f"writer_id={writer}"
    )


def _glob_excluding_batches_up_to(last: BatchId) -> str:
    """Build a glob matching this writer's batches after ``last`` and all batches of other writers."""
    writer, digits = last.writer, str(last.number)
    other_writer_globs = [
        writer[:i] + suffix
        for i, char in enumerate(writer)
        for suffix in ("", f"[^{char}]*")
    ]
    later_batch_globs = [
        f"{digits[:i]}[{int(digit) + 1}-9]" + "?" * (len(digits) - i - 1)
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    writers = ",".join([*other_writer_globs, f"{writer}?*"])
    numbers = ",".join([*later_batch_globs, "?" * len(digits) + "?*"])
    return f"{{writer_id={{{writers}}},writer_id={writer}/batch_id={{{numbers}}}}}"
