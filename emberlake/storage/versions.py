"""Table version metadata and catalog registration of active partitions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType

from emberlake.storage.batches import (
    REWRITE_WRITER_ID,
    BatchFolder,
    BatchId,
    BatchPartition,
)
from emberlake.storage.catalog import Database, quote_identifier, quote_literal
from emberlake.storage.folders import Folder

_VERSION_FILE = "_version.json"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a rewrite, saved in its directory and committed atomically with its data.

    ``parts`` lists the active rewritten partitions. ``absorbed`` maps each writer to the last appended
    batch included in them, and ``upserted`` to the last batch merged into them.
    ``added`` describes the columns added since the table was created.
    """

    number: int = 0
    parts: list[BatchPartition] = field(default_factory=list)
    absorbed: dict[str, int] = field(default_factory=dict)
    upserted: dict[str, int] = field(default_factory=dict)
    added: list[dict] = field(default_factory=list)

    @classmethod
    def latest(
        cls, batch_folder: BatchFolder, min_age_seconds: float = 0
    ) -> TableVersion:
        """Return the latest version that is at least ``min_age_seconds`` old."""
        for rewrite in reversed(batch_folder.batches(REWRITE_WRITER_ID)):
            folder = batch_folder.folder / rewrite.path
            if not min_age_seconds or folder.age_seconds() >= min_age_seconds:
                return cls.load(folder)
        return cls()

    @classmethod
    def load(cls, folder: Folder) -> TableVersion:
        manifest = json.loads(folder.read_text(_VERSION_FILE))
        parts = [
            BatchPartition(BatchId(REWRITE_WRITER_ID, number), value)
            for number, value in manifest["parts"]
        ]
        return cls(**manifest | {"parts": parts})

    def save(self, folder: Folder) -> None:
        parts = [(part.batch.number, part.value) for part in self.parts]
        folder.write_text(_VERSION_FILE, json.dumps(vars(self) | {"parts": parts}))

    def widened(self, batch_folder: BatchFolder) -> BatchFolder:
        """Return ``batch_folder`` with this version's added columns appended to its schema."""
        if not self.added:
            return batch_folder
        schema = StructType(
            [*batch_folder.schema, *map(StructField.fromJson, self.added)]
        )
        return BatchFolder(batch_folder.folder, schema, batch_folder.partition_by)

    def last_number(self, writer: str) -> int:
        """Return the writer's last batch number included in this version, or -1 if there is none."""
        return max(self.absorbed.get(writer, -1), self.upserted.get(writer, -1))

    def holds(self, batch: BatchId) -> bool:
        """Return whether this version already includes ``batch``."""
        return batch.number <= self.last_number(batch.writer)

    def next(
        self,
        parts: list[BatchPartition],
        appended: Iterable[BatchId],
        upserted: Iterable[BatchId],
    ) -> TableVersion:
        return TableVersion(
            self.number + 1,
            parts,
            self.absorbed | {batch.writer: batch.number for batch in sorted(appended)},
            self.upserted | {batch.writer: batch.number for batch in sorted(upserted)},
            self.added,
        )


class CatalogRegistration:
    """Manages a table's two catalog entries.

    ``<name>_files`` is an external table with one partition per ``BatchPartition``. ``<name>`` is a view
    over the active partitions, so a single ``ALTER VIEW`` atomically switches all readers to new files.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        batch_folder: BatchFolder,
        agg_exprs: Mapping[str, str],
    ) -> None:
        """``shown`` gives the aggregates of a view that merges the rows which agree in all other columns."""
        self.view = database.qualified(name)
        self._spark = database.spark
        self._folder_of = batch_folder.folder_of
        self._files = database.qualified(f"{name}_files")
        select_exprs = {
            column: quote_identifier(column) for column in batch_folder.schema.names
        } | dict(agg_exprs)
        self._columns = ", ".join(
            f"{expr} AS {quote_identifier(column)}"
            for column, expr in select_exprs.items()
        )
        self._grouping = " GROUP BY ALL" if agg_exprs else ""
        self._levels = [
            quote_identifier(column) for column in batch_folder.levels.names
        ]
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._files} ({batch_folder.stored_schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self._levels)}) LOCATION {quote_literal(batch_folder.folder.path)}"
        )

    def require_columns(self, schema: StructType, version: TableVersion) -> None:
        """Register the version's added columns, then raise if the catalog schema differs from ``schema``."""
        catalog_schema = self._spark.table(self._files).schema
        if missing := [
            schema[column["name"]]
            for column in version.added
            if column["name"] not in catalog_schema.names
        ]:
            self._spark.sql(
                f"ALTER TABLE {self._files} ADD COLUMNS ({StructType(missing).toDDL()})"
            )
            catalog_schema = self._spark.table(self._files).schema
        if catalog_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.view} exists with other columns: {catalog_schema.simpleString()}"
            )

    def add(self, parts: list[BatchPartition]) -> None:
        if parts:
            clauses = (
                f"{self._spec(part)} LOCATION {quote_literal(self._folder_of(part).path)}"
                for part in parts
            )
            self._spark.sql(
                f"ALTER TABLE {self._files} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def drop(self, parts: list[BatchPartition]) -> None:
        """Drop partitions from the catalog. The table is external, so their files are not deleted."""
        if parts:
            self._spark.sql(
                f"ALTER TABLE {self._files} DROP IF EXISTS {', '.join(map(self._spec, parts))}"
            )

    def show(self, version: TableVersion) -> None:
        """Point the view at the version's partitions and every batch appended after it."""
        predicate = f"writer_id <> '{REWRITE_WRITER_ID}'" + "".join(
            f" AND (writer_id <> {quote_literal(writer)} OR batch_id > {number})"
            for writer, number in version.absorbed.items()
        )
        if version.parts:
            partition_keys = ", ".join(
                quote_literal("/".join(_partition_values(part)))
                for part in version.parts
            )
            predicate += (
                f" OR concat_ws('/', {', '.join(self._levels)}) IN ({partition_keys})"
            )
        command = (
            "ALTER VIEW"
            if self._spark.catalog.tableExists(self.view)
            else "CREATE VIEW IF NOT EXISTS"
        )
        query = f"SELECT {self._columns} FROM {self._files} WHERE {predicate}{self._grouping}"
        self._spark.sql(f"{command} {self.view} AS {query}")

    def _spec(self, part: BatchPartition) -> str:
        entries = (
            f"{column} = {quote_literal(value)}"
            for column, value in zip(self._levels, _partition_values(part))
        )
        return f"PARTITION ({', '.join(entries)})"


def _partition_values(part: BatchPartition) -> list[str]:
    return [
        part.batch.writer,
        str(part.batch.number),
        *([] if part.value is None else [part.value]),
    ]
