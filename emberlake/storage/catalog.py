"""Databases and external tables in Spark's catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberlake.storage.folders import Folder


def quote_identifier(name: str) -> str:
    """Quote an identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scan_folder(folder: Folder) -> DataFrame:
    """Query a Parquet directory by path in SQL, without registering a table."""
    return folder.spark.sql(f"SELECT * FROM parquet.{quote_identifier(folder.path)}")


@dataclass(frozen=True)
class Database:
    """A catalog database and the directory containing its tables and streaming checkpoints."""

    name: str
    folder: Folder

    @classmethod
    def create(cls, spark: SparkSession, name: str, path: str) -> Database:
        """Create the database if it does not exist."""
        folder = Folder.at(spark, path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(folder.path)}"
        )
        return cls(name, folder)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def checkpoints(self) -> Folder:
        return self.folder / "checkpoints"

    def use(self) -> None:
        """Make this the session's current database, so that SQL can use unqualified table names."""
        self.spark.sql(f"USE {quote_identifier(self.name)}")

    def qualified(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, picking up files added by other sessions."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def register_folder(self, table: str, folder: Folder) -> None:
        """Register a Parquet directory as an external table with an inferred schema; a no-op if the table exists."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} "
            f"USING parquet LOCATION {quote_literal(folder.path)}"
        )
