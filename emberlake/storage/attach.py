"""Register and query existing tables that are not yet in the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.storage.catalog import Database, quote_identifier
from emberlake.storage.folders import Folder
from emberlake.storage.table import DEFINITION_PATH, Table


def attach_tables(spark: SparkSession, base_path: str, database_name: str) -> list[str]:
    """Register every table under a job's base path in ``database_name`` and return the table names.

    No files are copied or modified. Attaching again refreshes the catalog entries, and multiple
    base paths can be attached to one database as long as their table names do not collide.
    """
    if not Folder.at(spark, base_path).exists():
        raise FileNotFoundError(base_path)
    database = Database.create(spark, database_name, base_path)
    attached_tables = []
    for name in database.folder.names():
        if (database.folder / name / DEFINITION_PATH).exists():
            Table.stored(database, name)
        elif (database.folder / name / "_spark_metadata").names("[0-9]*"):
            database.register_folder(name, database.folder / name)
            spark.catalog.refreshTable(database.qualified(name))
        else:
            continue
        attached_tables.append(name)
    return attached_tables


def query_lake(
    spark: SparkSession, base_path: str, statement: str, database_name: str = "lake"
) -> DataFrame:
    """Attach the tables under ``base_path`` and run a SQL query that can use their unqualified names."""
    attach_tables(spark, base_path, database_name)
    previous_database = spark.catalog.currentDatabase()
    spark.sql(f"USE {quote_identifier(database_name)}")
    try:
        return spark.sql(statement)
    finally:
        spark.sql(f"USE {quote_identifier(previous_database)}")
