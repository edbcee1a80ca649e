"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from emberlake.session import TIMESTAMP_STATISTICS, session_settings


class ConcurrentWriteError(RuntimeError):
    """Another job committed the same directory first. No data from the failed write is visible."""


@dataclass(frozen=True)
class Folder:
    """A directory path with basic file system operations. None of them delete data."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Return a folder with a fully qualified URI, so that the catalog and readers resolve it identically."""
        fs, hadoop_path = cls(spark, str(path))._hadoop()
        return cls(spark, fs.makeQualified(hadoop_path).toString().rstrip("/"))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, hadoop_path = self._hadoop()
        return fs.exists(hadoop_path)

    def create(self) -> Folder:
        fs, hadoop_path = self._hadoop()
        fs.mkdirs(hadoop_path)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of direct children that match a glob."""
        fs, hadoop_path = (self / pattern)._hadoop()
        # Fetch all paths as one string, "{a,b}", since a Py4J call per path takes seconds on large listings.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(hadoop_path))
        if not paths:
            return []
        joined_paths = apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[
            1:
        ]

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob, which may span several levels."""
        fs, hadoop_path = (self / pattern)._hadoop()
        return len(fs.globStatus(hadoop_path) or ())

    def partition_values(self, column: str) -> list[str]:
        """List the partition values of the immediate ``column=value`` subdirectories."""
        return [name.partition("=")[2] for name in self.names(f"{column}=*")]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        fs, hadoop_path = self._hadoop()
        return fs.getContentSummary(hadoop_path).getLength()

    def age_seconds(self) -> float:
        """Return the seconds since this directory was last modified."""
        fs, hadoop_path = self._hadoop()
        return time.time() - fs.getFileStatus(hadoop_path).getModificationTime() / 1000

    def write_parquet(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as Parquet to this directory, which must not exist yet."""
        with session_settings(df.sparkSession, TIMESTAMP_STATISTICS):
            df.write.partitionBy(*partition_by).parquet(self.path)

    def read_text(self, name: str) -> str:
        fs, hadoop_path = (self / name)._hadoop()
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, hadoop_path = (self / name)._hadoop()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging directory, then commit it atomically by renaming it to ``name``."""
        staging_dir = self / "_drafts" / f"_{uuid.uuid4().hex}"
        yield staging_dir
        self.publish(staging_dir, name)

    def publish(self, staging_dir: Folder, name: str) -> None:
        """Commit ``staging_dir``, whose name must start with ``_``, by renaming it to the subdirectory ``name``."""
        target = self / name
        fs, target_path = target._hadoop()
        fs.mkdirs(target_path.getParent())
        renamed = not target.exists() and fs.rename(
            staging_dir._hadoop()[1], target_path
        )
        # If the target was created concurrently, the rename nests the staging directory inside it, still hidden.
        if not renamed or (target / staging_dir.path.rpartition("/")[2]).exists():
            raise ConcurrentWriteError(f"could not publish {target.path}")

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
