"""Configuration and lifecycle management for streaming queries."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberlake.storage.catalog import Database
from emberlake.storage.folders import Folder
from emberlake.streaming.progress import ProgressLogger

POLL_SECONDS = 10

# A query that streams from a table lists everything appended since it started, so restart it periodically.
BATCHES_PER_START = 100

StreamStarter = Callable[[], StreamingQuery]


@dataclass(frozen=True)
class StreamSettings:
    """The name, checkpoint location and trigger interval of a streaming query.

    With an ``interval`` such as ``"10 seconds"``, the query runs until it is stopped. Without one, it
    processes all available data and terminates.
    """

    name: str
    checkpoint: Folder
    interval: str | None = None

    @classmethod
    def of(
        cls, database: Database, name: str, interval: str | None = None
    ) -> StreamSettings:
        """Create settings for a query whose checkpoint is stored alongside the database's tables."""
        return cls(f"{database.name}_{name}", database.checkpoints / name, interval)

    def start(
        self, writer: DataStreamWriter, table_name: str | None = None
    ) -> StreamingQuery:
        """Start ``writer`` with these settings, writing to the catalog table ``table_name`` if given."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.queryName(self.name).option(
            "checkpointLocation", self.checkpoint.path
        )
        writer = writer.trigger(**trigger)
        return writer.toTable(table_name) if table_name else writer.start()

    def query_id(self) -> str:
        """Return Spark's query ID. Like batch numbers, it persists for the lifetime of the checkpoint."""
        return json.loads(self.checkpoint.read_text("metadata"))["id"]


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate and raise if it failed. Stop the query if the wait is interrupted."""
    progress_logger = ProgressLogger(query)
    try:
        while not query.awaitTermination(POLL_SECONDS):
            progress_logger.write_new()
    finally:
        query.stop()
        progress_logger.write_new()


class StreamGroup:
    """Context manager for concurrent streaming queries that start upstream first and stop together."""

    def __init__(self, *starters: StreamStarter) -> None:
        self.queries: list[StreamingQuery] = []
        self._starters = starters
        with ExitStack() as stack:
            for start_query in starters:
                self.queries.append(start_query())
                stack.callback(self.queries[-1].stop)
            stack.pop_all()

    def catch_up(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(
        self,
        poll_seconds: float = POLL_SECONDS,
        batches_per_start: int = BATCHES_PER_START,
    ) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        progress_loggers = [ProgressLogger(query) for query in self.queries]
        while all(query.isActive for query in self.queries):
            time.sleep(poll_seconds)
            for index, start_query in enumerate(self._starters):
                progress_loggers[index].write_new()
                if (
                    progress_loggers[index].batch_count >= batches_per_start
                    and self.queries[index].isActive
                ):
                    self.queries[index].stop()
                    self.queries[index] = start_query()
                    progress_loggers[index] = ProgressLogger(self.queries[index])
        for query in self.queries:
            if error := query.exception():
                raise error

    def stop(self) -> None:
        """Stop this group's queries without affecting other queries in the session."""
        with ExitStack() as stack:
            for query in self.queries:
                stack.callback(query.stop)

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()
