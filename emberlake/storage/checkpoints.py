"""Read streaming query progress from Spark's checkpoint logs."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.storage.folders import Folder


def read_checkpoint_source_files(checkpoint: Folder) -> DataFrame | None:
    """Return each ``file`` a single-source query has assigned to a micro-batch, or ``None`` if it never ran."""
    source_log = checkpoint / "sources" / "0"
    if not source_log.exists():
        return None
    # A running query may delete old log files after compacting them. Each file's header line has no path.
    reader = checkpoint.spark.read.schema("path string").option(
        "ignoreMissingFiles", True
    )
    return reader.json(source_log.path).dropna().select(_normalize_file_uri("path"))


def source_file() -> Column:
    """Return each row's source ``file``, normalized to match ``read_checkpoint_source_files``."""
    return _normalize_file_uri("_metadata.file_path")


def read_committed_watermark(checkpoint: Folder) -> int | None:
    """Return the last committed micro-batch's watermark in milliseconds, or ``None`` if no batch has started."""
    if not (checkpoint / "offsets").names("[0-9]*"):
        return None
    committed_ids = [
        int(name) for name in (checkpoint / "commits").names() if name.isdecimal()
    ]
    if not committed_ids:
        return 0
    return json.loads(
        (checkpoint / "offsets").read_text(str(max(committed_ids))).splitlines()[1]
    )["batchWatermarkMs"]


def _normalize_file_uri(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, r"^(\w+):/+", "$1:/").alias("file")
