"""How the operators tell documents apart, and carry their other columns along.

Documents are rows with a whole number ``doc_id`` and a ``text``. Ids may be null or repeated, so a
document is known by its ``key``: the id together with a hash of what the operator reads of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SCHEMA = "key struct<doc_id: bigint, content: bigint>"


def select_keyed_texts(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``key``, ``text`` cast to binary, and ``extra_cols`` cast to string."""
    string_cols = [F.col(name).cast("string") for name in extra_cols]
    return docs.select(
        _document_key(extra_cols), F.col("text").cast("binary"), *string_cols
    )


def select_keyed_rows(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(_document_key(extra_cols), F.struct("*").alias("row"))


def _document_key(extra_cols: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each extra column.
    hash_inputs = [
        expr
        for name in extra_cols
        for expr in (F.isnull(name), F.col(name).cast("string"))
    ]
    content_hash = F.xxhash64("text", *hash_inputs)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("key")
