"""Read and write WARC 1.1 archives with one gzip member per record.

Executors stream the files through PyArrow, so the folder may be a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.tasks import BATCH_BYTES, Columns, map_batches
from emberlake.operators.joins import lookup, sparse_lookup
from emberlake.storage.folders import Folder
from emberlake.storage.scratch import materialize

ARCHIVE_BYTES = 1 << 30
MAX_RECORD_BYTES = 1 << 30

# Level 3 compresses HTML almost as well as the default, at about twice the speed.
_COMPRESSION_LEVEL = 3
_GZIP_FORMAT, _GZIP_MAGIC = 31, b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

RECORD_COLUMNS = {
    "path": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "page_id": "bigint",
    "url": "string",
    "payload_digest": "string",
    "payload": "binary",
    "error": "string",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    gets a ``response`` record, and the others get ``revisit`` records that refer to it. Null ids sort
    lowest, ties are broken by URL, and exact duplicates of the selected row are all written as
    responses. Null HTML becomes an empty payload, a null URL or id omits the corresponding header, and
    other columns are ignored.

    Returns a manifest with each archive's ``path`` and ``records``, also written to ``<folder>/manifest``.
    A lost task attempt may leave an orphaned file, but the manifest never references it.
    """
    output_dir = Folder.at(pages.sparkSession, folder)
    archive_dir = (output_dir / "archives").create().path
    date = f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    hashed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        members = (
            _build_gzip_member(date=date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        for first_member in members:
            path = f"{archive_dir}/{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            file_system, fs_path = _resolve_path(path)
            with file_system.open_output_stream(
                fs_path, compression=None, buffer_size=BATCH_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    record_count += 1
                    if file.tell() >= archive_bytes:
                        break
            yield {"path": [path], "records": [record_count]}

    records = sparse_lookup(hashed, materialize(originals), "content", "left").select(
        "page", "payload", "original"
    )
    manifest = map_batches(records, write_partition, "path string, records bigint")
    (output_dir / "manifest").write_parquet(manifest)
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        (output_dir / "manifest").path
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching ``pattern``, for archives that have no manifest."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_archives(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files in the ``path`` column of ``archives``, returning one ``RECORD_COLUMNS`` row per record.

    Each task reads its files sequentially, one record at a time. ``payload`` is the block without its
    HTTP header, or null for a revisit. A record that has invalid compression, framing or digests, or
    that exceeds ``max_record_bytes``, produces a row with only ``path``, ``offset`` and ``error``, and
    reading resumes at the next gzip member. An empty file produces no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in _iter_records(path, max_record_bytes):
                buffer.append(record)
                buffered_bytes += len(record.get("payload") or b"") + 256
                if buffered_bytes >= BATCH_BYTES:
                    yield {
                        name: [row.get(name) for row in buffer]
                        for name in RECORD_COLUMNS
                    }
                    buffer, buffered_bytes = [], 0
        yield {name: [row.get(name) for row in buffer] for name in RECORD_COLUMNS}

    paths = archives.select("path").dropna()
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return map_batches(
        paths.repartition(max(paths.count(), 1), "path"), read_partition, schema
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Build a capture index that drops payloads and adds ``payload_bytes`` and each revisit's ``original_page_id``.

    A revisit takes its size from the response it refers to, or null if that response is not in ``records``.
    """
    captures = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses = (
        captures.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.max("page_id").alias("original_page_id"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    resolved = lookup(
        captures.filter("refers_to IS NOT NULL"), responses, "refers_to", "left"
    )
    resolved = resolved.withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")
    )
    return captures.filter("refers_to IS NULL").unionByName(
        resolved.drop("original_bytes"), allowMissingColumns=True
    )


def _build_gzip_member(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Serialize a page as a gzip-compressed WARC record."""
    digest = _base32(hashlib.sha1(payload).digest())
    is_revisit = original not in (None, page)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], _URL_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _record_id(original, digest, date)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"


def _iter_records(path: str, max_record_bytes: int) -> Iterator[dict]:
    file_system, fs_path = _resolve_path(path)
    with io.BufferedReader(file_system.open_input_file(fs_path), BATCH_BYTES) as file:
        is_resyncing = False
        while file.peek(1):
            location = {"path": path, "offset": file.tell()}
            try:
                member = _inflate(file, max_record_bytes)
            except zlib.error as error:
                # Corrupt data may contain the magic bytes by chance; report each corrupt region only once.
                if not is_resyncing:
                    yield location | {"error": f"broken gzip member: {error}"}
                _seek_member(file, location["offset"] + 1)
                is_resyncing = True
                continue
            is_resyncing = False
            try:
                yield location | _parse_record(member)
            except ValueError as error:
                yield location | {"error": str(error)}


def _inflate(file: BinaryIO, max_bytes: int) -> bytes:
    """Decompress the gzip member at the current offset, leaving the file positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    member = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise zlib.error("it is cut off")
        member += decompressor.decompress(chunk)
        if len(member) > max_bytes:
            raise zlib.error(f"it holds more than {max_bytes} bytes")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(member)


def _seek_member(file: BinaryIO, start: int) -> None:
    """Seek to the first gzip header at or after ``start``, or to the end of the file if there is none."""
    file.seek(start)
    while len(chunk := file.read(_CHUNK_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            file.seek(magic_offset - len(chunk), io.SEEK_CUR)
            return
        file.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)


def _parse_record(member: bytes) -> dict:
    """Parse a WARC record into column values. Raises ``ValueError`` if its framing or digests are invalid."""
    header, _, body = member.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC header with a Content-Length")
    content_length = int(fields["content-length"])
    if body[content_length:] != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")

    block = body[:content_length]
    _verify_digest(fields.get("warc-block-digest"), block, "block")
    declared = fields.get("warc-payload-digest")
    is_http = fields.get("content-type", "").startswith("application/http")
    if fields.get("warc-type") == "revisit":
        payload = None
        digest = declared and declared.partition(":")[2]
    else:
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        digest = _verify_digest(declared, payload, "payload")
    page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
    if not -(1 << 63) <= (page_id or 0) < 1 << 63:
        raise ValueError("the page id is out of range")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": page_id,
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload": payload,
    }


def _verify_digest(declared: str | None, content: bytes, label: str) -> str:
    """Return the base32 digest of ``content``, verified against ``declared`` if one is given.

    ``declared`` has the form ``<algorithm>:<base32 or hex>``. Raises ``ValueError`` on a mismatch.
    """
    algorithm, _, expected = (declared or "sha1:").partition(":")
    digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
    if declared and expected.upper().rstrip("=") not in (
        _base32(digest),
        digest.hex().upper(),
    ):
        raise ValueError(f"the {label} does not match its digest")
    return _base32(digest)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), ":/@")
    )
