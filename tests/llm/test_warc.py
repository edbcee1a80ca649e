"""Tests for WARC round trips and corruption reporting. The pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
from random import Random
from urllib.parse import urlparse

import pytest

from emberlake.llm.queries import archived_pages
from emberlake.llm.warc import (
    index_captures,
    list_archives,
    read_archives,
    write_archives,
)
from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, make_dataframe, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_CONTENT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b\x08\x00"
LONG_PAGE = prose("page", 60_000)
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://a.example/\r\nWARC-Type: revisit", ""),
    (3, "http://a.example/ż", WARC_LIKE_CONTENT),
    (None, "", WARC_LIKE_CONTENT),
    (0, "http://b.example/", LONG_PAGE),
    *[(-5, "http://c.example/", LONG_PAGE), (6, "http://d.example/", "twice")] * 2,
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_gzip_member(block, *fields, length=None):
    header = "\r\n".join(
        [
            "WARC/1.0",
            "WARC-Type: resource",
            *fields,
            f"content-length: {length or len(block)}",
        ]
    )
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_edge_case_pages_round_trip(spark, any_size, tmp_path):
    pages_df = with_conflicting_columns(
        make_dataframe(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path / "a crawl 100%"), archive_bytes=700)
    )
    original_page_ids = {1: 2, None: 3, -5: 0}
    expected_responses = [
        (page_id, (html or "").encode())
        for page_id, _, html in EDGE_CASE_PAGES
        if page_id not in original_page_ids
    ]
    assert_rows(
        records_df.filter("record_type = 'response'").select("page_id", "payload"),
        expected_responses,
    )
    assert_rows(
        index_captures(records_df).select(
            "page_id", "payload_bytes", "payload_digest", "original_page_id", "error"
        ),
        [
            (
                page_id,
                len((html or "").encode()),
                digest(html),
                original_page_ids.get(page_id),
                None,
            )
            for page_id, _, html in EDGE_CASE_PAGES
        ],
    )


def test_small_payloads_skip_deduplication_and_archives_are_valid_gzip(spark, tmp_path):
    pages_df = make_dataframe(
        spark,
        [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large"), (4, "u", "large")],
        PAGES_SCHEMA,
    )
    paths_df = write_archives(
        pages_df, str(tmp_path / "crawl"), min_revisit_bytes=5
    ).select("path")
    content = b"".join(
        gzip.open(urlparse(path).path).read() for (path,) in collect_rows(paths_df)
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert index_captures(
        read_archives(
            write_archives(
                make_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl")
            )
        )
    ).isEmpty()


def test_corruption_is_isolated_to_affected_record(spark, tmp_path):
    random_member = make_gzip_member(
        Random(1).randbytes(40_000) + b"\x1f\x8b\x08 inside"
    )
    corrupt_members = {
        "block does not match": make_gzip_member(
            b"changed", f"WARC-Block-Digest: sha1:{digest('original')}"
        ),
        "payload does not match": make_gzip_member(
            b"changed", f"WARC-Payload-Digest: sha1:{digest('original')}"
        ),
        "does not end where": make_gzip_member(b"longer than declared", length=4),
        "no WARC header": gzip.compress(b"plain text"),
        "incorrect data check": random_member[:900]
        + bytes([random_member[900] ^ 1])
        + random_member[901:],
        "more than 99999 bytes": make_gzip_member(bytes(200_000)),
        "cut off": make_gzip_member(b"the end")[:-9],
    }
    valid_member = make_gzip_member(
        b"sound", f"WARC-Block-Digest: sha256:{hashlib.sha256(b'sound').hexdigest()}"
    )
    (tmp_path / "a b+c%20.warc.gz").write_bytes(
        b"".join(valid_member + member for member in corrupt_members.values())
    )
    (tmp_path / "empty.warc.gz").touch()
    records = (
        read_archives(list_archives(spark, f"{tmp_path}/*.warc.gz"), 99_999)
        .orderBy("offset")
        .collect()
    )
    assert [(record.payload, record.error) for record in records[::2]] == [
        (b"sound", None)
    ] * len(corrupt_members)
    assert all(
        reason in record.error
        for reason, record in zip(corrupt_members, records[1::2], strict=True)
    )


def test_write_fails_if_output_already_exists(spark, tmp_path):
    pages_df = make_dataframe(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA)
    write_archives(pages_df, str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages_df, str(tmp_path))


def test_query_archives_sample_pages(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "html")
    max_id_by_html = {html: page_id for page_id, html in sorted(pages)}
    captures = {
        page_id: (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    }
    expected = [
        (page_id, len(html.encode()), digest(html), *captures[page_id], None)
        for page_id, html in pages
    ]
    assert_rows(archived_pages(spark, sample_dir), expected)
