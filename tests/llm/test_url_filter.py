"""Tests for URL filtering against a brute-force check of every rule on every URL. The URLs are synthetic."""

import re
from itertools import product

import pytest

from emberlake.llm.queries import URL_RULES, url_verdicts
from emberlake.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_dataframe, get_physical_plan

RULES = [
    *URL_RULES,
    ("a.net", "/e", "allow"),
    ("example.com", "/en/", "allow"),
    ("org", "", "block"),
]
RULES += [(f"host{i}.org", "/en/1", "allow") for i in range(300)]
HOSTS = [
    "com",
    "Example.COM",
    "notexample.com",
    "www.example.com",
    "a.www.example.com",
    "a.net",
    "É.net",
    "host7.org",
]
HOSTS += ["example.com:80", "example.com.", "", "." * 500 + "net"]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/1?x=/fr/",
    "/es/#a",
    "?/en/",
    "#/en/",
    "/x://net/es/",
]
URL_SUFFIXES += ["/fr/\n" + "a/" * 999]
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    *(f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)),
]


def expected_url_decision(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.partition("/")[0]
    host, path = host.encode().lower().decode(), host_and_path[len(host) :]
    matching_rules = [
        (len(rule_host + rule_path), verdict == "block", rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4], ids=["colliding prefixes", "default"])
def test_longest_matching_rule_takes_precedence(spark, any_size, prefix_bytes):
    rows = [(None if i % 9 == 0 else i, url, "old") for i, url in enumerate(URLS)] * 2
    pages_df = with_conflicting_columns(
        make_dataframe(spark, rows, "page_id bigint, url string, verdict string")
    )
    invalid_rules = [(None, "/", "block"), ("com", "/en", None)]
    rules_df = make_dataframe(
        spark, RULES + invalid_rules, "host string, path string, verdict string"
    )
    result_df = apply_url_rules(pages_df, rules_df, prefix_bytes=prefix_bytes)
    assert_rows(
        result_df,
        [
            (
                page_id,
                url,
                *["extra"] * len(CONFLICTING_COLUMN_NAMES),
                *expected_url_decision(url),
            )
            for page_id, url, _ in rows
        ],
    )


def test_empty_rules_use_default_and_empty_pages_return_no_rows(spark):
    pages_df = make_dataframe(spark, [("http://a.com/",)], "url string")
    result_df = apply_url_rules(pages_df, create_rule_table(spark, []), default="block")
    assert_rows(result_df, [("http://a.com/", "a.com", "/", None, "block")])
    assert apply_url_rules(
        pages_df.limit(0), create_rule_table(spark, URL_RULES)
    ).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = url_verdicts(spark, sample_dir)
    assert_rows(result_df, run_reference_query("url_verdicts", sample_dir))
    assert not re.search("Python|Arrow|RDD|NestedLoop", get_physical_plan(result_df))
