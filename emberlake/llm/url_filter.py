"""URL allowlist and blocklist filtering, using an equi-join regardless of the number of rules.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.joins import lookup, materialize_unless_small


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(host, path, verdict)`` rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(typed_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Match each row's ``url`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by ``block`` and then by the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path runs from there up to ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``. Every input row is returned once, including duplicates, and existing columns with the four
    output names are replaced. A rule with a null path covers its whole host, and one with a null host
    or verdict is ignored.
    """
    rules = materialize_unless_small(_rank_rules(rules))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias("row"), _lower_ascii(host).alias("host"), path.alias("path")
    )

    # Only host suffixes and path prefixes with the same length as some rule's can match. Their number
    # is bounded by the longest rule, so truncate URLs to that length and match each distinct stem once.
    rule_lengths = [
        tuple(row) for row in rules.select("labels", "characters").distinct().collect()
    ] or [(1, 0)]
    max_labels, max_path_length = map(max, zip(*rule_lengths))
    stem = F.struct(
        F.substring_index("host", ".", -max_labels).alias("host"),
        F.left("path", F.lit(max_path_length)).alias("path"),
    )
    parsed = parsed.withColumn("stem", stem)
    best_rules = _match_best_rules(
        parsed.select("stem").distinct(), rules, rule_lengths, prefix_bytes
    )

    joined = lookup(parsed, materialize_unless_small(best_rules), "stem", "left")
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
    }
    new_columns["verdict"] = F.coalesce("best.verdict", F.lit(default))
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_columns
    ]
    return joined.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's host label count, path length, ``digest`` and a ``best`` struct that sorts by precedence."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_text = F.concat(host, path)
    precedence = F.struct(
        F.length(rule_text).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.length(host).alias("host_length"),
        rule_text.alias("rule"),
        "verdict",
    )
    return rules.dropna(subset=["host", "verdict"]).select(
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("characters"),
        _digest(host, path).alias("digest"),
        precedence.alias("best"),
    )


def _match_best_rules(
    stems: DataFrame,
    rules: DataFrame,
    lengths: list[tuple[int, int]],
    prefix_bytes: int,
) -> DataFrame:
    """Return the highest-precedence matching rule for each URL stem.

    Expands each stem into one candidate per ``(host label count, path length)`` pair in ``lengths``,
    joins on the digest prefix, and then verifies the full digest.
    """
    prefix = (
        F.conv(F.left("digest", F.lit(2 * prefix_bytes)), 16, -10)
        .cast("long")
        .alias("prefix")
    )
    rule_index = rules.groupBy(prefix).agg(
        F.collect_set(F.struct("digest", "best")).alias("entries")
    )

    label_count = F.col("shape")[0]
    path_length = F.col("shape")[1]
    host_suffix = F.call_function(
        "substring_index", F.col("stem.host"), F.lit("."), -label_count
    )
    candidates = stems.withColumn(
        "shape", F.explode(F.array(*(F.lit(list(pair)) for pair in lengths)))
    )
    candidates = candidates.select(
        "stem", _digest(host_suffix, F.left("stem.path", path_length)).alias("digest")
    )
    return (
        lookup(
            candidates.select("*", prefix),
            materialize_unless_small(rule_index),
            "prefix",
        )
        .withColumn("entry", F.explode("entries"))
        .filter(F.col("entry.digest") == F.col("digest"))
        .groupBy("stem")
        .agg(F.max("entry.best").alias("best"))
    )


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
