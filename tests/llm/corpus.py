"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.specifications import load_specification
from tests.support import make_dataframe, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "rank",
    "block",
    "part",
    "copies",
    "kept",
    "spans",
    "origin",
    "stem",
    "start",
    "_salt",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: object, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random text with twelve words per line. Texts with different seeds share no phrases."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(word_count)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, word_count, 12)
    )


def apply_random_edits(text: str, seed: object, edit_count: int) -> str:
    rng, words = Random(str(seed)), split_words(text)
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None], lang: str = "en", source: str = "web", first: int = 0
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first)]


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, "one", None, "web"),
    (5, "ONE", "en", ""),
    (
        6,
        "Żaba\u00a0ŻABA \x00 語\x1c語 🙂 <s> <|endoftext|> ▁ a  b\n\nc\r\nd ",
        "pl",
        "żródło",
    ),
    (7, prose("long", 30_000), "en", "web"),
    (8, "x" * 5000 + " " + "x" * 4999 + "y", "en", "web"),
    (9, "again " * 200, "en", "web"),
    *[(10, prose("repeated row", 90), "en", "web")] * 3,
    (11, prose("shared id", 70), "en", "web"),
    (11, prose("shared id too", 70), "en", "books"),
    (None, prose("no id", 80), "en", "web"),
    (None, None, None, None),
    (-(2**63), "a b c\na b c\n\n \n \na b c\r\n# $", "en", "web"),
    (2**63 - 1, prose("no id", 80), "en", "books"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns to check that operators handle column name collisions."""
    return with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def run_reference_query(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_specification(name)).fetchall()
