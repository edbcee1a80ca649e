"""Operator queries with production settings, run on the tables at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.mixing import plan_mix, assign_cyclic_weights
from emberlake.llm.near_duplicates import find_near_duplicates
from emberlake.llm.neighbours import nearest_neighbours
from emberlake.llm.packing import pack_by_retrieval
from emberlake.llm.passages import find_repeated_passages
from emberlake.llm.quality import evaluate_quality
from emberlake.llm.sharding import shuffle_into_shards
from emberlake.llm.shingles import Similarity
from emberlake.llm.tokens import count_tokens
from emberlake.llm.url_filter import apply_url_rules, create_rule_table
from emberlake.llm.warc import index_captures, read_archives, write_archives
from emberlake.storage.scratch import get_shared_folder

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40
ROW_OVERHEAD_BYTES = 16

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    detail_cols = ("distance", "n_lines", "n_capitals")
    return verdicts.select(*verdicts.drop(*detail_cols).columns, *detail_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 85% Jaccard similarity threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=4, percent=85),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position and checksum after a uniform shuffle into 40 shards of equal row counts."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return each chunk with a checksum of its token ids."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production vocabulary and context length, and add a checksum to each chunk."""
    vocabulary_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_by_retrieval(
        docs, vocabulary_path, CONTEXT_TOKENS, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read them back and index the captures."""
    archive_dir = get_shared_folder(spark) / f"crawl_{uuid.uuid4().hex}"
    archives = write_archives(read_table(spark, data_dir, "pages"), archive_dir.path)
    return index_captures(read_archives(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
        "error",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page's URL as allowed or blocked according to the longest matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words from each document if they occur earlier in the corpus."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
