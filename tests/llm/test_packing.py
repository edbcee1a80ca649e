"""Tests that sequence packing preserves every document's token IDs and groups related documents."""

import time
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from emberlake.llm.packing import pack_by_retrieval
from emberlake.llm.queries import PACKING_TOKENIZER, packed_sequences, tokenizer_file
from emberlake.llm.retrieval import K1, B, Corpus, Query
from emberlake.llm.tokens import Vocabulary
from emberlake.storage.scratch import get_shared_folder
from tests.brute_force import group_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import crash


def expected_token_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, *_ in rows
    ]


def pack(spark, rows, window_size, **options):
    return pack_by_retrieval(
        documents(spark, rows),
        tokenizer_file(PACKING_TOKENIZER),
        window_size,
        2,
        **options,
    ).collect()


def score_against_first_text(spark, texts, **options):
    """Return the score of each text, using the first text as the query seed."""
    corpus = Corpus(
        documents(spark, make_document_rows(texts)),
        Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)),
        **options,
    )

    def search_sorted_by_id(seed):
        return np.sort(
            corpus.search([Query(seed)], np.zeros(len(texts), bool), len(texts))[0],
            order="doc_id",
        )

    return search_sorted_by_id(int(search_sorted_by_id(None)["number"][0]))["score"]


def validate_and_group_sequences(pieces, window_size):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit the window."""
    sequences = group_by_key(
        (piece.sequence_id, piece)
        for piece in sorted(pieces, key=lambda piece: piece.offset)
    )
    for sequence in sequences.values():
        ends = list(accumulate(piece.length for piece in sequence))
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= window_size
    return list(sequences.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_each_token_is_packed_exactly_once(spark, rows, shard_bytes):
    pieces = pack(spark, rows, 100, shard_bytes=shard_bytes)
    validate_and_group_sequences(pieces, 100)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4", piece.length).tolist(), piece.start
        )
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair)
        for doc_id, ids in expected_token_ids(rows)
        for pair in enumerate(ids)
    )


def test_query_packs_sample_with_minimal_padding(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    ids_by_doc = dict(
        expected_token_ids(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(np.array(piece_ids, "<u4")),
            len(ids_by_doc[piece.doc_id]),
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.98 * 4096 * len(validate_and_group_sequences(pieces, 4096))
    )


def test_sequences_group_documents_by_topic_without_duplicates(spark):
    rng = Random(1)
    topics = [split_words(prose(topic, 40)) for topic in range(6)]
    rows = make_document_rows(
        " ".join(rng.choices(topics[i % 6], k=20)) for i in range(180)
    )
    windows = [
        [piece.doc_id for piece in sequence]
        for sequence in validate_and_group_sequences(
            pack(spark, rows + rows[:30], 400), 400
        )
    ]
    assert (
        np.mean(
            [doc_id % 6 == window[0] % 6 for window in windows for doc_id in window[1:]]
        )
        > 0.8
    )
    assert all(len(set(window)) == len(window) for window in windows[:-1])


def test_bm25_scores_use_global_corpus_statistics(spark):
    rng = Random(2)
    vocabulary = split_words(prose("terms", 60))
    corpus = [rng.choices(vocabulary, k=rng.randint(1, 30)) for _ in range(40)]
    texts = [" ".join(words) for words in corpus]
    mean_length = np.mean(list(map(len, corpus)))

    def bm25_weight(term, words):
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = words.count(term)
        idf = max(np.log((40 - doc_freq + 0.5) / (doc_freq + 0.5)), 0)
        return (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * len(words) / mean_length))
        )

    expected = [
        sum(bm25_weight(term, words) for term in set(corpus[0])) for words in corpus[1:]
    ]
    assert score_against_first_text(spark, texts, shard_bytes=1000)[
        1:
    ] == pytest.approx(expected)


def test_heavily_duplicated_text_is_distributed_across_tasks(spark):
    pieces = pack(
        spark, make_document_rows([prose("flood", 30)] * 2000), 512, shard_bytes=5000
    )
    assert max(
        Counter(piece.sequence_id >> 32 for piece in pieces).values()
    ) < 0.6 * len(pieces)


def test_finds_nearest_neighbour_across_shards(spark):
    # Texts 40 rows apart share their only rare word. Each digit is one token, so a window fits exactly two texts.
    rows = make_document_rows(f"{100 + i % 40} {500 + i}" for i in range(80))
    (doc_tokens,) = {len(ids) for _, ids in expected_token_ids(rows)}
    sequences = validate_and_group_sequences(
        pack(spark, rows[:6] + rows[40:46], 2 * doc_tokens, shard_bytes=150),
        2 * doc_tokens,
    )
    assert sorted(
        sorted(piece.doc_id for piece in sequence) for sequence in sequences
    ) == [[n, n + 40] for n in range(6)]


def test_retries_search_when_matches_are_already_used(spark, monkeypatch):
    monkeypatch.setattr("emberlake.llm.packing.FIRST_DEPTH", 1)
    rows = make_document_rows(f"{100 + i % 8} {500 + i}" for i in range(80))
    (doc_tokens,) = {len(ids) for _, ids in expected_token_ids(rows)}
    sequences = validate_and_group_sequences(
        pack(spark, rows, 10 * doc_tokens), 10 * doc_tokens
    )
    assert [
        len({piece.doc_id % 8 for piece in sequence}) for sequence in sequences
    ] == [1] * 8


def test_packing_is_independent_of_shard_size_and_row_order(spark, monkeypatch):
    monkeypatch.setattr("emberlake.llm.packing.WINDOWS_PER_CHAIN", 3)
    rng = Random(3)
    vocabulary = split_words(prose("terms", 200))
    rows = make_document_rows(
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(150)
    )
    pieces = pack(spark, rows, 300, shard_bytes=2000)
    assert sorted(pieces) == sorted(pack(spark, rows[::-1], 300))
    assert (
        sum(
            sum(piece.length for piece in sequence) < 300
            for sequence in validate_and_group_sequences(pieces, 300)
        )
        <= 1
    )


def test_large_vocabulary_does_not_inflate_document_frequencies(spark):
    shared_terms = [f"shared{i}" for i in range(50)]
    unrelated_docs = [
        [f"own{doc_index}x{i}" for i in range(30_000)] for doc_index in range(8)
    ]
    mean_length = (2 * 50 + 8 * 30_000) / 10
    expected = (
        50 * np.log(8.5 / 2.5) * (K1 + 1) / (1 + K1 * (1 - B + B * 50 / mean_length))
    )
    scores = score_against_first_text(
        spark,
        [" ".join(words) for words in [shared_terms, shared_terms, *unrelated_docs]],
        shard_bytes=1 << 20,
    )
    assert scores[1:] == pytest.approx([expected] + [0] * 8)


def test_deep_search_does_not_duplicate_matches_in_memory(spark):
    docs_df = documents(spark, make_document_rows(prose(i, 20) for i in range(400)))
    corpus = Corpus(
        docs_df, Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)), shard_bytes=20_000
    )
    tracemalloc.start()
    try:
        results = corpus.search(
            [Query(seed) for seed in range(400)], np.zeros(400, bool), 400
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(len(matches), matches["number"][0]) for matches in results] == [
        (400, seed) for seed in range(400)
    ]
    assert peak_bytes < 2 * sum(matches.nbytes for matches in results)


def test_long_queries_do_not_materialize_all_postings_at_once(spark):
    rng = Random(4)
    vocabulary = [f"term{i}" for i in range(6000)]
    docs_df = documents(
        spark,
        make_document_rows(" ".join(rng.sample(vocabulary, 300)) for _ in range(500)),
    ).coalesce(1)
    corpus = Corpus(docs_df, Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)))
    tracemalloc.start()
    try:
        results = corpus.search(
            [Query(seed) for seed in range(500)], np.zeros(500, bool), 2
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [matches["number"][0] for matches in results] == list(range(500))
    # Two texts share 15 terms on average, and a weight takes eight bytes.
    assert peak_bytes < 500 * 500 * 15 * 8


def test_matches_evicted_from_top_k_do_not_accumulate_in_task(spark):
    # Every non-empty text contains the seed's term. The texts get shorter, so each outranks the previous ones.
    texts = ["term"] + ["term" + " x" * (1200 - i) for i in range(1200)] + [""] * 1300
    docs_df = (
        documents(spark, make_document_rows(texts))
        .repartitionByRange(24, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    corpus = Corpus(docs_df, Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)))
    tracemalloc.start()
    try:
        results = corpus.search(
            [Query(0, salt) for salt in range(1000)], np.arange(len(texts)) == 0, 200
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert all(
        matches["doc_id"].tolist() == list(range(1200, 1000, -1)) for matches in results
    )
    assert peak_bytes < 3 * sum(matches.nbytes for matches in results)


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_shallow_search_is_prefix_of_deep_search_with_tied_scores(spark, shard_bytes):
    rng = Random(6)
    vocabulary = split_words(prose("terms", 12))
    rows = (
        make_document_rows(
            " ".join(rng.choices(vocabulary, k=rng.randint(0, 3))) for _ in range(150)
        )
        * 2
    )
    corpus = Corpus(
        documents(spark, rows),
        Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)),
        shard_bytes,
    )
    queries = [Query(seed, salt) for salt, seed in enumerate([None, *range(20)])]
    is_used = np.zeros(300, bool)
    deep_results = corpus.search(queries, is_used, 300)
    for depth in (1, 7, 100):
        assert [
            matches.tolist() for matches in corpus.search(queries, is_used, depth)
        ] == [matches[:depth].tolist() for matches in deep_results]


def test_posting_list_fallback_matches_matrix_scoring(spark, monkeypatch):
    rng = Random(7)
    vocabulary = split_words(prose("terms", 100))
    rows = make_document_rows(
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)
    )
    corpus = Corpus(
        documents(spark, rows).coalesce(1),
        Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)),
    )

    def search_with_matrix_limit(max_cells):
        monkeypatch.setattr("emberlake.llm.retrieval._MATRIX_CELLS", max_cells)
        return [
            matches.tolist()
            for matches in corpus.search(
                [Query(seed) for seed in range(250)], np.zeros(300, bool), 9
            )
        ]

    assert (
        search_with_matrix_limit(0)
        == search_with_matrix_limit(2500)
        == search_with_matrix_limit(1 << 20)
    )


def test_search_leaves_no_shuffle_files(spark):
    docs_df = documents(spark, make_document_rows(prose(i, 20) for i in range(50)))
    corpus = Corpus(
        docs_df, Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)), shard_bytes=2000
    )
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    corpus.search([Query(0)], np.zeros(50, bool), 5)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= existing_files


def test_duplicate_rows_are_indexed_once(spark):
    rows = make_document_rows(prose(i, 1000) for i in range(50))
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)

    def measure_peak_search_memory(num_copies):
        corpus = Corpus(
            documents(spark, rows * num_copies).coalesce(1),
            Vocabulary.read(tokenizer_path),
        )
        tracemalloc.start()
        try:
            corpus.search(
                [Query(seed) for seed in range(50)], np.zeros(corpus.size, bool), 1
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_search_memory(10) < 1.2 * measure_peak_search_memory(2)


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 20])
def test_duplicates_are_counted_and_scored_even_when_originals_are_used(
    spark, shard_bytes
):
    rng = Random(5)
    vocabulary = split_words(prose("terms", 100))
    corpus = rng.choices(
        [rng.choices(vocabulary, k=rng.randint(0, 30)) for _ in range(20)], k=60
    )
    docs_df = (
        documents(spark, make_document_rows(" ".join(words) for words in corpus))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    index = Corpus(
        docs_df, Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)), shard_bytes
    )
    mean_length = np.mean(list(map(len, corpus)))
    is_used = np.arange(60) % 5 > 0

    def bm25_weight(term, words):
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = words.count(term)
        idf = max(np.log((60 - doc_freq + 0.5) / (doc_freq + 0.5)), 0)
        return (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * len(words) / mean_length))
        )

    for seed_words, matches in zip(
        corpus,
        index.search([Query(seed) for seed in range(60)], is_used, 60),
        strict=True,
    ):
        expected = {
            n: sum(bm25_weight(term, corpus[n]) for term in set(seed_words))
            for n in range(0, 60, 5)
        }
        assert dict(matches[["doc_id", "score"]].tolist()) == pytest.approx(expected)


def test_only_executors_load_the_tokenizer(spark, tmp_path, monkeypatch):
    # Append a newline so the vocabulary differs from any that earlier tests have cached.
    uncached_path = tmp_path / "unseen.json"
    uncached_path.write_bytes(
        Path(tokenizer_file(PACKING_TOKENIZER)).read_bytes() + b"\n"
    )
    rows = make_document_rows(prose(i, 20) for i in range(5))
    monkeypatch.setattr(Vocabulary, "load", crash)
    pieces = pack_by_retrieval(
        documents(spark, rows), str(uncached_path), 4096, 2
    ).collect()
    assert sorted(
        (piece.doc_id, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ) == expected_token_ids(rows)
    assert Vocabulary.read(uncached_path, spark).separators == b" \n"


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_each_text_is_read_only_once(spark, shard_bytes):
    rows = make_document_rows(prose(i, 20) for i in range(30))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, rows).select("doc_id", "text")
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    pieces = pack_by_retrieval(
        docs_df, tokenizer_file(PACKING_TOKENIZER), 4096, 2, shard_bytes
    ).collect()
    assert sorted(
        (piece.doc_id, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ) == expected_token_ids(rows)
    assert rows_read.value == len(rows)


def test_index_file_is_splittable_by_shard(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark).path).path)
    docs_df = documents(
        spark, make_document_rows(prose(i, 100) for i in range(40))
    ).coalesce(1)
    existing_files = set(shared_dir.glob("*/*.parquet"))
    Corpus(
        docs_df, Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)), shard_bytes=2000
    )
    file_metadata = [
        pq.read_metadata(file)
        for file in set(shared_dir.glob("*/*.parquet")) - existing_files
    ]
    (index_metadata,) = [
        metadata for metadata in file_metadata if "shard" in metadata.schema.names
    ]
    assert index_metadata.num_row_groups == index_metadata.num_rows > 5


def test_eos_id_can_need_wider_dtype_than_text_token_ids(spark):
    rows = make_document_rows([prose(1, 20), "", None, prose(1, 20)])
    pieces = pack_by_retrieval(
        documents(spark, rows), tokenizer_file(PACKING_TOKENIZER), 4096, 70_000
    ).collect()
    expected = [
        (doc_id, [*ids[:-1], 70_000]) for doc_id, ids in expected_token_ids(rows)
    ]
    assert (
        sorted(
            (piece.doc_id, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
        )
        == expected
    )
