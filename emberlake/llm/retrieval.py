"""Exact BM25 search over a corpus's unused documents, using its own documents as queries.

The inverted index is sharded. Each block of queries runs against every shard, and the top-k results
are merged. Every query scores every unused document, so the cost is O(queries * unused documents).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.documents import select_keyed_texts
from emberlake.llm.tasks import (
    BATCH_BYTES,
    Columns,
    batches_by_bytes,
    map_batches,
    map_cogroups,
)
from emberlake.llm.texts import (
    Texts,
    combine,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from emberlake.llm.tokens import Vocabulary, encoder_for
from emberlake.session import session_settings
from emberlake.storage.scratch import materialize_narrow, get_shared_folder

# Bytes of text that a task indexes or searches at a time. Does not affect results.
SHARD_BYTES = 8 << 20

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Sentinel score for texts that a query excludes. Lower than any real score.
EXCLUDED_SCORE = -1.0

# Weights are rounded to multiples of this so that scores do not depend on summation order.
_SCORE_RESOLUTION = 2.0**-30

# Approximate per-weight speedup of dense matrix multiplication over sparse accumulation through query lists.
_MATRIX_SPEEDUP = 56
_MATRIX_CELLS = 1 << 21
_SCORES_PER_BATCH = 1 << 18

# A term's query ids are fetched in rows of this size, which costs little more than fetching a single id.
_QUERIES_PER_INDEX_ROW = 16

# Each stored row is a whole shard, and by default Spark reads thousands of rows per batch.
_SINGLE_ROW_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "1"}

# Splits of about one shard balance the index across tasks regardless of file sizes.
_EVEN_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": str(SHARD_BYTES),
    "spark.sql.files.openCostInBytes": "0",
}

# No shuffle here is read twice. Without cleanup, every pass's shuffle files stay on disk until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_DOCUMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("content", "<i8"),
        ("tokens", "<i8"),
        ("words", "<i4"),
    ]
)
_CANDIDATE_DTYPE = np.dtype([("lot", "<i8"), ("number", "<i8"), *_DOCUMENT_DTYPE.descr])
_MATCH_DTYPE = np.dtype([("query", "<i4"), ("score", "<f8"), *_CANDIDATE_DTYPE.descr])
_SHARD_SCHEMA = (
    "shard bigint, size bigint, words bigint, bytes bigint, "
    "documents binary, terms binary, holders binary, originals binary, lengths binary, places binary, counts binary"
)


class Query(NamedTuple):
    """A query with all terms of document number ``seed``, or no terms if it is None. ``salt`` breaks score ties."""

    seed: int | None
    salt: int = 0
    avoided_contents: Iterable[int] = ()


class EncodedDocuments(NamedTuple):
    """A shard's tokenized documents. Document ``i`` has the token ids ``ids[starts[i] : starts[i] + lengths[i]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class Corpus:
    """The materialized inverted index and token ids for all rows of ``docs``. Documents are numbered from 0."""

    def __init__(
        self, docs: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
    ) -> None:
        self._spark = docs.sparkSession
        vocabulary_bc = self._spark.sparkContext.broadcast(vocabulary)

        def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard_id, table in enumerate(
                batches_by_bytes(batches, shard_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield {"shard": [shard_id], **_index_shard(table, vocabulary_bc.value)}

        index_df = _materialize_shards(
            map_batches(
                select_keyed_texts(docs),
                index_partition,
                f"{_SHARD_SCHEMA}, tokens bigint, ids binary",
            )
        )
        self._shards = index_df.drop("ids")
        self._ids = index_df.select("shard", "documents", "originals", "ids")
        shard_stats = sorted(
            self._shards.select("shard", "size", "words", "bytes", "tokens").collect()
        )
        self.size = sum(row.size for row in shard_stats)
        self.tokens = sum(row.tokens for row in shard_stats)
        self._mean_words = max(sum(row.words for row in shard_stats), 1) / max(
            self.size, 1
        )
        self._firsts = dict(
            zip(
                (row.shard for row in shard_stats),
                lengths_to_offsets([row.size for row in shard_stats]).tolist(),
            )
        )
        with session_settings(
            self._spark, _SINGLE_ROW_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
        ):
            self._holders, self._shards = _compute_doc_frequencies(
                self._shards
            ), self._shards.drop("holders")
            # If the corpus fits in one shard, searching it on the driver is faster than launching a job.
            if sum(row.bytes for row in shard_stats) <= shard_bytes:
                self._shards, self._holders = (
                    self._shards.toArrow(),
                    self._holders.toArrow(),
                )

    def search(
        self, queries: Sequence[Query], is_used: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return the top ``depth`` unused documents for each query, by descending score.

        A match has the ``score`` and the document's ``number``, ``doc_id``, ``has_id``, ``content`` and ``tokens``.
        """
        terms, term_indices, offsets = self._terms_of([query.seed for query in queries])
        exclusions = [
            (query_id, content)
            for query_id, query in enumerate(queries)
            for content in query.avoided_contents
        ]
        salts = np.array([query.salt for query in queries], np.int64)
        block = _QueryBlock(
            terms=terms,
            rarities=self._rarities(terms),
            askers=np.bincount(term_indices, minlength=len(terms)).astype(np.int32),
            asked=term_indices,
            bounds=offsets,
            salts=combine(salts, salts),
            avoided=np.array(exclusions, np.int64).reshape(-1, 2),
            depth=depth,
            used_bits=np.packbits(is_used),
            firsts=self._firsts,
            mean_words=self._mean_words,
            parts=max(self._spark.sparkContext.defaultParallelism, 2),
        )
        batches = self._gather(
            self._shards,
            _search_shards,
            block,
            "part int, matches binary",
            _merge_partitions,
        )
        # A query's matches are contiguous within one partition, so they are returned as zero-copy slices.
        results = [np.zeros(0, _MATCH_DTYPE)] * len(queries)
        for matches in _iter_arrays(batches, "matches", _MATCH_DTYPE):
            for start, end in pairwise([*run_starts(matches["query"]), len(matches)]):
                results[matches["query"][start]] = matches[start:end]
        return results

    def locate(self, doc_numbers: np.ndarray) -> Columns:
        """Map each document number to its ``shard`` and its ``document`` index within that shard."""
        shard_ids, shard_offsets = np.array(list(self._firsts.items()), np.int64).T
        indices = shard_offsets.searchsorted(doc_numbers, "right") - 1
        return {
            "shard": shard_ids[indices],
            "document": doc_numbers - shard_offsets[indices],
        }

    def map_ids(
        self,
        df: DataFrame,
        map_fn: Callable[[EncodedDocuments, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the token ids with ``df`` by ``shard`` and apply ``map_fn`` to each group."""
        return map_cogroups(
            self._ids,
            df,
            ["shard"],
            lambda shard, group: map_fn(_load_encoded_documents(shard), group),
            schema,
        )

    def _terms_of(
        self, seeds: Sequence[int | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the seeds' sorted distinct terms, their concatenated term indices, and each seed's offsets."""
        doc_numbers = np.array([seed for seed in seeds if seed is not None], np.int64)
        schema = "number bigint, terms binary"
        terms_by_seed = {None: np.zeros(0, np.int64)}
        for batch in self._gather(
            self._shards, _read_terms, (doc_numbers, self._firsts), schema
        ):
            terms_by_seed.update(
                zip(batch["number"].to_pylist(), _iter_arrays([batch], "terms", "<i8"))
            )
        # ``np.unique`` would hold five copies of all the terms to compute the inverse indices.
        terms = np.concatenate(list(terms_by_seed.values()))
        terms.sort()
        terms = terms[run_starts(terms)]
        term_indices = np.concatenate(
            [
                np.searchsorted(terms, terms_by_seed[seed]).astype(np.int32)
                for seed in seeds
            ]
        )
        return (
            terms,
            term_indices,
            lengths_to_offsets([len(terms_by_seed[seed]) for seed in seeds]),
        )

    def _rarities(self, terms: np.ndarray) -> np.ndarray:
        """Compute each term's inverse document frequency (IDF), clamped to 0 for terms in most documents."""
        doc_freqs = np.ones(len(terms), np.int64)
        batches = self._gather(
            self._holders, _read_doc_frequencies, terms, "at binary, holders binary"
        )
        for term_indices, counts in zip(
            _iter_arrays(batches, "at", "<i4"), _iter_arrays(batches, "holders", "<i8")
        ):
            doc_freqs[term_indices] = counts
        return np.maximum(np.log((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5)), 0)

    def _gather(
        self,
        data: DataFrame | pa.Table,
        map_fn: Callable,
        request: Any,
        schema: str,
        merge_fn: Callable | None = None,
    ) -> list[pa.RecordBatch]:
        """Run ``map_fn`` on the data and request, then collect. ``merge_fn`` combines task results per ``part``."""
        if isinstance(data, pa.Table):
            local_results = map(pa.record_batch, map_fn(data.to_batches(), request))
            if merge_fn:
                local_results = (
                    pa.record_batch(merged)
                    for batch in local_results
                    for merged in merge_fn([batch], request)
                )
            return list(local_results)
        sc = self._spark.sparkContext
        request_bc = sc.broadcast(request)
        num_tasks = sc.defaultParallelism
        try:
            with session_settings(
                self._spark,
                _SINGLE_ROW_BATCH_CONF | _EVEN_SPLITS_CONF | _SHUFFLE_CLEANUP_CONF,
            ):
                results = map_batches(
                    data.coalesce(num_tasks),
                    lambda batches: map_fn(batches, request_bc.value),
                    schema,
                )
                if merge_fn:
                    repartitioned = results.repartitionById(num_tasks, F.col("part"))
                    results = map_batches(
                        repartitioned,
                        lambda batches: merge_fn(batches, request_bc.value),
                        schema,
                    )
                return results.toArrow().to_batches()
        finally:
            request_bc.destroy()


@dataclass(frozen=True)
class _QueryBlock:
    """The inputs for searching a shard. Query ``i`` has the terms ``terms[asked[bounds[i] : bounds[i + 1]]]``."""

    terms: np.ndarray
    rarities: np.ndarray
    askers: np.ndarray
    asked: np.ndarray
    bounds: np.ndarray
    salts: np.ndarray
    avoided: np.ndarray
    depth: int
    used_bits: np.ndarray
    firsts: dict[int, int]
    mean_words: float
    parts: int


class _Shard(NamedTuple):
    """Sorted ``terms``, each with ``lengths`` postings of document index (``places``) and term frequency (``counts``).

    Duplicate texts have postings only for their first occurrence. ``originals`` maps each document to that index.
    """

    numbers: np.ndarray
    documents: np.ndarray
    terms: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def candidates(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the given documents with their numbers and a tie-breaker hash (``lot``) to be salted per query."""
        documents = self.documents.take(doc_indices)
        candidates = np.empty(len(doc_indices), _CANDIDATE_DTYPE)
        candidates[list(_DOCUMENT_DTYPE.names)], candidates["number"] = (
            documents,
            self.numbers[doc_indices],
        )
        has_id = documents["has_id"]
        candidates["lot"] = (
            combine(documents["doc_id"] + has_id, documents["content"].copy()) + has_id
        )
        return candidates

    def scores(
        self, block: _QueryBlock, query_index: _QueryTermIndex, doc_indices: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of ``doc_indices`` with their document-by-query scores. Input must be sorted by original."""
        originals, row_by_doc = np.unique(
            self.originals[doc_indices], return_inverse=True
        )
        terms, rows, weights = self._postings(block, originals)
        common_terms = _common_terms(
            np.bincount(terms, minlength=len(block.terms)) * block.askers,
            len(originals),
            query_index.count,
        )
        query_matrix = query_index.matrix(common_terms)
        column_by_term = np.full(len(block.terms), -1, np.int32)
        column_by_term[common_terms] = np.arange(len(common_terms))
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(originals)))

        batch_size = max(
            _SCORES_PER_BATCH // max(query_index.count, len(common_terms)), 1
        )
        for start in range(0, len(doc_indices), batch_size):
            batch_rows = row_by_doc[start : start + batch_size]
            first_row = batch_rows[0]
            num_rows = batch_rows[-1] + 1 - batch_rows[0]
            postings = slice(offsets[first_row], offsets[first_row + num_rows])
            columns = column_by_term.take(terms[postings])
            doc_matrix = np.zeros((num_rows, len(common_terms)))
            dense = np.flatnonzero(columns >= 0)
            sparse = np.flatnonzero(columns < 0) + postings.start
            doc_matrix[rows[postings][dense] - first_row, columns[dense]] = weights[
                postings
            ][dense]
            scores = doc_matrix @ query_matrix
            query_index.add(
                scores,
                terms[sparse],
                weights[sparse],
                sparse.searchsorted(offsets[first_row : first_row + num_rows + 1]),
            )
            yield slice(start, start + batch_size), (
                scores
                if num_rows == len(batch_rows)
                else scores.take(batch_rows - first_row, axis=0)
            )

    def _postings(
        self, block: _QueryBlock, scored_docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matching postings in document order: block term index, row in ``scored_docs`` and BM25 weight."""
        is_scored = np.zeros(len(self.documents), bool)
        is_scored[scored_docs] = True
        term_indices, is_queried = _find(block.terms, self.terms)
        is_queried[is_queried] = block.rarities[term_indices[is_queried]] > 0
        postings = np.flatnonzero(
            np.repeat(is_queried, self.lengths) & is_scored.take(self.places)
        )
        postings = postings.take(np.argsort(self.places.take(postings), kind="stable"))
        terms = np.repeat(term_indices.astype(np.int32), self.lengths).take(postings)
        doc_indices = self.places.take(postings).astype(np.intp)
        term_freqs = self.counts.take(postings)
        length_norms = K1 * (1 - B + B * self.documents["words"] / block.mean_words)
        weights = (
            block.rarities.take(terms)
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms.take(doc_indices))
        )
        return (
            terms,
            (np.cumsum(is_scored) - 1).take(doc_indices),
            np.rint(weights / _SCORE_RESOLUTION) * _SCORE_RESOLUTION,
        )


def _common_terms(
    pair_counts: np.ndarray, num_docs: int, num_queries: int
) -> np.ndarray:
    """Select the terms shared by enough document-query pairs that dense scoring is faster than sparse."""
    common = np.flatnonzero(
        pair_counts * _MATRIX_SPEEDUP > (num_docs + _MATRIX_SPEEDUP) * num_queries
    )
    return common[np.argsort(-pair_counts[common])[: _MATRIX_CELLS // num_queries]]


class _QueryTermIndex:
    """An inverted index from a block's terms to its queries, built once per task and reused across shards."""

    def __init__(self, block: _QueryBlock) -> None:
        self.count = len(block.salts)
        self._lengths = -(-block.askers // _QUERIES_PER_INDEX_ROW)
        self._starts = lengths_to_offsets(self._lengths)
        # Pad each query list to whole index rows with dummy ids past the last query id.
        self._width = self.count + _QUERIES_PER_INDEX_ROW
        padding = np.arange(
            self.count, self._width, dtype=np.min_scalar_type(self._width)
        )
        self._lines = np.tile(padding, (self._starts[-1], 1))
        cells = self._lines.reshape(-1)
        write_offsets = self._starts[:-1] * _QUERIES_PER_INDEX_ROW
        for query_id, (start, end) in enumerate(pairwise(block.bounds.tolist())):
            terms = block.asked[start:end].astype(np.intp)
            free_slots = write_offsets.take(terms)
            cells[free_slots], write_offsets[terms] = query_id, free_slots + 1

    def matrix(self, terms: np.ndarray) -> np.ndarray:
        """Build a term-by-query indicator matrix, with 1 where the query contains the term."""
        lengths = self._lengths[terms]
        indicators = np.zeros((len(terms), self._width))
        indicators[
            np.repeat(np.arange(len(terms)), lengths)[:, None],
            self._lines[concat_ranges(self._starts[terms], lengths)],
        ] = 1
        return indicators[:, : self.count]

    def add(
        self,
        scores: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Add each weight to ``scores`` in place for the queries that contain its term.

        ``offsets`` delimits each row's weights. Processing one row at a time keeps the work in the CPU cache.
        """
        lengths = self._lengths.take(terms).astype(np.intp)
        index_rows = concat_ranges(self._starts.take(terms), lengths)
        padded_sizes = lengths * _QUERIES_PER_INDEX_ROW
        index_ranges = pairwise(lengths_to_offsets(lengths)[offsets].tolist())
        for row, (start, end), (index_start, index_end) in zip(
            scores, pairwise(offsets.tolist()), index_ranges
        ):
            if start < end:
                query_ids = self._lines.take(
                    index_rows[index_start:index_end], axis=0
                ).reshape(-1)
                row += np.bincount(
                    query_ids,
                    weights[start:end].repeat(padded_sizes[start:end]),
                    self._width,
                )[: self.count]


def _index_shard(table: pa.Table, vocabulary: Vocabulary) -> Columns:
    num_docs, (doc_ids, content_hashes) = table.num_rows, table["key"].flatten()
    documents = np.zeros(num_docs, _DOCUMENT_DTYPE)
    word_hashes = []
    token_ids = []
    offset = 0
    documents["doc_id"], documents["has_id"] = (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(),
    )
    documents["content"] = content_hashes.to_numpy()
    _, first_indices, inverse = np.unique(
        documents["content"], return_index=True, return_inverse=True
    )
    originals = first_indices[inverse]
    unique_docs = np.sort(first_indices)
    for batch in batches_by_bytes(table.take(unique_docs).to_batches(), BATCH_BYTES):
        texts = Texts.of(batch["text"])
        batch_docs = unique_docs[offset : offset + batch.num_rows]
        lowercased, (encoded, token_counts) = texts.lowered(), encoder_for(
            vocabulary
        ).encode(texts)
        documents["tokens"][batch_docs], documents["words"][batch_docs] = (
            token_counts,
            lowercased.words.counts,
        )
        token_ids.append(encoded)
        word_hashes.append(lowercased.word_hashes)
        offset += batch.num_rows
    terms, term_indices = np.unique(np.concatenate(word_hashes), return_inverse=True)
    postings, term_freqs = np.unique(
        term_indices * num_docs
        + np.repeat(unique_docs, documents["words"][unique_docs]),
        return_counts=True,
    )
    term_indices, doc_indices = np.divmod(postings, num_docs)
    documents[["tokens", "words"]] = documents[["tokens", "words"]][originals]
    return {
        "size": [num_docs],
        "words": [int(documents["words"].sum())],
        "tokens": [int(documents["tokens"].sum())],
        "bytes": [table.nbytes],
        "documents": [documents.tobytes()],
        "terms": [terms.astype("<i8").tobytes()],
        "holders": [
            _pack_uints(
                np.bincount(term_indices, np.bincount(originals)[doc_indices]).astype(
                    np.int64
                )
            )
        ],
        "originals": [_pack_uints(originals)],
        "lengths": [_pack_uints(np.bincount(term_indices))],
        "places": [_pack_uints(doc_indices)],
        "counts": [_pack_uints(term_freqs)],
        "ids": [
            pa.compress(_pack_uints(np.concatenate(token_ids)), "zstd", asbytes=True)
        ],
    }


def _materialize_shards(shards: DataFrame) -> DataFrame:
    """Like ``materialize``, but with one row group per shard so that no task reads or writes several at once."""
    path = (get_shared_folder(shards.sparkSession) / f"index_{uuid.uuid4().hex}").path
    shards.write.option("parquet.block.row.count.limit", 1).parquet(path)
    return shards.sparkSession.read.schema(shards.schema).parquet(path)


def _load_encoded_documents(shard: pa.Table) -> EncodedDocuments:
    """Deserialize a shard's token ids. Duplicate texts share the ids of their first occurrence."""
    (row,) = shard.to_pylist()
    documents = np.frombuffer(row["documents"], _DOCUMENT_DTYPE)
    originals = _unpack_uints(row["originals"])
    return EncodedDocuments(
        doc_ids=pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
        ids=_unpack_uints(
            pa.input_stream(pa.py_buffer(row["ids"]), compression="zstd").read()
        ),
        starts=lengths_to_offsets(
            documents["tokens"] * (originals == np.arange(len(originals)))
        )[originals],
        lengths=documents["tokens"],
    )


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialize values in the narrowest unsigned dtype that fits, followed by one byte for its width."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack_uints(packed: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(packed)[:-1], f"<u{packed[-1]}")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_offsets: dict[int, int]
) -> Iterator[_Shard]:
    for row in _iter_rows(batches):
        yield _Shard(
            shard_offsets[row["shard"]] + np.arange(row["size"]),
            np.frombuffer(row["documents"], _DOCUMENT_DTYPE),
            np.frombuffer(row["terms"], "<i8"),
            *(
                _unpack_uints(row[name])
                for name in ("originals", "lengths", "places", "counts")
            ),
        )


def _iter_arrays(
    batches: Iterable[pa.RecordBatch], column: str, dtype: np.dtype | str
) -> Iterator[np.ndarray]:
    """Iterate over the values of a binary column as zero-copy NumPy arrays."""
    return (
        np.frombuffer(value.as_buffer(), dtype)
        for batch in batches
        for value in batch[column]
    )


def _read_matches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    buffer = bytearray()
    for row in _iter_rows(batches):
        buffer += row["matches"]
    return np.frombuffer(buffer, _MATCH_DTYPE)


def _find(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_values`` and whether it is present."""
    indices = np.searchsorted(sorted_values, values)
    return indices, (
        sorted_values.take(indices, mode="clip") == values
        if len(sorted_values)
        else np.zeros(len(values), bool)
    )


def _compute_doc_frequencies(shards: DataFrame) -> DataFrame:
    """Compute document frequencies (``holders``) for ``terms`` in multiple documents, packed thousands per row."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_rows(batches):
            yield {
                "term": np.frombuffer(row["terms"], "<i8"),
                "holders": _unpack_uints(row["holders"]),
            }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            terms, doc_freqs = (
                column.to_numpy().astype("<i8")
                for column in batch.sort_by("term").columns
            )
            yield {"terms": [terms.tobytes()], "holders": [doc_freqs.tobytes()]}

    shard_freqs = map_batches(
        shards.select("terms", "holders"), unpack, "term bigint, holders bigint"
    )
    corpus_freqs = (
        shard_freqs.groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    return materialize_narrow(
        map_batches(corpus_freqs, pack, "terms binary, holders binary")
    )


def _read_doc_frequencies(
    batches: Iterable[pa.RecordBatch], terms: np.ndarray
) -> Iterator[Columns]:
    for row in _iter_rows(batches):
        term_indices, is_queried = _find(terms, np.frombuffer(row["terms"], "<i8"))
        doc_freqs = np.frombuffer(row["holders"], "<i8")[is_queried]
        yield {
            "at": [term_indices[is_queried].astype("<i4").tobytes()],
            "holders": [doc_freqs.tobytes()],
        }


def _read_terms(
    batches: Iterable[pa.RecordBatch], request: tuple[np.ndarray, dict[int, int]]
) -> Iterator[Columns]:
    doc_numbers, shard_offsets = request
    for shard in _iter_shards(batches, shard_offsets):
        is_requested = np.isin(shard.numbers, doc_numbers)
        if is_requested.any():
            originals, should_read = shard.originals[is_requested], np.zeros(
                len(is_requested), bool
            )
            should_read[originals] = True
            postings = np.flatnonzero(should_read.take(shard.places))
            terms = shard.terms[
                lengths_to_offsets(shard.lengths).searchsorted(postings, "right") - 1
            ]
            order = np.argsort(shard.places[postings], kind="stable")
            starts, ends = (
                shard.places[postings[order]].searchsorted(originals, side)
                for side in ("left", "right")
            )
            doc_terms = [
                terms[order[start:end]].tobytes() for start, end in zip(starts, ends)
            ]
            yield {"number": shard.numbers[is_requested], "terms": doc_terms}


def _search_shards(
    batches: Iterable[pa.RecordBatch], block: _QueryBlock
) -> Iterator[Columns]:
    """Yield the top-k matches across one task's shards, partitioned by query."""
    # Free the tokenizer that the worker cached during indexing; it uses more memory than the search itself.
    encoder_for.cache_clear()
    is_used = np.unpackbits(block.used_bits).view(bool)
    top_k = _TopKCandidates(block.salts, block.depth)
    query_index = _QueryTermIndex(block)
    excluding_queries, excluded_hashes = block.avoided[
        np.argsort(block.avoided[:, 1])
    ].T.copy()
    for shard in _iter_shards(batches, block.firsts):
        doc_indices = np.flatnonzero(~is_used[shard.numbers])
        if not len(doc_indices):
            continue
        doc_indices = doc_indices[
            np.argsort(shard.originals[doc_indices], kind="stable")
        ]
        candidates = shard.candidates(doc_indices)
        for batch_slice, scores in shard.scores(block, query_index, doc_indices):
            rows, exclusion_indices = _equi_join_indices(
                candidates["content"][batch_slice], excluded_hashes
            )
            scores[rows, excluding_queries[exclusion_indices]] = EXCLUDED_SCORE
            top_k.offer(candidates[batch_slice], scores)
    for partition_id, matches in top_k.in_parts(block.parts):
        yield {"part": [partition_id], "matches": [matches.tobytes()]}


def _equi_join_indices(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``values`` and ``sorted_values`` of every pair of equal elements."""
    starts, ends = (
        sorted_values.searchsorted(values, side) for side in ("left", "right")
    )
    return np.repeat(np.arange(len(values)), ends - starts), concat_ranges(
        starts, ends - starts
    )


class _TopKCandidates:
    """The running top ``depth`` candidates for each query.

    An entry holds only a query id, a score and a candidate index; each candidate is stored once for all queries.
    Entries outside the top k are pruned once the pending buffer outgrows the total top-k capacity.
    """

    def __init__(self, salts: np.ndarray, depth: int) -> None:
        self._salts, self._depth = salts, depth
        # The score and tie-breaker of each query's current k-th best candidate.
        self._floors = np.full(len(salts), -np.inf)
        self._last_lots = np.zeros(len(salts), np.int64)
        self._candidates = []
        self._contenders = []
        self._known = 0
        self._pending = 0

    def offer(self, candidates: np.ndarray, scores: np.ndarray) -> None:
        """Add a batch of candidates, with one row of query scores per candidate."""
        cells = np.flatnonzero(scores >= self._floors)
        (candidate_indices, query_ids), scores = np.divmod(
            cells.astype(np.int32), len(self._salts)
        ), scores.take(cells)
        wins_ties = (
            self._salts[query_ids] ^ candidates["lot"][candidate_indices]
            <= self._last_lots[query_ids]
        )
        qualifies = wins_ties | (scores > self._floors[query_ids])
        self._contenders.append(
            (
                query_ids[qualifies],
                scores[qualifies],
                candidate_indices[qualifies] + self._known,
            )
        )
        self._candidates.append(candidates)
        self._known += len(candidates)
        self._pending += len(candidates) + np.count_nonzero(qualifies)
        if self._pending > self._depth * len(self._salts):
            self._drop_overtaken()

    def in_parts(self, num_partitions: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the top-k candidates as matches, partitioned by query."""
        if not self._known:
            return
        self._drop_overtaken()
        (candidates,), ((query_ids, scores, candidate_indices),) = (
            self._candidates,
            self._contenders,
        )
        partition_ids = query_ids % num_partitions
        for partition_id in range(min(num_partitions, len(self._salts))):
            indices = np.flatnonzero(partition_ids == partition_id)
            matches = np.empty(len(indices), _MATCH_DTYPE)
            matches[list(_CANDIDATE_DTYPE.names)] = candidates.take(
                candidate_indices[indices]
            )
            matches["query"], matches["score"] = query_ids[indices], scores[indices]
            matches["lot"] ^= self._salts[query_ids[indices]]
            yield partition_id, matches

    def _drop_overtaken(self) -> None:
        query_ids, scores, candidate_indices = map(
            np.concatenate, zip(*self._contenders)
        )
        candidates, self._contenders = np.concatenate(self._candidates), []

        def get_tie_breakers(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                self._salts[query_ids[indices]]
                ^ candidates["lot"][candidate_indices[indices]],
                candidates["number"][candidate_indices[indices]],
            )

        top_k, kth = _select_top_k(query_ids, scores, get_tie_breakers, self._depth)
        self._floors[query_ids[kth]], self._last_lots[query_ids[kth]] = (
            scores[kth],
            get_tie_breakers(kth)[0],
        )
        is_referenced = np.zeros(len(candidates), bool)
        is_referenced[candidate_indices[top_k]] = True
        self._contenders = [
            (
                query_ids[top_k],
                scores[top_k],
                np.cumsum(is_referenced, dtype=np.int32)[candidate_indices[top_k]] - 1,
            )
        ]
        self._candidates, self._known, self._pending = (
            [candidates.compress(is_referenced)],
            int(is_referenced.sum()),
            0,
        )


def _select_top_k(
    query_ids: np.ndarray, scores: np.ndarray, get_tie_breakers: Callable, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top ``depth`` scores, and of its ``depth``-th score if it has that many.

    ``get_tie_breakers`` maps indices to the hashes and document numbers used to order equal scores.
    """
    sort_keys = _approximate_sort_keys(query_ids, scores)
    ordered_keys = np.sort(sort_keys)
    offsets = lengths_to_offsets(np.bincount(query_ids))
    cutoffs = ordered_keys[np.minimum(offsets[:-1] + depth, offsets[1:]) - 1]
    tie_slots = depth - (ordered_keys.searchsorted(cutoffs) - offsets[:-1])
    sort_keys -= cutoffs[query_ids]
    ties = np.flatnonzero(sort_keys == 0)
    ties = ties[
        np.lexsort((*reversed(get_tie_breakers(ties)), -scores[ties], query_ids[ties]))
    ]
    remaining_slots = tie_slots[query_ids[ties]] - (
        np.arange(len(ties)) - query_ids[ties].searchsorted(query_ids[ties])
    )
    sort_keys[ties[remaining_slots > 0]] = -1
    return np.flatnonzero(sort_keys < 0), ties[remaining_slots == 1]


def _approximate_sort_keys(query_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Build int64 keys that sort by query, then descending score. Scores equal in float32 share a key."""
    sort_keys = query_ids.astype(np.int64) << 32
    sort_keys -= (scores - EXCLUDED_SCORE).astype(np.float32).view(np.int32)
    return sort_keys


def _top_k_matches(matches: np.ndarray, depth: int) -> np.ndarray:
    """Return the top ``depth`` matches for each query, sorted by query and rank."""
    tie_breakers = matches["lot"]
    doc_numbers = matches["number"]
    top_k, _ = _select_top_k(
        matches["query"],
        matches["score"],
        lambda indices: (tie_breakers[indices], doc_numbers[indices]),
        depth,
    )
    best = matches.take(top_k)
    return best.take(
        np.lexsort((best["number"], best["lot"], -best["score"], best["query"]))
    )


def _merge_partitions(
    batches: Iterable[pa.RecordBatch], block: _QueryBlock
) -> Iterator[Columns]:
    yield {
        "part": [0],
        "matches": [_top_k_matches(_read_matches(batches), block.depth).tobytes()],
    }
