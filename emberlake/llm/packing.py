"""Pack related documents into the same training sequence using BM25 retrieval.

Each context window is filled with the best unused matches for its seed document from the whole corpus.
Many chains of windows are built concurrently, so one pass over the index serves a batch of seeds. The
layout is planned from keys and lengths alone, then joined to the token ids stored with the index.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberlake.llm.retrieval import (
    EXCLUDED_SCORE,
    SHARD_BYTES,
    Corpus,
    EncodedDocuments,
    Query,
)
from emberlake.llm.tasks import Columns, release_free_memory
from emberlake.llm.texts import Texts, lengths_to_offsets, concat_ranges
from emberlake.llm.tokens import Vocabulary
from emberlake.storage.scratch import materialize

# More chains mean fewer passes over the index, but each chain ends with a partially filled window.
WINDOWS_PER_CHAIN = 32
MAX_CHAINS = 1 << 12

# Memory limits for one pass. A seed that does not fit, or that exhausts its matches, is queried in a later pass.
_SEED_TOKENS_PER_PASS = 1 << 23
_MATCHES_PER_PASS = 1 << 19
FIRST_DEPTH = 32

_SEGMENTS_PER_WRITE = 1 << 17
_SEGMENTS_PER_BATCH = 1 << 13

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    window: int,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens; only the last sequence may be shorter.

    A document is encoded as its token ids followed by ``end_id``. Each output row is a piece of one
    document: ``length`` of its ``doc_tokens`` ids beginning at ``start``, placed at ``offset`` in the
    sequence. ``ids`` stores them as little-endian 32-bit integers. A document that overflows a window
    is split, and its remainder seeds the next window. Once all documents are used, the partially
    filled windows are concatenated.

    A null or empty text yields only ``end_id``, and a long text spans multiple windows. Every row is
    packed, including duplicates, but identical texts share a window only when no other documents
    remain. Score ties are broken by a hash of id and text, so the result is independent of row order
    and ``shard_bytes``. Null ids are preserved, and other columns are ignored.
    """
    spark = docs.sparkSession
    corpus = Corpus(docs, Vocabulary.read(tokenizer_file, spark), shard_bytes)
    if not corpus.size:
        return spark.createDataFrame([], PIECE_SCHEMA)

    def split_segments(encoded: EncodedDocuments, segments: pa.Table) -> Columns:
        starts, sizes, chains, positions = (
            segments[name].to_numpy() for name in ("start", "length", "chain", "place")
        )
        window_counts = (positions + sizes - 1) // window - positions // window + 1
        segment_idx = np.repeat(np.arange(len(starts)), window_counts)
        windows = concat_ranges(positions // window, window_counts)
        piece_positions = np.maximum(positions[segment_idx], windows * window)
        start = starts[segment_idx] + piece_positions - positions[segment_idx]
        length = (
            np.minimum((positions + sizes)[segment_idx], (windows + 1) * window)
            - piece_positions
        )
        doc_idx = segments["document"].to_numpy()[segment_idx]
        bounds = lengths_to_offsets(length)
        # Prefill with end_id, which remains in each document's final slot after its token ids are copied in.
        packed = np.full(bounds[-1], end_id, "<u4")
        copy_lengths = np.minimum(length, encoded.lengths[doc_idx] - start)
        for dst, src, count in zip(
            bounds.tolist(),
            (encoded.starts[doc_idx] + start).tolist(),
            copy_lengths.tolist(),
        ):
            packed[dst : dst + count] = encoded.ids[src : src + count]
        return {
            "doc_id": encoded.doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": encoded.lengths[doc_idx] + 1,
            "sequence_id": (chains[segment_idx] << 32) + windows,
            "offset": piece_positions % window,
            "ids": Texts(packed.view(np.uint8), 4 * bounds).to_arrow(),
        }

    return corpus.map_ids(
        _materialize_segments(
            spark, _to_record_batches(corpus, _plan_segments(corpus, window))
        ),
        split_segments,
        PIECE_SCHEMA,
    )


class _Segment(NamedTuple):
    """A slice of document ``number``: ``length`` token ids from ``start``, at token offset ``place`` in a chain."""

    number: int
    content: int
    start: int
    length: int
    chain: int
    place: int


@dataclass
class _WindowChain:
    """A chain of windows, each seeded by the previous one. ``held`` buffers the segments of the current window."""

    number: int
    filled: int = 0
    seed: int | None = None
    seed_tokens: int = 0
    held: list[_Segment] = field(default_factory=list)
    ran_out: bool = False

    def query(self) -> Query:
        return Query(
            self.seed,
            (self.number << 40) + self.filled,
            {segment.content for segment in self.held},
        )

    def draw(
        self, matches: np.ndarray, is_used: np.ndarray, window: int
    ) -> list[_Segment]:
        """Append unused matches in order until the seed changes, and return the segments of any completed windows."""
        seen_hashes, self.ran_out = {segment.content for segment in self.held}, False
        for match in matches.compress(~is_used[matches["number"]]):
            doc_idx = int(match["number"])
            content_hash = int(match["content"])
            size = int(match["tokens"]) + 1
            if content_hash in seen_hashes and match["score"] != EXCLUDED_SCORE:
                continue
            free_slots = window - self.filled % window
            self.held.append(
                _Segment(doc_idx, content_hash, 0, size, self.number, self.filled)
            )
            is_used[doc_idx], self.filled = True, self.filled + size
            seen_hashes.add(content_hash)
            if size >= free_slots or self.seed is None:
                self.seed, self.seed_tokens = doc_idx, size
                return self._close(self.filled % window) if size >= free_slots else []
        self.ran_out = True
        return []

    def _close(self, overflow: int) -> list[_Segment]:
        """Flush the buffered segments, carrying the last ``overflow`` tokens over to the next window."""
        *flushed, last = self.held
        split_at = last.length - overflow
        self.held = [
            last._replace(start=split_at, length=overflow, place=last.place + split_at)
        ]
        if not overflow:
            self.held, self.seed, self.seed_tokens = [], None, 0
        return [*flushed, last._replace(length=split_at)]


def _plan_segments(corpus: Corpus, window: int) -> Iterator[_Segment]:
    """Yield the placement of every document, greedily choosing each seed's best unused match in the corpus."""
    n_chains = min(
        max((corpus.tokens + corpus.size) // (window * WINDOWS_PER_CHAIN), 1),
        MAX_CHAINS,
    )
    queue = deque(map(_WindowChain, range(n_chains)))
    is_used = np.zeros(corpus.size, bool)
    depth = FIRST_DEPTH
    while not is_used.all():
        chains, seed_tokens = [], 0
        while queue and seed_tokens < _SEED_TOKENS_PER_PASS:
            chains.append(queue.popleft())
            seed_tokens += chains[-1].seed_tokens
        for chain, matches in zip(
            chains, corpus.search([chain.query() for chain in chains], is_used, depth)
        ):
            yield from chain.draw(matches, is_used, window)
        if 8 * sum(chain.ran_out for chain in chains) > len(chains):
            depth = min(2 * depth, _MATCHES_PER_PASS // n_chains)
        queue.extend(chains)
        release_free_memory()

    position = 0
    for chain in queue:
        for segment in chain.held:
            yield segment._replace(chain=n_chains, place=position)
            position += segment.length


def _materialize_segments(
    spark: SparkSession, batches: Iterator[pa.RecordBatch]
) -> DataFrame:
    """Materialize segments incrementally so that they do not accumulate in driver memory."""
    chunk_dfs = []
    while chunk := list(islice(batches, _SEGMENTS_PER_WRITE // _SEGMENTS_PER_BATCH)):
        chunk_dfs.append(
            materialize(spark.createDataFrame(pa.Table.from_batches(chunk)))
        )
    return reduce(DataFrame.union, chunk_dfs)


def _to_record_batches(
    corpus: Corpus, segments: Iterator[_Segment]
) -> Iterator[pa.RecordBatch]:
    """Yield segments and their documents' storage locations as Arrow batches, which use far less memory than tuples."""
    while chunk := list(islice(segments, _SEGMENTS_PER_BATCH)):
        doc_idx, _, *placement_columns = np.array(chunk, np.int64).T
        yield pa.record_batch(
            {
                **corpus.locate(doc_idx),
                **dict(zip(_Segment._fields[2:], placement_columns)),
            }
        )
