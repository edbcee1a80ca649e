"""Compute token counts and token IDs that exactly match a ``tokenizers`` or ``sentencepiece`` model.

Texts are split at safe boundaries that no vocabulary token can span. This keeps the batch size in bytes
fixed regardless of text length, and lets a worker encode a repeated segment only once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.tasks import BATCH_BYTES, Columns, map_batches, map_texts
from emberlake.llm.texts import (
    Texts,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    sums,
)

# Capacity of the per-worker segment cache: at most 32 MB each for the hash table and the token ID buffer.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23

# Mid-text segments are prefixed with this word so the tokenizer does not treat them as the start of a text.
_ANCHOR = "a"

# A tokenizer's per-text overhead exceeds the cost of encoding a word, so segments are concatenated into
# runs. Each segment is followed by a delimiter that marks the end of its token IDs.
_SEGMENTS_PER_RUN = 64
_END_MARK = "~"

# Keep calls small to limit memory use: a tokenizer stores much more than the ID for each token.
_TEXTS_PER_CALL = 16

# Synthetic words and whitespace that tokenizers are known to handle differently.
_PROBE_WORDS = ("Word", "it's", "end.", "42", "é", "語", "(x);", "-", "'s", "\u0301a")
_PROBE_WHITESPACE = (" ", "  ", "\n", "\n\n", " \n ", "\r\n", "\t", " \u00a0 ")


def count_tokens(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, without adding special tokens.

    Null text is treated as empty and has no tokens. Each input row produces one output row, so null and
    duplicate IDs are preserved. Other columns are ignored. No shuffle is required.
    """
    vocabulary_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Vocabulary.read(tokenizer_file)
    )

    def count_batch(texts: Texts, _: pa.Table) -> Columns:
        return {
            "n_bytes": np.diff(texts.offsets),
            "n_tokens": encoder_for(vocabulary_broadcast.value).count(texts),
        }

    input_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    return map_texts(
        input_df, count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and the ``separators`` before which text can safely be split."""

    content: bytes
    is_json: bool
    separators: bytes = b""

    @classmethod
    def read(cls, path: str, spark: SparkSession | None = None) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file on the driver; executors do not need a copy.

        If ``spark`` is given, separators are probed on an executor, as the tokenizer never frees the memory used.
        """
        vocabulary = cls(Path(path).read_bytes(), str(path).endswith(".json"))
        return (
            _probe_separators_on_executor(vocabulary, spark)
            if spark
            else _with_safe_separators(vocabulary)
        )

    def load(
        self,
    ) -> tuple[Callable[[list[str]], list[list[int]]], Callable[[], list[str]]]:
        """Load the tokenizer and return its batch encoder and a function that decodes every vocabulary token."""
        if not self.is_json:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return (
                lambda texts: model.encode(texts, num_threads=1),
                lambda: [model.decode([token_id]) for token_id in range(len(model))],
            )
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_str(self.content.decode())
        model.no_truncation()
        model.no_padding()
        return (
            lambda texts: [
                encoding.ids
                for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
            ],
            lambda: [
                model.decode([token_id], skip_special_tokens=False)
                for token_id in range(model.get_vocab_size())
            ],
        )


class Encoder:
    """Encodes text by segment, caching the token IDs of recent segments in a fixed-size hash table."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], separators: bytes
    ) -> None:
        self._encode = encode
        self._separators = separators
        self._mark = separators[:1] + _END_MARK.encode()
        anchor_ids, delimited_ids = encode([_ANCHOR, _ANCHOR + self._mark.decode()])
        self._anchor_ids = len(anchor_ids)
        self._mark_ids = delimited_ids[len(anchor_ids) :]
        self._slots = np.zeros(
            CACHE_SLOTS, [("hash", np.int64), ("start", np.int32), ("length", np.int32)]
        )
        self._ids = np.empty(CACHE_IDS, np.int32)
        self._used = 0

    def count(self, texts: Texts) -> np.ndarray:
        """Return the token count of each text."""
        counts = np.zeros(len(texts), np.int64)
        for entries, bounds in self._batches(texts):
            counts += sums(entries["length"], bounds)
        return counts

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        ids = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for entries, bounds in self._batches(texts):
            ids.append(self._ids[concat_ranges(entries["start"], entries["length"])])
            counts += sums(entries["length"], bounds)
        return np.concatenate(ids), counts

    def _batches(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the segment cache entries and per-text segment bounds for each ``BATCH_BYTES`` of input."""
        start = 0
        for low in range(0, len(texts.data), BATCH_BYTES):
            offsets = np.append(
                start,
                self._boundaries(texts, low, min(low + BATCH_BYTES, len(texts.data))),
            )
            bounds = np.searchsorted(offsets[:-1], texts.offsets)
            is_text_start = np.zeros(len(offsets), bool)
            is_text_start[bounds[texts.offsets >= start]] = True
            yield self._find(
                texts.data[start : offsets[-1]], offsets - start, is_text_start[:-1]
            ), bounds
            start = offsets[-1]

    def _boundaries(self, texts: Texts, low: int, high: int) -> np.ndarray:
        """Return the split offsets in ``(low, high]``: text ends and separators that follow a visible character."""
        window = texts.data[max(low - 2, 0) : high + 1]
        window = np.pad(window, (max(2 - low, 0), int(high == len(texts.data))))
        is_boundary = np.zeros(high - low, bool)
        for separator in self._separators:
            is_boundary |= window[3:] == separator
        # In UTF-8, all non-ASCII whitespace and the word boundary marker U+2581 start with C2 or E1 to E3.
        is_boundary &= (
            (window[2:-1] > 0x20)
            & (window[1:-2] != 0xC2)
            & ((window[:-3] < 0xE1) | (window[:-3] > 0xE3))
        )
        is_boundary[
            texts.offsets[(texts.offsets > low) & (texts.offsets <= high)] - low - 1
        ] = True
        return np.flatnonzero(is_boundary) + low + 1

    def _find(
        self, data: np.ndarray, offsets: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return the cache entry for each segment, encoding and caching any misses."""
        if self._used + len(data) > CACHE_IDS:
            self._slots[:], self._ids, self._used = 0, np.empty(CACHE_IDS, np.int32), 0
        hashes = hash_spans(data, offsets[:-1], offsets[1:]) ^ is_text_start
        entries = self._slots.take(hashes & (CACHE_SLOTS - 1))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_indices = misses[first_indices]
        content = data.tobytes()
        segments = [
            content[start:end]
            for start, end in zip(
                offsets[new_indices].tolist(), offsets[new_indices + 1].tolist()
            )
        ]
        new_entries = np.empty(len(new_indices), self._slots.dtype)
        new_entries["hash"] = new_hashes

        # The end of a text may not be a safe boundary, so its last segment must be encoded on its own.
        is_standalone = (
            is_text_start[new_indices]
            | np.append(is_text_start[1:], True)[new_indices]
            | (not self._mark_ids)
        )
        is_standalone |= np.isin(
            new_indices,
            offsets.searchsorted(np.flatnonzero(data == ord(_END_MARK)), "right") - 1,
        )
        batched = np.flatnonzero(~is_standalone)
        is_split, starts, ends = self._encode_in_runs(
            [segments[i] for i in batched.tolist()]
        )
        (
            new_entries["start"][batched[is_split]],
            new_entries["length"][batched[is_split]],
        ) = (starts, ends - starts)
        standalone = np.append(np.flatnonzero(is_standalone), batched[~is_split])
        starts, ends = self._encode_singly(
            [segments[i] for i in standalone.tolist()],
            is_text_start[new_indices[standalone]],
        )
        new_entries["start"][standalone], new_entries["length"][standalone] = (
            starts,
            ends - starts,
        )

        self._slots[new_hashes & (CACHE_SLOTS - 1)] = new_entries
        entries[misses] = new_entries[inverse]
        return entries

    def _encode_singly(
        self, segments: list[bytes], is_text_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each segment separately and return its start and end offsets in the token ID buffer."""
        texts = [
            ("" if is_start else _ANCHOR) + segment.decode(errors="replace")
            for segment, is_start in zip(segments, is_text_start.tolist())
        ]
        offsets = [[self._used]]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            offsets.append(
                self._store(self._encode(texts[start : start + _TEXTS_PER_CALL]))[1:]
            )
        offsets = np.concatenate(offsets)
        return offsets[:-1] + np.where(is_text_start, 0, self._anchor_ids), offsets[1:]

    def _encode_in_runs(
        self, segments: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode segments in delimited runs; return a mask of those split back out, and their start and end offsets.

        A run cannot be split if a segment contains the delimiter's last token ID, for example after normalization.
        """
        runs = [
            segments[start : start + _SEGMENTS_PER_RUN]
            for start in range(0, len(segments), _SEGMENTS_PER_RUN)
        ]
        run_sizes = np.fromiter(map(len, runs), np.int64)
        base_offset = self._used
        run_id_starts, run_id_ends = self._encode_singly(
            [self._mark.join([*run, b""]) for run in runs], np.zeros(len(runs), bool)
        )
        delimiter_offsets = (
            np.flatnonzero(self._ids[base_offset : self._used] == self._mark_ids[-1:])
            + base_offset
        )
        first_delimiters = delimiter_offsets.searchsorted(run_id_starts)
        is_split = (
            delimiter_offsets.searchsorted(run_id_ends) - first_delimiters == run_sizes
        )
        ends = (
            delimiter_offsets[
                concat_ranges(first_delimiters[is_split], run_sizes[is_split])
            ]
            + 1
        )
        starts = np.roll(ends, 1)
        starts[lengths_to_offsets(run_sizes[is_split])[:-1]] = run_id_starts[is_split]
        return np.repeat(is_split, run_sizes), starts, ends - len(self._mark_ids)

    def _store(self, encoded: list[list[int]]) -> np.ndarray:
        """Append lists of token IDs to the buffer and return their offsets."""
        offsets = self._used + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1] + BATCH_BYTES)
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.int32
        )
        self._used = offsets[-1]
        return offsets


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the worker's cached encoder, which is reused across tasks."""
    encode, _ = vocabulary.load()
    return Encoder(encode, vocabulary.separators)


@lru_cache(maxsize=4)
def _with_safe_separators(vocabulary: Vocabulary) -> Vocabulary:
    """Return the vocabulary with the separators (space, newline) where splitting preserves the probe texts' IDs.

    The probes include every non-alphanumeric token, and therefore every token that spans whitespace.
    If neither separator is safe, texts are encoded without splitting.
    """
    encode, decode_vocabulary = vocabulary.load()
    non_alnum_tokens = [
        text for text in decode_vocabulary() if not text.strip().isalnum()
    ]
    probes = [
        first + sep + second + sep
        for first in _PROBE_WORDS
        for sep in _PROBE_WHITESPACE
        for second in _PROBE_WORDS
    ]
    probes += [f"{text} a {text}\n{text}" for text in non_alnum_tokens]
    texts = Texts.of(pa.array(probes))
    expected_ids = list(chain.from_iterable(encode(probes)))
    safe_separators = [
        sep
        for sep in b" \n"
        if Encoder(encode, bytes([sep])).encode(texts)[0].tolist() == expected_ids
    ]
    return Vocabulary(vocabulary.content, vocabulary.is_json, bytes(safe_separators))


@lru_cache(maxsize=4)
def _probe_separators_on_executor(
    vocabulary: Vocabulary, spark: SparkSession
) -> Vocabulary:
    def probe_separators(_: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield {"separators": [_with_safe_separators(vocabulary).separators]}

    (row,) = map_batches(
        spark.range(1, numPartitions=1), probe_separators, "separators binary"
    ).collect()
    return Vocabulary(vocabulary.content, vocabulary.is_json, bytes(row.separators))
