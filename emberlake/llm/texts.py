"""Vectorized helpers for finding and hashing words and lines in batches of UTF-8 encoded text.

A word is a maximal run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Spans up to this length are hashed in vectorized eight-byte chunks; longer ones are hashed individually.
_SHORT_SPAN_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Spans(NamedTuple):
    """Sorted half-open intervals. The spans of text ``i`` are the slice ``bounds[i] : bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` spans that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous buffer; text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> Spans:
        return find_runs(~is_white_space(self.data), self.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.words.starts, self.words.ends)

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data | is_capital(self.data) * np.uint8(0x20), self.offsets)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_capital(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask``, splitting them at each offset."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any interval. Intervals may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive bounds."""
    return np.diff(lengths_to_offsets(values)[bounds])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's bytes that is stable across batches and processes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_chunks = uint64_windows[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    hashes = combine(lengths, first_chunks)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = uint64_windows[starts[pending] + offset] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = combine(hashes[pending], chunks)
        pending = pending[remaining_bytes > 8]
    view = memoryview(padded)
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes.view(np.uint64)[pending] = [
        xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_spans
    ]
    return hashes


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit integers into a 64-bit hash."""
    mixed = first.view(np.uint64) * _GOLDEN
    mixed += second.view(np.uint64)
    for multiplier in (_FIRST, _SECOND):
        mixed ^= mixed >> np.uint64(29)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def reduce_sliding_windows(
    values: np.ndarray, width: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, to a hash by default, in ``log2(width)`` passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values
