"""Deduplicate long repeated passages using a sparse suffix array.

Every window of ``min_words`` words selects its n-gram with the smallest hash: its minimiser, called
``head`` in the code. Identical windows select the same minimiser, so only the suffixes at those positions,
one in 18 by default, need sorting. Spark buckets them by minimiser. Each task sorts its suffixes, compares
adjacent ones to find their longest common prefix, and then extends the matches to the left.

A bucket too large for one task is split into sub-buckets (``pieces``). Each is deduplicated locally and
emits a hash of every window it retains. The hashes are matched across sub-buckets, so no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.documents import KEY_SCHEMA, select_keyed_rows, select_keyed_texts
from emberlake.llm.tasks import (
    BATCH_BYTES,
    Columns,
    batches_by_bytes,
    flat,
    to_list_array,
    map_batches,
    map_groups,
    map_texts,
    partition_count,
    scatter,
)
from emberlake.llm.texts import (
    Texts,
    combine,
    coverage_mask,
    lengths_to_offsets,
    reduce_sliding_windows,
    concat_ranges,
    run_starts,
    find_runs,
    sums,
)
from emberlake.operators.joins import sparse_lookup
from emberlake.storage.scratch import materialize, materialize_narrow

# Split buckets larger than the average partition, with the threshold clamped between the first two values.
SUFFIXES_PER_BUCKET = 2048
MIN_SUFFIXES_PER_PIECE = 64
SUFFIXES_PER_PARTITION = 1 << 15

_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int, is_repeat boolean"
_REMOVAL_SCHEMA = "text binary, removed_words bigint, repeated_words bigint, removed_spans array<struct<start: int, end: int>>"
_CORPUS_ORDER = [
    ("doc_id", "ascending"),
    ("content", "ascending"),
    ("position", "ascending"),
]


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return each row's ``doc_id``, removal statistics and deduplicated ``text``.

    A word is removed if it is part of a run of ``min_words`` words that also occurs earlier, either in
    a document with a smaller id or in the same document. Words are compared exactly, ignoring the
    whitespace between them, and are removed together with their trailing whitespace. ``removed_spans``
    holds half-open ranges of word indices, and ``removed_words`` is their total length.
    ``repeated_words`` also counts the first occurrences, which are kept.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Null ids sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text count as one
    document: each produces an output row, and they are not repeats of each other. Other columns are ignored.
    """
    return _with_passages_removed(docs, min_words).select(
        "key.doc_id",
        F.zeroifnull("cut.removed_words").alias("removed_words"),
        F.zeroifnull("cut.repeated_words").alias("repeated_words"),
        F.coalesce("cut.removed_spans", F.array()).alias("removed_spans"),
        "text",
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return all columns with the text from ``find_repeated_passages``, dropping rows that lose all their words."""
    is_emptied = (F.zeroifnull("cut.removed_words") > 0) & ~F.col("text").rlike(
        r"[^\x20\x09-\x0D]"
    )
    columns = (
        F.col("text") if name.lower() == "text" else F.col("row")[name]
        for name in docs.columns
    )
    return (
        _with_passages_removed(docs, min_words)
        .filter(~is_emptied)
        .select(*columns)
        .toDF(*docs.columns)
    )


@dataclass(frozen=True)
class SuffixSampling:
    """Minimiser sampling of suffixes: every window of ``min_words`` words contains the head of a sampled suffix."""

    min_words: int

    @property
    def head_words(self) -> int:
        return max(1, self.min_words // 3)

    @property
    def reach(self) -> int:
        """Maximum number of words from the start of a window to its minimiser."""
        return self.min_words - self.head_words

    def suffixes(
        self, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimiser's hash, position, first window and last window, using word offsets in the batch."""
        heads = reduce_sliding_windows(texts.word_hashes, self.head_words)
        windows = texts.words.window_starts(self.min_words)
        # Pack the position into the low bits so that hash ties resolve to the leftmost n-gram.
        sort_keys = heads >> 32 << 32 | np.arange(len(heads))
        positions = (
            reduce_sliding_windows(sort_keys, self.reach + 1, np.minimum)[windows]
            & 0xFFFFFFFF
        )
        first_idx = run_starts(positions)
        last_idx = first_idx + np.diff(first_idx, append=len(positions)) - 1
        return (
            heads[positions[first_idx]],
            positions[first_idx],
            windows[first_idx],
            windows[last_idx],
        )


def _with_passages_removed(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``key``, ``row``, the deduplicated ``text``, and removal statistics in the ``cut`` struct."""
    if min_words < 1:
        raise ValueError("a passage needs a word")
    spans = _find_repeated_spans(select_keyed_texts(docs), SuffixSampling(min_words))
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end", "is_repeat")).alias("spans")
    )
    docs_with_spans = sparse_lookup(
        select_keyed_rows(docs), materialize_narrow(spans_by_doc), "key", "left"
    )
    affected_text = F.when(F.col("spans").isNotNull(), F.col("row.text").cast("binary"))
    # Marked as non-deterministic only to stop the optimizer from re-evaluating the UDF in a filter.
    removal = F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()(
        affected_text, "spans"
    )
    text = F.when(
        F.col("cut.removed_words") > 0, F.col("cut.text").cast("string")
    ).otherwise(F.col("row.text"))
    return docs_with_spans.withColumn("cut", removal).withColumn("text", text)


def _find_repeated_spans(texts: DataFrame, sampling: SuffixSampling) -> DataFrame:
    """Find possibly overlapping word spans that occur more than once. ``is_repeat`` flags all but the first."""

    def extract_minimisers(batch: Texts, _: pa.Table) -> Columns:
        heads, positions, _, _ = sampling.suffixes(batch)
        return {
            "heads": to_list_array(
                heads, np.searchsorted(positions, batch.words.bounds)
            )
        }

    # A suffix with a unique minimiser cannot match, so fetch words only for those with shared minimisers.
    heads = materialize(
        map_texts(texts, extract_minimisers, f"{KEY_SCHEMA}, heads array<bigint>")
    )
    heads = heads.select("key", F.explode("heads").alias("head"))
    buckets = materialize_narrow(heads.groupBy("head").count().filter("count > 1"))
    n_suffixes, max_bucket_size = (
        value or 0 for value in buckets.agg(F.sum("count"), F.max("count")).first()
    )
    parts = partition_count(texts.sparkSession, n_suffixes, SUFFIXES_PER_PARTITION)
    split_size = min(
        SUFFIXES_PER_BUCKET, max(MIN_SUFFIXES_PER_PIECE, n_suffixes // parts)
    )
    bucket = F.struct("head", F.ceil(F.col("count") / split_size).alias("pieces"))
    shared_heads = sparse_lookup(heads, buckets, "head")
    buckets_by_doc = materialize_narrow(
        shared_heads.groupBy("key").agg(F.collect_set(bucket).alias("buckets"))
    )

    schema = f"{KEY_SCHEMA}, head bigint, pieces bigint, position int, before int, words array<int>"
    fetch = partial(_fetch_suffixes, sampling)
    suffixes = map_texts(
        sparse_lookup(texts, buckets_by_doc, "key"), fetch, schema, once_per_key=True
    )
    salt = F.pmod(F.xxhash64("key", "position"), "pieces")
    partitioned = suffixes.withColumn(
        "part", (F.pmod("head", F.lit(parts)) + salt) % parts
    )
    spans = map_groups(
        partitioned,
        ["part"],
        partial(_match_suffixes, sampling),
        f"{_SPAN_SCHEMA}, windows array<bigint>",
    )
    if max_bucket_size <= split_size:
        return spans.drop("windows")

    spans = materialize(spans)
    schema = "part bigint, window array<bigint>, doc_id array<bigint>, content array<bigint>, position array<int>"
    retained_windows = map_batches(
        spans.filter("windows IS NOT NULL"), partial(_partition_windows, parts), schema
    )
    cross_partition_spans = map_groups(
        retained_windows, ["part"], partial(_match_windows, sampling), _SPAN_SCHEMA
    )
    return spans.filter("windows IS NULL").drop("windows").union(cross_partition_spans)


def _fetch_suffixes(sampling: SuffixSampling, texts: Texts, rows: pa.Table) -> Columns:
    """Extract the suffixes in the listed buckets, each with the word hashes of all windows that selected it."""
    bucket_heads, split_counts = (
        field.to_numpy() for field in pc.list_flatten(rows["buckets"]).flatten()
    )
    bucket_heads, first_idx = np.unique(bucket_heads, return_index=True)
    suffixes = sampling.suffixes(texts)
    bucket_idx = np.searchsorted(bucket_heads[:-1], suffixes[0])
    is_in_bucket = bucket_heads[bucket_idx] == suffixes[0]
    heads, positions, first_windows, last_windows = (
        values[is_in_bucket] for values in suffixes
    )
    doc_idx = np.searchsorted(texts.words.bounds, positions, "right") - 1
    lengths = last_windows - first_windows + sampling.min_words
    return {
        "key": rows["key"].take(doc_idx),
        "head": heads,
        "pieces": split_counts[first_idx[bucket_idx[is_in_bucket]]],
        "position": positions - texts.words.bounds[doc_idx],
        "before": positions - first_windows,
        "words": to_list_array(
            texts.word_hashes[concat_ranges(first_windows, lengths)].astype(np.int32),
            lengths_to_offsets(lengths),
        ),
    }


def _match_suffixes(sampling: SuffixSampling, suffixes: pa.Table) -> Columns:
    """Find repeated spans within one partition. For split buckets, also emit hashes of the retained ``windows``."""
    suffixes = _sort_and_deduplicate(suffixes)
    n_suffixes = suffixes.num_rows
    reach = sampling.reach
    width = sampling.reach + sampling.min_words
    words_before = suffixes["before"].to_numpy()
    lengths = pc.list_value_length(suffixes["words"]).to_numpy()
    # One row of context words per suffix, with the suffix starting in column ``reach``. Window c starts in column c.
    words = np.zeros((n_suffixes, width), np.int32)
    words.ravel()[
        concat_ranges(np.arange(n_suffixes) * width + reach - words_before, lengths)
    ] = flat(suffixes["words"])
    heads = suffixes["head"].to_numpy()
    right_ranks, right_lcp = _sort_and_compare(heads, words[:, reach:])
    left_ranks, left_lcp = _sort_and_compare(heads, words[:, :reach][:, ::-1])

    is_valid, is_repeat, has_duplicate = np.zeros((3, n_suffixes, reach + 1), bool)
    for n_left in range(reach + 1):
        column = reach - n_left
        n_right = sampling.min_words - n_left
        rows = np.flatnonzero(
            (n_left <= words_before) & (n_right <= lengths - words_before)
        )
        # Two suffixes share a window if every LCP between them in sort order is long enough, in both directions.
        right_group = np.cumsum(right_lcp < n_right)[right_ranks[rows]]
        left_group = np.cumsum(left_lcp < n_left)[left_ranks[rows]]
        _, first_idx, inverse, counts = np.unique(
            right_group * (n_suffixes + 1) + left_group, True, True, True
        )
        is_valid[rows, column] = True
        is_repeat[rows, column] = first_idx[inverse] != np.arange(len(rows))
        has_duplicate[rows, column] = counts[inverse] > 1

    is_first = is_valid & ~is_repeat
    needs_global_check = is_first & (suffixes["pieces"].to_numpy() > 1)[:, None]
    masks = np.concatenate([is_repeat, is_first & has_duplicate, needs_global_check])
    runs = find_runs(masks.ravel(), np.arange(len(masks) + 1) * (reach + 1))
    (mask_idx, rows), columns = np.divmod(runs.owners, n_suffixes), runs.starts % (
        reach + 1
    )
    starts = suffixes["position"].to_numpy()[rows] - reach + columns
    window_counts = runs.ends - runs.starts

    rows_to_check = np.flatnonzero(needs_global_check.any(axis=1))
    salted = combine(words[rows_to_check].astype(np.int64), heads[rows_to_check, None])
    hashes = reduce_sliding_windows(salted.T, sampling.min_words).T[
        needs_global_check[rows_to_check]
    ]
    windows = to_list_array(hashes, lengths_to_offsets(window_counts * (mask_idx == 2)))
    return {
        "key": suffixes["key"].take(rows),
        "start": starts,
        "end": starts + window_counts + sampling.min_words - 1,
        "is_repeat": mask_idx == 0,
        "windows": pc.if_else(mask_idx == 2, windows, None),
    }


def _sort_and_deduplicate(suffixes: pa.Table) -> pa.Table:
    """Sort suffixes in corpus order and drop the copies produced by duplicate input rows."""
    sort_keys = pa.table(
        [*suffixes["key"].flatten(), suffixes["position"]],
        [name for name, _ in _CORPUS_ORDER],
    )
    indexed = sort_keys.append_column("row", pa.array(np.arange(sort_keys.num_rows)))
    distinct = indexed.group_by(sort_keys.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    return suffixes.take(distinct.sort_by(_CORPUS_ORDER)["row_min"])


def _sort_and_compare(
    heads: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rank by minimiser and words, and the longest common prefix (LCP) array in rank order.

    The LCP counts the leading words shared with the previous row, and is negative where the minimisers differ.
    """
    keys = np.hstack([heads.view(np.int32).reshape(-1, 2), words])
    order = np.argsort(keys.view(f"S{keys.itemsize * keys.shape[1]}").ravel())
    is_mismatch = np.ones((len(keys), keys.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = keys[order[1:]] != keys[order[:-1]]
    return np.argsort(order), is_mismatch.argmax(axis=1) - 2


def _partition_windows(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        windows = flat(batch["windows"])
        counts = pc.list_value_length(batch["windows"]).to_numpy()
        doc_id, content_hash = (
            batch["key"].take(np.repeat(np.arange(batch.num_rows), counts)).flatten()
        )
        positions = concat_ranges(batch["start"].to_numpy(), counts)
        yield scatter(
            windows % parts,
            window=windows,
            doc_id=doc_id,
            content=content_hash,
            position=positions,
        )


def _match_windows(sampling: SuffixSampling, dealt: pa.Table) -> Columns:
    """Return the spans of windows retained by more than one sub-bucket."""
    windows = pa.table(
        {
            name: pc.list_flatten(dealt[name])
            for name in dealt.column_names
            if name != "part"
        }
    )
    _, inverse, counts = np.unique(
        windows["window"].to_numpy(), return_inverse=True, return_counts=True
    )
    windows = windows.filter(counts[inverse] > 1).sort_by(
        [("window", "ascending"), *_CORPUS_ORDER]
    )
    is_repeat = np.ones(windows.num_rows, bool)
    starts = windows["position"].to_numpy()
    is_repeat[run_starts(windows["window"].to_numpy())] = False
    key = pc.make_struct(
        windows["doc_id"], windows["content"], field_names=["doc_id", "content"]
    )
    return {
        "key": key,
        "start": starts,
        "end": starts + sampling.min_words,
        "is_repeat": is_repeat,
    }


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    batches = batches_by_bytes(
        [pa.record_batch({"text": text, "spans": spans})], BATCH_BYTES
    )
    return pa.concat_arrays(
        [
            _remove_spans_in_batch(
                Texts.of(batch["text"]), batch["spans"].combine_chunks()
            )
            for batch in batches
        ]
    )


def _remove_spans_in_batch(texts: Texts, spans: pa.Array) -> pa.Array:
    words = texts.words
    n_words = len(texts.words.starts)
    starts, ends, is_repeat = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten()
    )
    word_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts = starts + word_offsets
    ends = ends + word_offsets
    removed = find_runs(
        coverage_mask(starts[is_repeat], ends[is_repeat], n_words), words.bounds
    )

    doc_idx = removed.owners
    byte_starts = words.starts[removed.starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[removed.ends],
        texts.offsets[doc_idx + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    remaining = Texts(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(byte_ends - byte_starts)[removed.bounds],
    )

    relative_bounds = [
        (bound - words.bounds[doc_idx]).astype(np.int32)
        for bound in (removed.starts, removed.ends)
    ]
    fields = {
        "text": remaining.to_arrow().cast(pa.binary()),
        "removed_words": sums(removed.ends - removed.starts, removed.bounds),
        "repeated_words": sums(coverage_mask(starts, ends, n_words), words.bounds),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
            removed.bounds,
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
