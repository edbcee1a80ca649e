"""Build word shingle sets for documents and find the shingles shared between documents.

Shingles are compared by 64-bit hashes (tokens), and whole sets by 128-bit fingerprints.
Tokens are pre-aggregated on the map side and shuffled as packed arrays, so a token that appears in
every document costs only one entry per sender (the source batch or partition).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.documents import KEY_SCHEMA
from emberlake.llm.tasks import (
    Columns,
    to_columns,
    flat,
    to_list_array,
    map_cogroups,
    map_groups,
    map_texts,
    partition_count,
    scatter,
)
from emberlake.llm.texts import (
    Texts,
    lengths_to_offsets,
    reduce_sliding_windows,
    run_starts,
)

TOKENS_PER_PARTITION = 1 << 20

# A batch of this size has fewer than 65,535 rows, so a set's position in it fits in 16 bits.
_SCATTER_BATCH_BYTES = 4_000_000
_NO_POSITION = -1

# Only a limited fraction of a set's tokens can be missing from a match. Sampling this multiple of that
# fraction of the hash range is enough to show that nearly every unmatched set exceeds the limit.
_SCREENING_MARGIN = 1.75


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of tokens a set must share with any matching set."""
        return -(-self.percent * sizes // 100)

    def least_overlap_between(
        self, left_sizes: np.ndarray | int, right_sizes: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the minimum number of tokens two sets of the given sizes must share to match."""
        return -(-self.percent * (left_sizes + right_sizes) // (100 + self.percent))


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens, ignoring ASCII case. Texts under ``width`` words yield one shingle."""
    lowered = texts.lowered()
    word_hashes = lowered.word_hashes
    bounds = lowered.words.bounds.tolist()
    shingles = reduce_sliding_windows(word_hashes, width)
    sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= width:
            tokens = np.sort(shingles[start : end - width + 1])
            sets.append(tokens[run_starts(tokens)])
        else:
            # Hashes only distinguish windows of equal width, so add the width for short texts.
            sets.append(
                reduce_sliding_windows(word_hashes[start:end], end - start)
                + (end - start)
            )
    return sets


def describe_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``key``, ``n_shingles`` and shingle set ``fingerprint`` of each row."""

    def describe_batch(batch: Texts, _: pa.Table) -> Columns:
        sets = shingle_sets(batch, similarity.shingle_words)
        return {
            "n_shingles": list(map(len, sets)),
            "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
        }

    return map_texts(
        texts, describe_batch, f"{KEY_SCHEMA}, n_shingles bigint, fingerprint binary"
    )


def find_isolated_sets(
    texts: DataFrame, similarity: Similarity, total_tokens: int
) -> DataFrame:
    """Return the ``fingerprint`` of sets that have too many unshared tokens to match any other row.

    Only tokens in a fixed slice of the hash range are sampled, and only 32 of their bits are compared.
    This can miss an isolated set, which costs extra comparisons, but never gives a false positive. Each
    batch emits its tokens with their sets' positions; positions of tokens seen once are regrouped by batch.
    """
    share = min(1.0, _SCREENING_MARGIN * max(100 - similarity.percent, 5) / 100)
    parts = partition_count(
        texts.sparkSession, share * total_tokens, TOKENS_PER_PARTITION
    )
    positions_schema = "sender bigint, places array<smallint>, roster array<struct<fingerprint: binary, may_miss: bigint>>"
    scatter_batch = partial(_scatter_tokens, similarity, share, parts)
    scattered_df = map_texts(
        texts,
        scatter_batch,
        f"part bigint, tokens array<int>, {positions_schema}",
        _SCATTER_BATCH_BYTES,
    )
    return map_groups(
        map_groups(scattered_df, ["part"], _filter_unshared_tokens, positions_schema),
        ["sender"],
        _select_isolated_fingerprints,
        "fingerprint binary",
    )


def rank_shared_tokens(
    texts: DataFrame, similarity: Similarity, total_tokens: int
) -> DataFrame:
    """Return the set ``size`` and shared ``tokens``, rarest first, of each ``node`` that could have a match.

    ``signature`` is a weighted MinHash that down-weights a set's rarest tokens, so near-duplicates
    usually share it regardless of how each was edited. Sets of very different sizes never do.
    """
    parts = partition_count(texts.sparkSession, total_tokens, TOKENS_PER_PARTITION)

    def shingle_batch(batch: Texts, _: pa.Table) -> Columns:
        return {"tokens": shingle_sets(batch, similarity.shingle_words)}

    def scatter_partial_counts(block: pa.Table) -> Columns:
        tokens, doc_freqs = np.unique(
            flat(_deduplicate_by_node(block)["tokens"]), return_counts=True
        )
        senders = np.full(len(tokens), block["part"][0].as_py())
        return scatter(
            tokens % parts, tokens=tokens, holders=doc_freqs, senders=senders
        )

    sets_df = map_texts(
        texts, shingle_batch, "node bigint, tokens array<bigint>", once_per_key=True
    )
    sets_df = sets_df.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts)))
    counts_schema = "part bigint, tokens array<bigint>, holders array<bigint>"
    counts_df = map_groups(
        map_groups(
            sets_df,
            ["part"],
            scatter_partial_counts,
            f"{counts_schema}, senders array<int>",
        ),
        ["part"],
        _count_shared_tokens,
        counts_schema,
    )
    ranked_schema = "node bigint, size bigint, tokens array<bigint>, signature bigint"
    return map_cogroups(
        sets_df,
        counts_df,
        ["part"],
        partial(_rank, similarity=similarity),
        ranked_schema,
    )


def _scatter_tokens(
    similarity: Similarity, share: float, parts: int, texts: Texts, _: pa.Table
) -> Columns:
    """Partition a batch's sampled tokens. One output row also lists the potentially isolated sets in ``roster``."""
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.fromiter(map(len, sets), np.int64)
    tokens = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    sampled = np.flatnonzero((tokens >> 56) + 128 < 256 * share)
    sampled = sampled[np.argsort(tokens[sampled])]
    starts = run_starts(tokens[sampled])
    tokens = tokens[sampled[starts]]
    set_ids = set_ids[sampled[starts]]
    is_unshared = np.diff(starts, append=len(sampled)) == 1

    max_missing = sizes - similarity.least_overlap(sizes)
    candidate_ids = np.flatnonzero(
        np.bincount(set_ids[is_unshared], minlength=len(sets)) > max_missing
    )
    candidates = [
        (xxhash.xxh3_128_digest(sets[set_id]), max_missing[set_id])
        for set_id in candidate_ids
    ]
    positions = np.full(len(sets), _NO_POSITION)
    positions[candidate_ids] = np.arange(len(candidate_ids))
    positions = np.where(is_unshared, positions[set_ids], _NO_POSITION).astype(np.int16)
    scattered = scatter(
        tokens % parts, tokens=(tokens >> 24).astype(np.int32), places=positions
    )
    sender = (
        xxhash.xxh3_64_intdigest(b"".join(fingerprint for fingerprint, _ in candidates))
        >> 1
    )
    num_rows = len(scattered["part"])
    candidate_lists = [
        candidates if row == sender % num_rows else None for row in range(num_rows)
    ]
    return {**scattered, "sender": [sender] * num_rows, "roster": candidate_lists}


def _filter_unshared_tokens(posted: pa.Table) -> Columns:
    """Filter the scattered rows to the positions of tokens that occur exactly once."""
    _, inverse, counts = np.unique(
        flat(posted["tokens"]), return_inverse=True, return_counts=True
    )
    positions = flat(posted["places"])
    is_unshared = (counts[inverse] == 1) & (positions != _NO_POSITION)
    bounds = lengths_to_offsets(is_unshared)[
        lengths_to_offsets(pc.list_value_length(posted["places"]).to_numpy())
    ]
    unshared = posted.select(["sender", "roster"]).append_column(
        "places", to_list_array(positions[is_unshared], bounds)
    )
    is_nonempty = (
        np.diff(bounds) + pc.list_value_length(posted["roster"]).fill_null(0).to_numpy()
        > 0
    )
    return to_columns(unshared.filter(is_nonempty))


def _select_isolated_fingerprints(replies: pa.Table) -> Columns:
    fingerprints, max_missing = pc.list_flatten(
        replies["roster"].drop_null()[:1]
    ).flatten()
    unshared_counts = np.bincount(
        flat(replies["places"]).view(np.uint16), minlength=len(max_missing)
    )[: len(max_missing)]
    return {
        "fingerprint": fingerprints.filter(unshared_counts > max_missing.to_numpy())
    }


def _count_shared_tokens(asked: pa.Table) -> Columns:
    """Sum the partial counts and return the document frequency of each shared token, partitioned by sender."""
    tokens = flat(asked["tokens"])
    _, inverse = np.unique(tokens, return_inverse=True)
    doc_freqs = np.bincount(inverse, flat(asked["holders"])).astype(np.int64)[inverse]
    is_shared = doc_freqs > 1
    return scatter(
        flat(asked["senders"])[is_shared],
        tokens=tokens[is_shared],
        holders=doc_freqs[is_shared],
    )


def _rank(block: pa.Table, answers: pa.Table, similarity: Similarity) -> Columns:
    ranked = {"node": [], "size": [], "tokens": [], "signature": []}
    if not answers.num_rows:
        return ranked
    order = np.argsort(flat(answers["tokens"]))
    block = _deduplicate_by_node(block)
    shared_tokens = flat(answers["tokens"])[order]
    shared_doc_freqs = flat(answers["holders"])[order]
    for node, node_tokens in zip(block["node"].to_pylist(), block["tokens"].to_numpy()):
        positions = np.searchsorted(shared_tokens[:-1], node_tokens)
        positions = positions[shared_tokens[positions] == node_tokens]
        if len(positions) >= similarity.least_overlap(len(node_tokens)):
            tokens = shared_tokens[positions]
            doc_freqs = shared_doc_freqs[positions]
            weighted_hashes = -np.log(
                (tokens % (1 << 52) + 0.5) / (1 << 52)
            ) / np.minimum(doc_freqs, np.median(doc_freqs))
            ranked["node"].append(node)
            ranked["size"].append(len(node_tokens))
            ranked["tokens"].append(tokens[np.argsort(doc_freqs, kind="stable")])
            ranked["signature"].append(
                tokens[np.argmin(weighted_hashes)] ^ len(node_tokens).bit_length() // 3
            )
    return ranked


def _deduplicate_by_node(table: pa.Table) -> pa.Table:
    return table.take(np.unique(table["node"].to_numpy(), return_index=True)[1])
