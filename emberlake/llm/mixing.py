"""Mix sources to target weights by balanced sampling, using the cube method of Deville and Tillé (2004).

A source sampled at a rate of 1.4 contributes every document once, plus a second copy with probability
0.4. Independent sampling would miss the target by many long documents. The cube method instead runs a
random walk on the inclusion probabilities, preserving the expected word and document counts, until all
but two are 0 or 1. Blocks are sampled in parallel, and their undecided units are merged for the next round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.documents import KEY_SCHEMA, select_keyed_rows, select_keyed_texts
from emberlake.llm.tasks import Columns, to_columns, map_groups, map_texts
from emberlake.operators.joins import lookup
from emberlake.operators.ranking import with_rank
from emberlake.storage.scratch import materialize, materialize_narrow

BLOCK_UNITS = 2048

# Word and document counts are balanced, so the flight phase leaves at most this many units undecided.
_NUM_CONSTRAINTS = 2
_ROUNDING_ERROR = 1e-9
_ORIGIN_SCHEMA = "origin struct<source: string>"
_UNIT_SCHEMA = f"{KEY_SCHEMA}, {_ORIGIN_SCHEMA}, size bigint, rows bigint, blocks bigint, chance double"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's number of ``copies`` in the mix, and ``taken``: ``copies`` times its ``size`` in words.

    ``weights`` has ``source`` and ``weight`` columns. ``budget`` times the total word count is allocated
    to sources by weight. Each ``target`` is capped at ``max_epochs`` times the ``source_size``, and the
    excess is redistributed. Each source's sampled word count is within half a document of its target.
    The result is deterministic for the same rows and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources with no weight or no words contribute nothing.
    Null or empty text has size 0. Rows with the same ID, text and source are sampled as one unit
    with their combined size. Null IDs are preserved, and other columns are ignored.
    """
    doc_sizes, units = _sample_copy_counts(docs, weights, budget, max_epochs, seed)
    return lookup(doc_sizes, units, "key").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "origin.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from ``plan_mix``, preserving all columns."""
    _, units = _sample_copy_counts(docs, weights, budget, max_epochs, seed)
    sampled = lookup(
        select_keyed_rows(docs, ["source"]),
        units.filter("copies > 0").select("key", "copies"),
        "key",
    )
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = with_rank(sources, [F.asc_nulls_last("source")], "rank")
    pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, pattern)))[pattern_index].alias("weight")
    )


def run_flight_phase(
    probs: np.ndarray,
    row_counts: np.ndarray,
    words: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round all but at most two inclusion probabilities to 0 or 1, preserving their expectations and both totals.

    For any three units, the cross product of their row and word counts is a direction that preserves
    both totals. Each triple moves randomly forward or backward along it until a probability reaches 0 or 1.
    """
    probs = probs.copy()
    while (
        len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > _NUM_CONSTRAINTS
    ):
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        direction = np.cross(row_counts[triples], words[triples])
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(row_counts[triples[is_collinear]], [0, 0, 1])
        current = probs[triples]
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - np.rint(updated)) < _ROUNDING_ERROR,
            np.rint(updated),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, row_counts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Round the remaining probabilities to minimize word count error, breaking ties by document count error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    rounded = probs.copy()

    def compute_error(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = outcome - probs[undecided]
        return abs(delta @ words[undecided]), abs(delta @ row_counts[undecided])

    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=compute_error)
    return rounded


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count per row, and the ``copies``, source size and target per key."""
    texts = select_keyed_texts(docs, ["source"]).select(
        "key", "text", F.struct("source").alias("origin")
    )
    doc_sizes = materialize(
        map_texts(
            texts,
            lambda batch, _: {"size": batch.words.counts},
            f"{KEY_SCHEMA}, {_ORIGIN_SCHEMA}, size bigint",
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    units = lookup(
        doc_sizes.groupBy("key", "origin", "size").agg(F.count("*").alias("rows")),
        sources,
        "origin",
    ).select(
        "key",
        "origin",
        "size",
        "rows",
        F.ceil(F.col("documents") / BLOCK_UNITS).alias("blocks"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
    )
    copies = (F.floor("rate") + F.col("chance")).cast("int").alias("copies")
    return doc_sizes, lookup(
        _run_balanced_sampling(units, seed), sources, "origin"
    ).select("key", "source_size", "target", copies)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and ``rate`` by water-filling: raise words per unit weight up to the budget."""
    origin = F.struct(F.col("source").cast("string").alias("source")).alias("origin")
    sources = materialize_narrow(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(
            weights.groupBy(origin).agg(F.max("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        remaining_budget = budget * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, max_words))
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if (
            next_level is None
            or next_level < level
            or math.isclose(next_level, level, rel_tol=1e-14)
        ):
            break
        level = next_level
    target = F.least(weight * level, max_words)
    return sources.withColumns(
        {"target": target, "rate": F.zeroifnull(F.try_divide(target, "source_size"))}
    )


def _run_balanced_sampling(units: DataFrame, seed: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1. Each level reduces the number of blocks by a factor of about 1,000."""
    is_decided = F.col("chance").isin(0.0, 1.0)
    decided = None
    for level in count():
        hashed = units.withColumn("lot", F.xxhash64(F.lit(seed), F.lit(level), "key"))
        blocks = hashed.withColumn("block", F.pmod("lot", "blocks"))
        sampled = materialize_narrow(
            map_groups(blocks, ["origin", "block"], _sample_block, _UNIT_SCHEMA)
        )
        decided = (
            sampled.filter(is_decided)
            if decided is None
            else decided.union(sampled.filter(is_decided))
        )
        units = sampled.filter(~is_decided).withColumn(
            "blocks", F.ceil(F.col("blocks") * _NUM_CONSTRAINTS / BLOCK_UNITS)
        )
        if units.isEmpty():
            return decided


def _sample_block(block: pa.Table) -> Columns:
    # Group long documents together first, so that mostly short ones remain for the landing phase.
    block = block.sort_by([("size", "descending"), ("lot", "ascending")])
    row_counts = block["rows"].to_numpy().astype(float)
    words = row_counts * block["size"].to_numpy()
    probs = run_flight_phase(
        block["chance"].to_numpy(),
        row_counts,
        words,
        np.random.default_rng(abs(block["lot"][0].as_py())),
    )
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, row_counts, words)
    return {**to_columns(block), "chance": np.abs(probs)}
