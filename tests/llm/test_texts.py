"""Tests for the batch kernels against a Python reference, using generated texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm.tasks import batches_by_bytes
from emberlake.llm.texts import Texts, reduce_sliding_windows
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é語\t\n\x00\x1c", max_size=60) | st.text("a", max_size=45),
    max_size=8,
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_splits_words_and_hashes_match_only_for_equal_words(texts):
    batch = Texts.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert [
        batch.data[start:end].tobytes().decode() for start, end in zip(*batch.words[:2])
    ] == words
    assert batch.words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, batch.word_hashes)))
        == len(set(words))
        == len(set(batch.word_hashes))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 13))
def test_reduces_sliding_windows_of_any_width(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.int64)
    assert reduce_sliding_windows(array, width, np.minimum).tolist() == list(
        map(min, windows)
    )
    hashes = reduce_sliding_windows(array, width)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_batching_by_bytes_is_independent_of_input_batch_boundaries():
    texts = ["x" * size for size in (10, 3000, 400, 400, 400, 0, 900, 5)]
    for split_index in range(len(texts)):
        input_batches = [
            pa.record_batch({"text": pa.array(part, pa.string())})
            for part in (texts[:split_index], texts[split_index:])
        ]
        assert [batch.num_rows for batch in batches_by_bytes(input_batches, 1000)] == [
            2,
            3,
            2,
            1,
        ]
