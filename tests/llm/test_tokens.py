"""Tests that token counts and IDs match the tokenizer libraries' encoding of unsplit texts."""

from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from emberlake.llm import tokens
from emberlake.llm.queries import COUNTING_TOKENIZER, token_counts, tokenizer_file
from emberlake.llm.texts import Texts
from emberlake.llm.tokens import Encoder, Vocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import assert_rows, get_physical_plan

FRAGMENTS = [
    *"  \n\n\t\r\u00a0\u2003\u3000\u0085▁aZ7.'é語🙂\u0301Σ",
    "'s",
    "word",
    "<s>",
    "<|endoftext|>",
]
FRAGMENTS += ["    "]


def expected_token_counts(rows):
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(COUNTING_TOKENIZER)
    )
    return [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
@pytest.mark.parametrize(
    "limits", [{}, {"BATCH_BYTES": 37, "CACHE_SLOTS": 16, "CACHE_IDS": 64}]
)
def test_splitting_and_caching_preserve_token_ids(name, limits, monkeypatch):
    vocabulary = Vocabulary.read(tokenizer_file(name))
    rng = Random(1)
    assert b" " in vocabulary.separators
    for limit, value in limits.items():
        monkeypatch.setattr(tokens, limit, value)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ] + ["語" * 300]
    encode, _ = vocabulary.load()
    encoder = Encoder(encode, vocabulary.separators)
    expected = encode(texts)
    ids, counts = encoder.encode(Texts.of(pa.array(texts)))
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]
    assert (
        counts.tolist()
        == encoder.count(Texts.of(pa.array(texts))).tolist()
        == list(map(len, expected))
    )


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    encode, _ = Vocabulary.read(tokenizer_file("word_bpe_49k.json")).load()
    text = " ".join(f"word{i}" for i in range(2000))
    tokenizer_inputs = []

    def spy_encode(texts):
        tokenizer_inputs.extend(texts)
        return encode(texts)

    ids, _ = Encoder(spy_encode, b" ").encode(Texts.of(pa.array([text])))
    assert [ids.tolist()] == encode([text])
    assert len(tokenizer_inputs) < 100


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_encodes_texts_containing_segment_delimiter(name):
    vocabulary = Vocabulary.read(tokenizer_file(name))
    rng = Random(2)
    words = [*(f"word{i}" for i in range(1000)), "~", "~~", "x~", "\uff5e", "\uff5ex"]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(50)]
    encode, _ = vocabulary.load()

    def normalize_and_encode(texts):
        return encode([text.replace("\uff5e", "~") for text in texts])

    ids, counts = Encoder(normalize_and_encode, vocabulary.separators).encode(
        Texts.of(pa.array(texts))
    )
    assert ids.tolist() == [
        token_id for token_ids in normalize_and_encode(texts) for token_id in token_ids
    ]
    assert counts.tolist() == list(map(len, normalize_and_encode(texts)))


def test_excludes_separators_that_occur_inside_a_token(tmp_path):
    # Synthetic vocabulary in which "x y" is a single token.
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "x", "y", " ", "\n", "x ", "x y"])
    }
    Tokenizer(models.BPE(token_to_id, [("x", " "), ("x ", "y")])).save(
        str(tmp_path / "spanning.json")
    )
    assert Vocabulary.read(tmp_path / "spanning.json").separators == b"\n"


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, rows):
    assert_rows(
        count_tokens(documents(spark, rows), tokenizer_file(COUNTING_TOKENIZER)),
        expected_token_counts(rows),
    )


def test_query_counts_sample_tokens_without_shuffle(spark, sample_dir):
    result_df = token_counts(spark, sample_dir)
    expected = expected_token_counts(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(result_df, [(*row, row[2] > 4096) for row in expected])
    assert "Exchange" not in get_physical_plan(result_df)
