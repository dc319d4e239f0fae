"""All texts, invalid token ID sequences and small vocabularies in this file are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, decoders, models
from tokenizers.pre_tokenizers import ByteLevel

from hoptally.llm.batches import RaggedArray
from hoptally.llm.byte_bpe import (
    MAX_TEXT_LENGTH,
    decode_tokens,
    build_rank_encoder,
    token_bytes,
)
from hoptally.llm.vocabularies import tokenizer_path

TEXT_FRAGMENTS = [
    *" \t\r\n\x00\x1c\x85\xa0\u2028\u3000'.1\xe9\u0301\u4e2d\U0001f600",
    "'s",
    "'LL",
    "the",
    "aaa",
]


@pytest.fixture(scope="module")
def tokenizer(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


@pytest.fixture(scope="module")
def tokens(tokenizer):
    return token_bytes(tokenizer)


@pytest.fixture(scope="module")
def encoder(tokens):
    return build_rank_encoder(tokens)


def build_small_tokenizer(words, merges, add_prefix_space=False, use_regex=True):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*sorted(ByteLevel.alphabet()), *words])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = ByteLevel(
        add_prefix_space=add_prefix_space, use_regex=use_regex
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


@settings(deadline=None)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS) | strategies.text()).map(
        "".join
    )
)
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, text):
    text = text.replace("<|", "< |")
    assert encoder.encode_ordinary(text) == tokenizer.encode(text).ids


def test_encoder_matches_tokenizer_on_unicode_character_classes(tokenizer, encoder):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    ]
    for start in range(0, len(characters), 256):
        text = "".join(
            f"a{character}'s " for character in characters[start : start + 256]
        )
        assert encoder.encode_ordinary(text) == tokenizer.encode(text).ids


def test_encodes_whitespace_only_text_at_max_length(tokenizer, encoder):
    assert (
        encoder.encode_ordinary(" " * MAX_TEXT_LENGTH)
        == tokenizer.encode(" " * MAX_TEXT_LENGTH).ids
    )


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.integers(0, 255)
        | strategies.integers(0, 50256)
        | strategies.just(50256)
    )
)
def test_decoding_matches_tokenizer_for_arbitrary_ids(tokenizer, tokens, ids):
    id_sequences = RaggedArray.of(pa.array([[], ids], pa.list_(pa.int32())))
    assert decode_tokens(tokens, id_sequences).to_pylist() == [
        "",
        tokenizer.decode(ids),
    ]


def test_token_bytes_returns_none_for_unsupported_tokenizers():
    merges = [("a", "b"), ("b", "c")]
    assert (
        token_bytes(build_small_tokenizer(["ab", "bc", "abc"], [*merges, ("ab", "c")]))[
            -1
        ].as_py()
        == b"abc"
    )
    unsupported = [
        build_small_tokenizer(["bc", "ab"], merges),
        build_small_tokenizer(["ab", "bc", "abc"], merges),
        build_small_tokenizer(["ab", "bc", "abc"], [*merges, ("a", "bc")]),
        build_small_tokenizer(["ab", "bc"], merges, add_prefix_space=True),
        build_small_tokenizer(["ab", "bc"], merges, use_regex=False),
        Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")),
    ]
    assert [token_bytes(candidate) for candidate in unsupported] == [None] * len(
        unsupported
    )
