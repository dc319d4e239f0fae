"""Plain byte-level BPE for jobs that need only ids, without the offsets and token strings that `tokenizers` builds."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hoptally.llm.batches import RaggedArray, to_list_array

# Maximum characters per input to an encoder from `build_rank_encoder`. Its regex fails on a run of a million spaces.
MAX_TEXT_LENGTH = 1 << 18

# The regex that the `ByteLevel` pre-tokenizer uses to split text.
_PRE_TOKEN_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points starting at U+0100.
_ALPHABET = frozenset(ByteLevel.alphabet())
_UNPRINTABLE = dict(
    enumerate((byte for byte in range(256) if chr(byte) not in _ALPHABET), 0x100)
)


def token_bytes(tokenizer: Tokenizer) -> pa.Array | None:
    """Return the bytes for each token id (empty for special tokens), or None if they don't fully define `tokenizer`."""
    config = json.loads(tokenizer.to_str())
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = [
        "" if i in added_tokens else tokenizer.id_to_token(i) or ""
        for i in range(tokenizer.get_vocab_size())
    ]
    if not (
        _is_plain_byte_bpe(config)
        and _merges_follow_ids(tokenizer, tokens, config["model"]["merges"])
    ):
        return None
    return pa.array(
        [token.translate(_UNPRINTABLE).encode("latin-1") for token in tokens],
        pa.binary(),
    )


def build_rank_encoder(tokens: pa.Array) -> Encoding:
    """Build a tiktoken encoder that matches the source tokenizer's ids on text without special tokens."""
    ranks = {
        token: token_id for token_id, token in enumerate(tokens.to_pylist()) if token
    }
    return Encoding(
        "byte_bpe", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def decode_tokens(tokens: pa.Array, ids: RaggedArray) -> pa.Array:
    """Decode each list of `ids` to text, replacing invalid UTF-8 bytes."""
    joined = pc.binary_join(to_list_array(tokens.take(ids.values), ids.counts), b"")
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    if (model["type"], pre_tokenizer.get("type"), decoder.get("type")) != (
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ):
        return False
    unsupported = [
        model[name]
        for name in (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
    ]
    unsupported += [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    return (
        pre_tokenizer["use_regex"]
        and not any(unsupported)
        and all(token["special"] for token in config["added_tokens"])
    )


def _merges_follow_ids(
    tokenizer: Tokenizer, tokens: list[str], merges: list[list[str]]
) -> bool:
    """Check whether merging any adjacent pair that forms a token, lowest id first, is equivalent to `merges`."""
    merged_tokens = [token for token in tokens if len(token) > 1]
    return (
        {token for token in tokens if len(token) == 1} == _ALPHABET
        and merged_tokens == ["".join(pair) for pair in merges]
        and all(
            [subword.value for subword in tokenizer.model.tokenize(token)] == [token]
            for token in merged_tokens
        )
    )
