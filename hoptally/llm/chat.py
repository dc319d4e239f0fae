"""Encode conversations as token ids with a loss mask, using the template `<|im_start|>role\\ntext<|im_end|>\\n`.

Roles and texts are encoded separately and the reserved ids are inserted between them, so no token spans a
boundary and message content cannot inject a turn marker. Control strings inside texts are also escaped, which
keeps the decoded form unambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from types import SimpleNamespace
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hoptally.llm.batches import (
    RaggedArray,
    byte_lengths,
    to_list_array,
    prefix_sums,
    ranges,
    slice_by_size,
)
from hoptally.llm.byte_bpe import (
    MAX_TEXT_LENGTH,
    decode_tokens,
    build_rank_encoder,
    token_bytes,
)
from hoptally.llm.frames import sanitize_text, map_partition_rows
from hoptally.llm.vocabularies import broadcast_tokenizer, worker_tokenizer
from hoptally.operators.groups import ROWS_PER_WINDOW
from hoptally.operators.ordered import OrderedGroups

# The turn markers are assigned the first two ids after the tokenizer's vocabulary.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SLICE_SIZE = 1 << 18
_SEQUENCE_SCHEMA = "input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
_DECODED_SCHEMA = "turns ARRAY<STRUCT<role: STRING, text: STRING, loss_text: STRING>>, formatted STRING"


@dataclass(frozen=True)
class ChatFormat:
    """Options for chat tokenization and loss masking.

    The loss covers the texts of `trained_roles`, plus their end-of-turn markers if `train_turn_end` is set.
    `tokenizer_file` must be a lossless `tokenizers` file whose special tokens, if any, begin with `<|`.
    """

    tokenizer_file: str
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    turns_per_part: int = 256
    rows_per_window: int = ROWS_PER_WINDOW


def format_chats(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Tokenize `conv_id, turn, role, text` rows into `conv_id, part, input_ids, loss_mask`.

    Very long conversations are split into ordered parts, so no task has to hold more than one part in memory.
    All others have a single part 0. Turns are ordered by `turn`, nulls last, with ties broken by role and text.
    Null roles and texts are treated as empty, duplicate rows are kept as repeated turns, and rows with a null
    `conv_id` form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        # Wrap the id in a struct for null-safe joins, so a large null-id group is split like any other.
        F.struct("conv_id").alias("chat"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    ordered = OrderedGroups.of(
        rows,
        ["chat"],
        ["unnumbered", "turn", "role", "text", "copy"],
        prepare=lambda df: df.withColumn("copy", F.monotonically_increasing_id()),
        rows_per_window=chat_format.rows_per_window,
    )

    def group_into_parts(numbered: DataFrame) -> DataFrame:
        part = F.expr(f"(number - 1) DIV {chat_format.turns_per_part}").alias("part")
        return numbered.groupBy("chat", part).agg(
            F.collect_list(F.struct("number", "role", "text")).alias("turns")
        )

    parts = ordered.with_running_count("number", F.lit(True)).apply(group_into_parts)
    shared = _broadcast_vocabulary(turns.sparkSession, chat_format.tokenizer_file)

    @F.arrow_udf(_SEQUENCE_SCHEMA)
    def assemble(turn_lists: pa.Array) -> pa.Array:
        sizes = RaggedArray(
            byte_lengths(turn_lists.flatten().field("text")),
            turn_lists.value_lengths().to_numpy(),
        ).sums()
        return pa.concat_arrays(
            [
                _assemble_sequences(turn_lists[chunk], shared, chat_format)
                for chunk in slice_by_size(sizes, _SLICE_SIZE)
            ]
        )

    return parts.withColumn("sequence", assemble(F.sort_array("turns"))).select(
        "chat.conv_id", "part", "sequence.*"
    )


def decode_chats(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the output of `format_chats` into `conv_id, part, turns, formatted`, using only the ids and mask.

    Each turn has its `role`, its `text` and the `loss_text` selected by the mask, all unescaped. `formatted` is
    the part as the model sees it, including markers and escapes.
    """
    shared = _broadcast_vocabulary(sequences.sparkSession, tokenizer_file)

    @F.arrow_udf(_DECODED_SCHEMA)
    def decode(ids: pa.Array, masks: pa.Array) -> pa.Array:
        chunks = slice_by_size(ids.value_lengths().to_numpy(), _SLICE_SIZE)
        return pa.concat_arrays(
            [
                _decode_sequences(
                    RaggedArray.of(ids[chunk]),
                    RaggedArray.of(masks[chunk]).values,
                    shared,
                )
                for chunk in chunks
            ]
        )

    return sequences.withColumn("read", decode("input_ids", "loss_mask")).select(
        "conv_id", "part", "read.*"
    )


def digest_chats(decoded: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from `decode_chats`, to check an export against its source.

    Hashing is sequential, so a conversation's parts are streamed through a single task, one at a time.
    """
    parts = decoded.select(
        "conv_id", "part", "turns", F.length("formatted").alias("chars")
    )
    digest_fields = "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"
    schema = (
        f"conv_id {decoded.schema['conv_id'].dataType.simpleString()}, {digest_fields}"
    )
    return map_partition_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_conversations,
        schema,
    )


def escape(texts: pa.Array) -> pa.Array:
    """Escape `<|` reversibly by adding a backslash wherever zero or more backslashes separate `<` and `|`."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def _broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the tokenizer file with its reserved ids and, for plain byte-level BPE, its `tokens` as bytes."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_padding()
    all_escapable = all(
        token.content.startswith("<|")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    tokens = token_bytes(tokenizer) if all_escapable else None
    return broadcast_tokenizer(
        spark,
        tokenizer_file,
        reserved_ids=_reserved_ids(tokenizer),
        tokens=tokens,
        encoder=None,
    )


def _to_ragged_array(ids: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), np.int32),
        np.fromiter(map(len, ids), np.int64),
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    return _to_ragged_array(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )


def _encode_texts(shared: SimpleNamespace, texts: list[str]) -> RaggedArray:
    if shared.tokens is None or max(map(len, texts)) > MAX_TEXT_LENGTH:
        return _encode(worker_tokenizer(shared), texts)
    if shared.encoder is None:
        shared.encoder = build_rank_encoder(shared.tokens)
    return _to_ragged_array([shared.encoder.encode_ordinary(text) for text in texts])


def _decode_texts(shared: SimpleNamespace, ids: RaggedArray) -> pa.Array:
    if shared.tokens is None:
        return pa.array(
            worker_tokenizer(shared).decode_batch(
                [row.tolist() for row in ids.lists()]
            ),
            pa.string(),
        )
    return decode_tokens(shared.tokens, ids)


def _reserved_ids(tokenizer: Tokenizer) -> tuple[int, int, int]:
    (newline_id,) = tokenizer.encode("\n", add_special_tokens=False).ids
    return tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 1, newline_id


def _assemble_sequences(
    turn_lists: pa.ListArray, shared: Broadcast, chat_format: ChatFormat
) -> pa.StructArray:
    tokenizer = worker_tokenizer(shared.value)
    turns = turn_lists.flatten()
    turn_start_id, turn_end_id, newline_id = shared.value.reserved_ids
    role_names = turns.field("role").to_pylist()
    roles = _encode(tokenizer, [quote(role, safe="") for role in role_names])
    texts = _encode_texts(shared.value, escape(turns.field("text")).to_pylist())

    # Turn layout: start marker, role, newline, text, end marker, newline.
    lengths = RaggedArray(
        roles.counts + texts.counts + 4, turn_lists.value_lengths().to_numpy()
    )
    starts = prefix_sums(lengths.values)[:-1]
    text_starts = starts + roles.counts + 2
    text_ends = text_starts + texts.counts
    ids = np.full(lengths.values.sum(), newline_id, np.int32)
    ids[starts], ids[text_ends] = turn_start_id, turn_end_id
    ids[ranges(starts + 1, roles.counts)] = roles.values
    ids[ranges(text_starts, texts.counts)] = texts.values

    is_trained = np.array([role in chat_format.trained_roles for role in role_names])
    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[text_starts[is_trained]] += 1
    mask_deltas[text_ends[is_trained] + chat_format.train_turn_end] -= 1
    columns = {"input_ids": ids, "loss_mask": np.cumsum(mask_deltas) > 0}
    return pa.StructArray.from_arrays(
        [RaggedArray(c, lengths.sums()).to_arrow() for c in columns.values()],
        list(columns),
    )


def _decode_sequences(
    sequences: RaggedArray, loss_mask: np.ndarray, shared: Broadcast
) -> pa.StructArray:
    ids = sequences.values
    turn_start_id, turn_end_id, newline_id = shared.value.reserved_ids
    starts, ends, newlines = (
        np.flatnonzero(ids == marker)
        for marker in (turn_start_id, turn_end_id, newline_id)
    )
    role_ends = newlines[np.searchsorted(newlines, starts)]

    def decode_spans(
        span_starts: np.ndarray, span_ends: np.ndarray, mask: np.ndarray
    ) -> pa.Array:
        indices = ranges(span_starts, span_ends - span_starts)
        return _decode_texts(
            shared.value,
            RaggedArray(ids[indices], span_ends - span_starts).where(mask[indices]),
        )

    is_text = ids < turn_start_id
    roles = decode_spans(starts, role_ends, is_text)
    texts = decode_spans(role_ends + 1, ends, is_text)
    turns = {
        "role": pa.array(map(unquote, roles.to_pylist()), pa.string()),
        "text": unescape(texts),
        "loss_text": unescape(
            decode_spans(starts, np.append(starts[1:], len(ids)), is_text & loss_mask)
        ),
    }
    counts = RaggedArray(ids == turn_start_id, sequences.counts).sums()
    formatted = pc.binary_join_element_wise(
        TURN_START, roles, "\n", texts, f"{TURN_END}\n", ""
    )
    return pa.StructArray.from_arrays(
        [
            to_list_array(pa.record_batch(turns).to_struct_array(), counts),
            pc.binary_join(to_list_array(formatted, counts), ""),
        ],
        ["turns", "formatted"],
    )


def _digest_conversations(parts: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in conv_parts:
            n_turns += len(part["turns"])
            formatted_chars += part["chars"]
            for turn in part["turns"]:
                turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
                loss_hash.update(turn["loss_text"].encode())
                loss_chars += len(turn["loss_text"])
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
