"""Exact token counts, computed map-side with a two-tier lookup of pre-token lengths.

A tokenizer encodes each pre-token (roughly a word with its leading space) independently, so a text's count is
the sum over its pre-tokens. Frequent pre-tokens are looked up in a broadcast hash table; the rest go through a
per-worker cache and are encoded on a miss. Texts are never exploded into pre-tokens for a join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat
from math import ceil
from pathlib import Path
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hoptally.llm.batches import (
    RaggedArray,
    byte_lengths,
    hash_strings,
    to_list_array,
    prefix_sums,
    slice_by_size,
)
from hoptally.llm.frames import (
    Fields,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from hoptally.llm.vocabularies import broadcast_tokenizer, worker_tokenizer

# Maximum number of pre-tokens in the lookup table (36 bytes each) and in each worker's cache.
TABLE_ENTRIES = 1 << 18
CACHE_ENTRIES = 1 << 19

_MAX_CACHED_LENGTH = 64
_MIN_COUNT_PER_TASK = 3
_MERGE_FAN_IN = 64
_SUMMARY_SCHEMA = "pre_tokens ARRAY<STRING>, counts ARRAY<BIGINT>"

# Character class of each UTF-8 byte. Lead bytes C2 and E1 to E3 are ambiguous: they may start non-ASCII whitespace.
_SPACE, _ALPHANUMERIC, _PUNCTUATION, _SOLID, _UNSURE = range(5)
_BYTE_KIND_PATTERN = re.compile(
    rb"(\s)|([A-Za-z0-9])|([!-~])|([\x80-\xc1\xc3-\xe0\xe4-\xff])|()"
)
_BYTE_KINDS = np.array(
    [_BYTE_KIND_PATTERN.match(bytes([byte])).lastindex - 1 for byte in range(256)],
    np.uint8,
)


class LengthTable(NamedTuple):
    """Hash table of token counts, keyed by 64-bit pre-token hash. Slot collisions keep the most frequent pre-token."""

    hashes: np.ndarray
    lengths: np.ndarray


def build_length_table(
    docs: DataFrame,
    tokenizer_file: str,
    entries: int = TABLE_ENTRIES,
    text_column: str = "text",
) -> LengthTable:
    """Build a lookup table of token counts for up to `entries` of the most frequent pre-tokens.

    Each task reduces its texts to a bounded frequency summary, and the summaries are tree-aggregated. The table
    is only an optimization, so one built from another corpus with the same tokenizer gives the same counts.
    """
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    summarize = partial(
        _summarize_texts, added_tokens=_added_tokens(tokenizer_file), entries=entries
    )
    summaries = docs.select(sanitize_text(text_column).alias("text")).mapInArrow(
        summarize, _SUMMARY_SCHEMA
    )
    merge = partial(_merge_summaries, entries=entries)
    num_partitions = summaries.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = ceil(num_partitions / _MERGE_FAN_IN)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge, _SUMMARY_SCHEMA
        )
    encoded = summaries.mapInArrow(
        partial(_encode_summary, shared=shared), "hash BIGINT, length BIGINT"
    ).toArrow()

    num_slots = 4 * max(len(encoded), 1)
    table = LengthTable(np.zeros(num_slots, np.int64), np.zeros(num_slots, np.uint8))
    hashes = encoded["hash"].to_numpy()
    lengths = encoded["length"].to_numpy()
    slots, first_idx = np.unique(hashes % num_slots, return_index=True)
    table.hashes[slots], table.lengths[slots] = hashes[first_idx], lengths[first_idx]
    return table


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table: LengthTable | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, matching the tokenizer library's count without BOS or EOS tokens.

    Special tokens inside a text follow the library's default handling. Null or empty texts have no tokens.
    Rows are counted independently, so duplicate rows get equal results. If `table` is omitted, it is built from
    `docs`. Pre-token boundaries are only known for byte-level BPE; other tokenizers encode each text whole.
    """
    table = table or build_length_table(docs, tokenizer_file, text_column=text_column)
    shared = broadcast_tokenizer(
        docs.sparkSession, tokenizer_file, cache={}, **table._asdict()
    )
    kernel = partial(_count, added_tokens=_added_tokens(tokenizer_file), shared=shared)
    return with_struct_fields(
        docs, apply_text_kernel(kernel, "n_bytes BIGINT, n_tokens BIGINT", text_column)
    )


def _added_tokens(tokenizer_file: str) -> list[bytes] | None:
    """Return the added tokens, which must not be split, or None if pre-splitting is unsafe for this tokenizer."""
    if not tokenizer_file.endswith(".json"):
        return None
    spec = json.loads(Path(tokenizer_file).read_bytes())
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in added
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or spec["normalizer"]
        or is_context_sensitive
    ):
        return None
    return [token["content"].encode() for token in added]


def split_pre_tokens(
    texts: pa.Array, added_tokens: list[bytes] | None
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at pre-token boundaries and return the flattened pieces and the number of pieces per text.

    Splits only where byte-level BPE is guaranteed to: before the last whitespace of a run, and between an ASCII
    letter or digit and punctuation. A piece that still contains several pre-tokens is treated as one entry.
    """
    if added_tokens is None:
        return texts, np.ones(len(texts), np.int64)
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = prefix_sums(byte_lengths(texts))
    kinds = _BYTE_KINDS[np.frombuffer(data, np.uint8)]
    is_non_space = np.append((kinds != _SPACE) & (kinds != _UNSURE), False)
    is_non_space[text_offsets] = False
    is_boundary = np.append((kinds == _SPACE) & is_non_space[1:], False)
    is_boundary[1:-1] |= (kinds[:-1] == _ALPHANUMERIC) & (kinds[1:] == _PUNCTUATION)
    for token in added_tokens:
        pos = -1
        while (pos := data.find(token, pos + 1)) >= 0:
            is_boundary[max(pos - 1, 0) : pos + len(token)] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.diff(np.searchsorted(offsets, text_offsets))


def _count(
    texts: pa.Array, added_tokens: list[bytes] | None, shared: Broadcast
) -> Fields:
    pieces, counts = split_pre_tokens(texts, added_tokens)
    encoded = pieces.dictionary_encode()
    lengths = _look_up_lengths(encoded.dictionary, shared.value)
    return {
        "n_bytes": byte_lengths(texts),
        "n_tokens": RaggedArray(lengths[encoded.indices.to_numpy()], counts).sums(),
    }


def _look_up_lengths(pre_tokens: pa.Array, shared: SimpleNamespace) -> np.ndarray:
    hashes = hash_strings(pre_tokens)
    slots = hashes % len(shared.hashes)
    lengths = shared.lengths[slots].astype(np.int64)

    table_misses = np.flatnonzero(shared.hashes[slots] != hashes)
    lengths[table_misses] = list(
        map(shared.cache.get, hashes[table_misses].tolist(), repeat(-1))
    )

    cache_misses = table_misses[lengths[table_misses] < 0]
    lengths[cache_misses] = _encoded_lengths(pre_tokens.take(cache_misses), shared)
    if len(shared.cache) > CACHE_ENTRIES:
        shared.cache.clear()
    shared.cache.update(
        zip(hashes[cache_misses].tolist(), lengths[cache_misses].tolist())
    )
    return lengths


def _encoded_lengths(pieces: pa.Array, shared: SimpleNamespace) -> list[int]:
    tokenizer = worker_tokenizer(shared)
    is_json = shared.suffix == ".json"
    encode = (
        partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        if is_json
        else tokenizer.encode
    )
    return [
        len(ids)
        for rows in slice_by_size(byte_lengths(pieces), 1 << 15)
        for ids in encode(pieces[rows].to_pylist())
    ]


def _summarize_texts(
    batches: Iterable[pa.RecordBatch], added_tokens: list[bytes] | None, entries: int
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[tuple[pa.Array, pa.Array]]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_by_size(byte_lengths(batch["text"]))
        ):
            counts = pc.value_counts(split_pre_tokens(texts, added_tokens)[0])
            yield counts.filter(
                byte_lengths(counts.field("values")) <= _MAX_CACHED_LENGTH
            ).flatten()

    return _summary(iter_partial_counts(), entries, _MIN_COUNT_PER_TASK)


def _merge_summaries(
    batches: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    rows = (zip(batch["pre_tokens"], batch["counts"]) for batch in batches)
    return _summary(
        ((pieces.values, counts.values) for batch in rows for pieces, counts in batch),
        entries,
        1,
    )


def _summary(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], entries: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts into one row, most frequent first, evicting the rarest entries when the buffer is full."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("piece", use_threads=False)
            .aggregate([("n", "sum")])
        )
        sums = sums.rename_columns({"n_sum": "n"})
        return sums.take(np.argsort(-sums["n"].to_numpy())[:entries])

    buffer = []
    for pieces, counts in partial_counts:
        buffer.append(pa.table({"piece": pieces, "n": counts}))
        if sum(map(len, buffer)) > 3 * entries:
            buffer = [merge_top_k(buffer)]
    if buffer:
        top_k = merge_top_k(buffer).filter(pc.field("n") >= min_count)
        yield pa.record_batch(
            [to_list_array(c.combine_chunks(), [len(top_k)]) for c in top_k.columns],
            ["pre_tokens", "counts"],
        )


def _encode_summary(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for pieces in (batch["pre_tokens"].flatten() for batch in batches):
        lengths = pa.array(_encoded_lengths(pieces, shared.value), pa.int64())
        yield pa.record_batch({"hash": hash_strings(pieces), "length": lengths})
