"""Compute shingle document frequencies, shuffling shingles as packed arrays instead of individual rows.

A shingle set is identified by its `digest` and `size`, so duplicate texts count once across all partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.llm.batches import (
    RaggedArray,
    byte_lengths,
    hash_words,
    to_list_array,
    run_lengths,
    run_starts,
    mix64,
    shingle_sets,
    slice_by_size,
)
from hoptally.llm.frames import Fields, apply_text_kernel, sanitize_text, store
from hoptally.operators.partitioning import task_count

# Number of shingles a task counts at a time, and maximum number of hot shingles to broadcast (16 bytes each).
SHINGLES_PER_BUCKET = 1 << 21
MAX_HOT_SHINGLES = 1 << 20

# A shingle is hot if it occurs in at least this many distinct sets within one slice of texts.
_HOT_SLICE_THRESHOLD = 4
_SUMMARY_SCHEMA = (
    "digest BIGINT, size BIGINT, hot ARRAY<STRUCT<shingle: BIGINT, sets: BIGINT>>"
)
# Packed row fields: per posting (before and after counting) and per set (digest, size and number of postings).
_DEALT = ("shingles",)
_COUNTED = ("shingles", "counts")
_PER_SET = ("digests", "sizes", "lengths")


def summarize_sets(texts: DataFrame, width: int) -> DataFrame:
    """Materialize the shingle set `digest` and `size` for each `doc, text` row, plus partial `hot` shingle counts."""
    summary = apply_text_kernel(
        partial(_summarize_batch, width=width), _SUMMARY_SCHEMA, "text"
    )
    return store(
        texts.select("doc", summary.alias("summary")).select("doc", "summary.*"),
        "shingle-summaries",
    )


def find_high_overlap_sets(
    texts: DataFrame, summaries: DataFrame, width: int, percent: int
) -> DataFrame:
    """Find the sets that share at least `percent` of their shingles with other sets.

    Returns `digest, size`, the shared `shingles` and their `frequencies`. Shingles are hash-partitioned into
    buckets and counted exactly, then shared shingles are repartitioned by set. Hot shingles are salted across all
    buckets and use approximate frequencies from `summaries`, which is sufficient for ordering them.
    """
    spark = texts.sparkSession
    hot_counts = (
        summaries.select(F.inline("hot"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
    )
    hottest = (
        hot_counts.orderBy(F.desc("sets"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    hot = spark.sparkContext.broadcast(
        pd.Series(hottest["sets"].to_numpy(), hottest["shingle"].to_numpy())
    )
    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    buckets = max(task_count(spark), ceil(total_shingles / SHINGLES_PER_BUCKET))

    def map_and_shuffle(
        df: DataFrame, map_fn: Callable, fields: Sequence[str]
    ) -> DataFrame:
        packed_schema = ", ".join(
            ["bucket INT", *(f"{name} BINARY" for name in (*fields, *_PER_SET))]
        )
        bucketed = df.mapInArrow(
            partial(map_fn, hot=hot, buckets=buckets), packed_schema
        )
        return bucketed.repartitionById(
            min(buckets, 4 * task_count(spark)), "bucket"
        ).sortWithinPartitions("bucket")

    by_shingle = map_and_shuffle(
        texts.select(sanitize_text("text").alias("text")),
        partial(_bucket_shingles, width=width),
        _DEALT,
    )
    by_set = map_and_shuffle(by_shingle, _count, _COUNTED)
    output_schema = (
        "digest BIGINT, size BIGINT, shingles ARRAY<BIGINT>, frequencies ARRAY<INT>"
    )
    return by_set.mapInArrow(
        partial(_gather_shared_shingles, percent=percent), output_schema
    )


def _summarize_batch(texts: pa.Array, width: int) -> Fields:
    sets = shingle_sets(hash_words(texts), width)
    digests = sets.sums()
    is_first = ~pd.Index(digests).duplicated()
    shingles, set_counts = np.unique(
        sets.values[np.repeat(is_first, sets.counts)], return_counts=True
    )
    is_hot = set_counts >= _HOT_SLICE_THRESHOLD
    hot_counts = pa.StructArray.from_arrays(
        [shingles[is_hot], set_counts[is_hot]], ["shingle", "sets"]
    )
    list_lengths = len(hot_counts) * (np.arange(len(texts)) == 0)
    return {
        "digest": digests,
        "size": sets.counts,
        "hot": to_list_array(hot_counts, list_lengths),
    }


def _bucket_shingles(
    batches: Iterable[pa.RecordBatch], width: int, hot: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    seen: set[tuple[int, int]] = set()
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in slice_by_size(byte_lengths(batch["text"]))
    ):
        sets = shingle_sets(hash_words(texts), width)
        digests = sets.sums()
        is_new = np.zeros(len(texts), bool)
        for i, set_key in enumerate(zip(digests.tolist(), sets.counts.tolist())):
            is_new[i] = set_key not in seen
            seen.add(set_key)
        new_sets = sets.where(np.repeat(is_new, sets.counts))
        set_indices = new_sets.owners()
        salt = np.where(
            hot.value.index.get_indexer(new_sets.values) >= 0, digests[set_indices], 0
        )
        yield _pack_postings(
            {"shingles": new_sets.values},
            digests[set_indices],
            sets.counts[set_indices],
            new_sets.values + salt,
            buckets,
        )


def _count(
    batches: Iterable[pa.RecordBatch], hot: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    def compute_frequencies(sorted_shingles: np.ndarray) -> np.ndarray:
        starts = run_starts(sorted_shingles)
        lengths = run_lengths(starts)
        hot_indices = hot.value.index.get_indexer(sorted_shingles[starts])
        counts = lengths.astype(np.int32)
        counts[hot_indices >= 0] = hot.value.to_numpy()[
            hot_indices[hot_indices >= 0]
        ].clip(max=np.iinfo(np.int32).max)
        return np.repeat(counts, lengths)

    for shingles, digests, sizes in _unpack_postings(batches, _DEALT):
        # Most shingles occur only once. Filter them out before the slower sort that deduplicates sets.
        rows = np.argsort(shingles)
        rows = rows[compute_frequencies(shingles[rows]) > 1]
        rows = rows[np.lexsort((sizes[rows], digests[rows], shingles[rows]))]
        rows = rows[run_starts(shingles[rows], digests[rows], sizes[rows])]
        counts = compute_frequencies(shingles[rows])
        by_set = np.flatnonzero(counts > 1)
        by_set = by_set[np.argsort(digests[rows[by_set]])]
        rows = rows[by_set]
        yield _pack_postings(
            {"shingles": shingles[rows], "counts": counts[by_set]},
            digests[rows],
            sizes[rows],
            None,
            buckets,
        )


def _gather_shared_shingles(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for shingles, counts, digests, sizes in _unpack_postings(batches, _COUNTED):
        rows = np.lexsort((sizes, digests))
        starts = run_starts(digests[rows], sizes[rows])
        shared_counts = run_lengths(starts)
        set_sizes = sizes[rows[starts]].astype(np.int64)
        columns = {
            "digest": digests[rows[starts]],
            "size": set_sizes,
            "shingles": RaggedArray(shingles[rows], shared_counts).to_arrow(),
            "frequencies": RaggedArray(
                counts[rows].astype(np.int32), shared_counts
            ).to_arrow(),
        }
        yield pa.record_batch(columns).filter(
            100 * shared_counts >= percent * set_sizes
        )


def _pack_postings(
    postings: dict[str, np.ndarray],
    digests: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray | None,
    buckets: int,
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, hashing on `keys`, or on `digests` if `keys` is None.

    Integers are stored as byte planes so that shuffle compression reduces small values to their significant bytes.
    """
    bucket = (mix64(digests if keys is None else keys) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    digests = digests[order]
    sizes = sizes[order]
    bucket_starts = run_starts(bucket)
    set_starts = run_starts(bucket, digests, sizes)
    fields = {
        name: RaggedArray(values[order], run_lengths(bucket_starts))
        for name, values in postings.items()
    }
    for name, values in zip(
        _PER_SET, (digests[set_starts], sizes[set_starts], run_lengths(set_starts))
    ):
        fields[name] = RaggedArray(values, run_lengths(bucket_starts[set_starts]))
    packed = {"bucket": pa.array(bucket[bucket_starts], pa.int32())}
    for name, field in fields.items():
        planes = [
            part.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
            for part in field.lists()
        ]
        packed[name] = pa.array(planes, pa.binary())
    return pa.record_batch(packed)


def _unpack_postings(
    batches: Iterable[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each bucket, yield the `fields` of its postings along with each posting's set digest and size."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(["bucket", *fields, *_PER_SET]).columns)
    )
    for _, bucket_rows in groupby(rows, lambda row: row[0].as_py()):
        buffers = [bytearray() for _ in (*fields, *_PER_SET)]
        for _, *packed in bucket_rows:
            for buffer, planes in zip(buffers, packed):
                buffer += (
                    np.frombuffer(planes.as_buffer(), np.uint8)
                    .reshape(8, -1)
                    .T.tobytes()
                )
        *postings, digests, sizes, lengths = (
            np.frombuffer(buffer, np.int64) for buffer in buffers
        )
        yield *postings, np.repeat(digests, lengths), np.repeat(
            sizes.astype(np.int32), lengths
        )
