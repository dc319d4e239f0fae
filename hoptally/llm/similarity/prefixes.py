"""Prefix filtering with k-wise signatures (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes,
but that filter is not selective for frequent shingles. Shingles are therefore grouped into frequency classes,
and a signature in class k is a combination of k shingles. Sets that share no signature have at most k - 1
shingles of that class in common, so each additional one in a prefix is a guaranteed mismatch. A prefix is
extended until it guarantees more mismatches than the similarity threshold allows.
"""

from __future__ import annotations

import numpy as np

from hoptally.llm.batches import (
    RaggedArray,
    ceil_div,
    prefix_sums,
    ranges,
    run_lengths,
    run_starts,
    mix64,
)

# Shingles that occur in more sets than these thresholds are combined into pairs and triples, respectively.
CLASS_LIMITS = (32, 1024)


def prefix_signatures(
    shingles: RaggedArray,
    frequencies: np.ndarray,
    sizes: np.ndarray,
    percent: int,
    class_limits: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate signatures such that any two sets with a Jaccard similarity of `percent` or more share at least one.

    `shingles` holds each set's shingles that also occur in another set, while `sizes` counts all of its
    shingles. Returns each signature's set index, hash and reach, which is the size of the largest matching
    set for which it can be the first shared signature.
    """
    order = np.lexsort((shingles.values, frequencies, shingles.owners()))
    sorted_shingles = shingles.values[order]
    arities = 1 + np.searchsorted(class_limits, frequencies[order])
    min_overlap = ceil_div(sizes * percent, 100)
    n_unshared = sizes - shingles.counts
    max_mismatches = sizes - min_overlap

    # Each class is hashed into buckets that are combined separately, keeping the number of combinations linear.
    # Matching sets must use the same buckets, so sign each set for every log2 size the smaller of a pair can have.
    min_magnitude = _floor_log2(min_overlap)
    n_magnitudes = _floor_log2(sizes) - min_magnitude + 1
    all_set_idx = np.repeat(np.arange(len(sizes)), n_magnitudes)
    magnitudes = ranges(min_magnitude, n_magnitudes)
    n_buckets = np.maximum(
        1, (1 << magnitudes) * min(100 - percent, percent // 4) // 100
    )

    def build_signatures(
        selected: np.ndarray, arities: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        set_idx = all_set_idx[selected]
        shingle_idx = RaggedArray(
            ranges(shingles.bounds()[set_idx], shingles.counts[set_idx]),
            shingles.counts[set_idx],
        )
        values = sorted_shingles[shingle_idx.values]
        arity = arities[shingle_idx.values]
        row = shingle_idx.owners()
        bucket = (mix64(values) % n_buckets[selected][row]) * (
            len(class_limits) + 2
        ) + arity
        bucket_order = np.lexsort((bucket, row))
        bucket_rank = np.empty(len(row), np.int64)
        bucket_rank[bucket_order] = ranges(
            0, run_lengths(run_starts(row[bucket_order], bucket[bucket_order]))
        )

        is_mismatch = RaggedArray(bucket_rank >= arity - 1, shingle_idx.counts)
        mismatch_sums = prefix_sums(is_mismatch.values)
        mismatches = (
            n_unshared[set_idx][row]
            + mismatch_sums[:-1]
            - mismatch_sums[shingle_idx.bounds()[row]]
        )
        in_prefix = (is_mismatch.values & (mismatches <= max_mismatches[set_idx][row]))[
            bucket_order
        ]
        last_idx, hashes = _hash_combinations(
            values[bucket_order],
            arity[bucket_order],
            bucket_rank[bucket_order],
            np.flatnonzero(in_prefix),
        )
        last_idx = bucket_order[last_idx]
        signature_sets = set_idx[row[last_idx]]
        max_match_sizes = (sizes[signature_sets] - mismatches[last_idx]) * (
            100 + percent
        ) // percent - sizes[signature_sets]
        needs_fallback = (
            n_unshared[set_idx] + is_mismatch.sums() <= max_mismatches[set_idx]
        )
        return [
            signature_sets,
            mix64(hashes + magnitudes[selected][row[last_idx]]),
            max_match_sizes,
        ], selected[needs_fallback]

    kwise_signatures, fallback_idx = build_signatures(
        np.arange(len(all_set_idx)), arities
    )
    # Fall back to single shingles when even the full set guarantees too few mismatches. Any matching set
    # that shares no combination with it also falls back.
    fallback_signatures, _ = build_signatures(fallback_idx, np.ones_like(arities))
    return tuple(map(np.concatenate, zip(kwise_signatures, fallback_signatures)))


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _hash_combinations(
    values: np.ndarray, arity: np.ndarray, bucket_rank: np.ndarray, last_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every combination of `arity` values from one bucket that ends at a position in `last_idx`.

    `bucket_rank` is the number of values that precede each value in its bucket.
    """
    first_idx = last_idx
    hashes = values[last_idx]
    results = []
    for length in range(1, arity.max(initial=1) + 1):
        is_complete = arity[last_idx] == length
        results.append((last_idx[is_complete], hashes[is_complete]))
        n_choices = np.where(is_complete, 0, bucket_rank[first_idx])
        last_idx = np.repeat(last_idx, n_choices)
        first_idx = ranges(first_idx - n_choices, n_choices)
        hashes = mix64(np.repeat(hashes, n_choices)) + values[first_idx]
    return tuple(map(np.concatenate, zip(*results)))
