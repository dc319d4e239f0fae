"""Vectorized building blocks for the work that tasks do on batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Working arrays take some tens of times the size of the text, so batches are worked off in slices.
SLICE_BYTES = 1 << 21

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class RaggedArray(NamedTuple):
    """Lists of numbers laid end to end in `values`, with the length of each in `counts`."""

    values: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(lists: pa.ListArray) -> RaggedArray:
        counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return RaggedArray(lists.flatten().to_numpy(zero_copy_only=False), counts)

    def bounds(self) -> np.ndarray:
        return prefix_sums(self.counts)

    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.bounds().tolist())
        )

    def sums(self) -> np.ndarray:
        return np.diff(prefix_sums(self.values)[self.bounds()])

    def where(self, keep: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[keep], RaggedArray(keep, self.counts).sums())

    def distinct(self) -> RaggedArray:
        """Each list in ascending order, without repeats."""
        ordered = RaggedArray(self.values.copy(), self.counts)
        for values in ordered.lists():
            values.sort()
        return ordered.where(run_starts(ordered.values, self.owners()))

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(pa.array(self.values), self.counts)


def to_list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(prefix_sums(counts), pa.int32()), values)


def ceil_div(numbers: np.ndarray, divisor: int) -> np.ndarray:
    return -(-numbers // divisor)


def prefix_sums(numbers: np.ndarray) -> np.ndarray:
    """The sum before each number, followed by the total."""
    sums = np.zeros(len(numbers) + 1, np.int64)
    np.cumsum(numbers, out=sums[1:])
    return sums


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges with these starts and lengths, one range after the other."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Mark the first position, and each one where a key differs from the position before."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_lengths(starts: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(starts), append=len(starts))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto others that look random."""
    bits = numbers.astype(np.uint64) + _GOLDEN
    bits = (bits ^ (bits >> np.uint64(30))) * _MIX_1
    bits = (bits ^ (bits >> np.uint64(27))) * _MIX_2
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Cut rows into runs whose `sizes` add up to `limit`, give or take a row."""
    starts = np.flatnonzero(run_starts(prefix_sums(sizes)[:-1] // limit)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw)).view(np.int64)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Each text's runs of anything but ASCII white space, as indexes into the distinct words."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    codes = RaggedArray(coded.indices.to_numpy(), pieces.value_lengths().to_numpy())
    return (
        codes.where((byte_lengths(coded.dictionary) > 0)[codes.values]),
        coded.dictionary,
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """A 64-bit hash for each word of each text, with A-Z in lower case."""
    codes, vocabulary = split_words(pc.ascii_lower(texts))
    return RaggedArray(hash_strings(vocabulary)[codes.values], codes.counts)


def hash_windows(words: RaggedArray, width: int) -> RaggedArray:
    """A 64-bit hash for each run of `width` hashed words. A shorter list has none."""
    total = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(total, np.uint64)
    for offset in range(width):
        hashes *= _MIX_1
        hashes += words.values[offset : offset + total].view(np.uint64)
    counts = np.maximum(words.counts - width + 1, 0)
    return RaggedArray(mix64(hashes[ranges(words.bounds()[:-1], counts)]), counts)


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Each list's distinct runs of `width` words. Fewer words, unless none, make one shingle together."""
    counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded = RaggedArray(np.zeros(counts.sum(), np.int64), counts)
    padded.values[ranges(padded.bounds()[:-1], words.counts)] = words.values
    return hash_windows(padded, width).distinct()
