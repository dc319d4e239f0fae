"""Seeded sampling of row positions with replacement, deterministic across runs and task retries."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a population size to the sampled positions.
DrawFunction = Callable[[int], np.ndarray]

_HEX_DIGITS = 15


def hashed_position(
    seed: Column, draw_index: Column, population_size: Column
) -> Column:
    """Return a draw's sampled position: the first 60 bits of MD5('<seed>:<draw_index>') mod `population_size`."""
    digest = F.md5(F.concat(seed, F.lit(":"), draw_index.cast("string")))
    return (
        F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")
        % population_size
    )


def hashed_draws(seed: str, count: int) -> DrawFunction:
    """Return a sampler for the first `count` draws of `hashed_position`, reusing hashes across population sizes."""
    digests = (
        hashlib.md5(f"{seed}:{draw_index}".encode(), usedforsecurity=False)
        for draw_index in range(count)
    )
    hashes = np.array(
        [int(digest.hexdigest()[:_HEX_DIGITS], 16) for digest in digests],
        dtype=np.int64,
    )
    return lambda population_size: hashes % population_size


def twister_draws(seed: str, count: int) -> DrawFunction:
    """Return a sampler that reproduces `count` calls to `randrange(population_size)` on `random.Random(seed)`.

    `randrange` uses rejection sampling on values with the bit length of the population size, so
    one generated sequence can be cached for all sizes with the same bit length.
    """
    candidates_by_bits = {}

    def generate_candidates(bits: int) -> np.ndarray:
        rng = random.Random(seed)
        values = []
        min_accepted = 0
        while min_accepted < count:
            values.append(rng.getrandbits(bits))
            min_accepted += values[-1].bit_length() < bits
        return np.array(values, dtype=np.int64)

    def sample(population_size: int) -> np.ndarray:
        bits = population_size.bit_length()
        if bits not in candidates_by_bits:
            candidates_by_bits[bits] = generate_candidates(bits)
        values = candidates_by_bits[bits]
        return values[values < population_size][:count]

    return sample


def draw_count(
    sampler: DrawFunction, position: Column | str, population_size: Column | str
) -> Column:
    """Count how many times the row at `position` is sampled. A draw past the end of the population fails the job.

    Only the position and population size are sent to Python, which avoids materializing and joining the draws.
    """

    @F.arrow_udf("bigint")
    def count_draws(positions: pa.Array, population_sizes: pa.Array) -> pa.Array:
        positions = positions.to_numpy()
        population_sizes = population_sizes.to_numpy()
        counts = np.zeros(len(positions), dtype=np.int64)
        for size in np.unique(population_sizes).tolist():
            samples = np.sort(sampler(size))
            mask = population_sizes == size
            if samples.max(initial=0) >= size:
                raise IndexError(
                    f"Draw {samples.max()} is past the end of an input of {size} rows"
                )
            counts[mask] = samples.searchsorted(
                positions[mask], "right"
            ) - samples.searchsorted(positions[mask])
        return pa.array(counts)

    return count_draws(position, population_size)
