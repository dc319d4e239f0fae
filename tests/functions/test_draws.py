import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoptally.functions.draws import hashed_draws, hashed_position, twister_draws


@pytest.mark.parametrize("seed", ["42", "", "straße"])
def test_twister_draws_match_python_random(seed):
    sampler = twister_draws(seed, 300)
    for population_size in (1, 2, 3, 255, 256, 257, 50_000, 2**32, 2**40 + 1):
        rng = random.Random(seed)
        assert sampler(population_size).tolist() == [
            rng.randint(0, population_size - 1) for _ in range(300)
        ]


def test_hashed_draws_match_column_expression(spark):
    positions = spark.range(200).select(
        hashed_position(F.lit("sé:ed"), F.col("id"), F.lit(977))
    )
    assert hashed_draws("sé:ed", 200)(977).tolist() == [
        row[0] for row in positions.collect()
    ]


def test_hashed_draws_are_uniform_and_depend_on_seed():
    counts = np.bincount(hashed_draws("42", 10_000)(10))
    assert counts.min() > 900 and counts.max() < 1100
    assert (
        hashed_draws("42", 20)(1000).tolist() != hashed_draws("43", 20)(1000).tolist()
    )
