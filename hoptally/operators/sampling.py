"""Seeded, exact-size sampling with replacement from a whole table.

Only ids are numbered and joined to the sampled positions. The other columns are fetched afterwards,
so a small sample of a large table does not shuffle that table's text columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import string_array
from hoptally.functions.draws import hashed_position
from hoptally.operators.numbering import number_rows
from hoptally.operators.partitioning import fits_broadcast, task_count
from hoptally.sources.scratch import materialize


def sample_positions(
    df: DataFrame, seeds: Sequence[str], sample_size: int | Fraction
) -> DataFrame:
    """Return one `seed, draw_no, position` row per draw. `sample_size` is per seed: a count or a fraction of `df`."""
    spark = df.sparkSession
    seeds = sorted(set(seeds))
    population_size = df.count()
    draws_per_seed = (
        ceil(sample_size * population_size)
        if isinstance(sample_size, Fraction)
        else sample_size
    )
    draw_ids_df = spark.range(
        draws_per_seed * len(seeds) if population_size else 0,
        numPartitions=task_count(spark),
    )
    seed = F.get(string_array(seeds), F.expr(f"int(id % {len(seeds)})"))
    return draw_ids_df.select(
        seed.alias("seed"), F.expr(f"id div {len(seeds)} AS draw_no")
    ).withColumn(
        "position",
        hashed_position(F.col("seed"), F.col("draw_no"), F.lit(population_size)),
    )


def sample_rows(
    df: DataFrame, id_column: str, seeds: Sequence[str], sample_size: int | Fraction
) -> DataFrame:
    """Join `sample_positions` to the rows at those positions in id order. A row may be sampled more than once."""
    numbered_df = number_rows(df.select(id_column), [], id_column, "position")
    return fetch_sampled_rows(
        df,
        numbered_df.join(sample_positions(df, seeds, sample_size), "position"),
        [id_column],
    )


def fetch_sampled_rows(
    df: DataFrame, sampled_keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Join sampled keys back to their full rows. If the keys can be broadcast, `df` is scanned but not shuffled."""
    if fits_broadcast(df):
        return df.join(sampled_keys_df, keys)
    sampled_keys_df = materialize(sampled_keys_df, "drawn-ids")
    if fits_broadcast(sampled_keys_df.select(*keys)) and not fits_broadcast(
        sampled_keys_df
    ):
        df = df.join(sampled_keys_df, keys, "left_semi")
    return df.join(sampled_keys_df, keys)
