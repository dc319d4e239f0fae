"""Word rankings over seeded samples of lines, with replacement. A line sampled twice counts twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptally.functions.draws import hashed_draws, twister_draws
from hoptally.operators.partitioning import task_count
from hoptally.operators.sampling import sample_rows
from hoptally.plans.words.counts import (
    TOP_WORDS,
    frequency_order,
    count_words,
    top_words,
    explode_words,
)
from hoptally.plans.words.lines import build_corpus_sequences, sample_corpus_lines
from hoptally.sources.files import write_parquet
from hoptally.sources.text_files import write_lines_per_group

DEFAULT_SEED = "42"
DEFAULT_DRAWS = 10_000
GENERATORS = {"hash": hashed_draws, "twister": twister_draws}


def _count_sampled_words(sample_df: DataFrame) -> DataFrame:
    """Count each word's occurrences `n` in each corpus's sample, tokenizing each sampled line only once."""
    return (
        explode_words(sample_df, "corpus_id", "times")
        .groupBy("corpus_id", "word")
        .agg(F.sum("times").alias("n"))
    )


def rank_sampled_words(
    lines_df: DataFrame,
    destination: str,
    seed: str = DEFAULT_SEED,
    draws: int = DEFAULT_DRAWS,
    k: int = TOP_WORDS,
    generator: str = "hash",
    population: int | None = None,
) -> DataFrame:
    """Write and return the `k` most frequent words in a sample of `draws` lines from each corpus.

    The 'twister' `generator` reproduces samples drawn with Python's `random`. If set, `population`
    overrides each corpus's line count for sampling, and an out-of-range position fails the job.
    The result is written to `<destination>/ranking`. `<destination>/words` gets one text file per
    corpus containing only its words, one per line in rank order.
    """
    if draws < 1 or k < 1 or (population is not None and population < 1):
        raise ValueError(
            "The numbers of draws, of words and of lines to draw from must be at least 1"
        )
    position_fn = GENERATORS[generator](seed, draws)
    sample_df = sample_corpus_lines(
        lines_df,
        position_fn if population is None else lambda _: position_fn(population),
    )
    ranking_df = write_parquet(
        top_words(_count_sampled_words(sample_df), "corpus_id", k),
        f"{destination}/ranking",
    )
    write_lines_per_group(
        ranking_df, "corpus_id", "rank", "word", f"{destination}/words"
    )
    return ranking_df


def rank_words_for_seeds(
    lines_df: DataFrame,
    seeds: Sequence[str],
    draws: int = DEFAULT_DRAWS,
    k: int = TOP_WORDS,
) -> DataFrame:
    """Return the top `k` sampled words per seed, treating all non-empty lines as a single corpus."""
    sample_df = sample_rows(
        lines_df.where("line != ''").select("line_id", "line"), "line_id", seeds, draws
    )
    # Every seed has the same number of lines, and partitioning by seed avoids shuffling the exploded words.
    partitioned_df = sample_df.repartition(
        min(max(len(seeds), 1), 4 * task_count(lines_df.sparkSession)), "seed"
    )
    return top_words(count_words(partitioned_df, "seed"), "seed", k)


def compare_sample_with_full(
    lines_df: DataFrame,
    seed: str = DEFAULT_SEED,
    draws: int = DEFAULT_DRAWS,
    k: int = TOP_WORDS,
) -> DataFrame:
    """Return each corpus's exact top `k` words with their full and sampled counts and ranks."""
    sequences = build_corpus_sequences(lines_df)
    full_df = top_words(count_words(sequences.rows(), "corpus_id"), "corpus_id", k)
    # Each window partition holds only one sample's words, so its size does not grow with the corpus.
    sample_rank = F.row_number().over(
        Window.partitionBy("corpus_id").orderBy(*frequency_order())
    )
    sample_df = _count_sampled_words(
        sequences.sample(hashed_draws(seed, draws))
    ).withColumn("rank", sample_rank)
    full_df = full_df.selectExpr(
        "corpus_id", "word", "rank AS full_rank", "n AS full_n"
    )
    sample_df = sample_df.selectExpr(
        "corpus_id", "word", "rank AS sample_rank", "n AS sample_n"
    )
    return (
        full_df.hint("shuffle_hash")
        .join(sample_df, ["corpus_id", "word"], "left")
        .fillna({"sample_n": 0})
    )
