"""Word jobs that read a directory of input tables and write output to scratch space."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from hoptally.operators.partitioning import repartition_small_scan
from hoptally.operators.sampling import sample_rows
from hoptally.operators.sketches import approx_frequent_values
from hoptally.plans.words import counts, sampled, themes
from hoptally.plans.words.lines import build_corpus_sequences, number_lines
from hoptally.sources.scratch import scratch_folder
from hoptally.sources.tables import load_table


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "corpus_lines")


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus's 20 most frequent words in a seeded sample of 10,000 lines."""
    return sampled.rank_sampled_words(
        _load_lines(spark, data_dir), scratch_folder(spark, "top-words")
    )


def sampled_top_words_twister_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `sampled_top_words` with the Mersenne Twister, to reproduce results from Python's `random`."""
    return sampled.rank_sampled_words(
        _load_lines(spark, data_dir),
        scratch_folder(spark, "top-words"),
        generator="twister",
    )


def sampled_top_words_many_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words sampled from the same text for each of the seeds '1' to '100'."""
    return sampled.rank_words_for_seeds(
        _load_lines(spark, data_dir), [str(seed) for seed in range(1, 101)]
    )


def sample_vs_full_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each corpus's sampled ranking with its exact top 20 words."""
    return sampled.compare_sample_with_full(_load_lines(spark, data_dir))


def sample_lines_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample with replacement, with exactly one draw per five input lines."""
    sampled_lines = sample_rows(
        _load_lines(spark, data_dir), "line_id", [sampled.DEFAULT_SEED], Fraction(1, 5)
    )
    return sampled_lines.selectExpr("draw_no", "position AS line_no", "line_id", "line")


def number_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each corpus's lines, up to its first empty line."""
    return number_lines(_load_lines(spark, data_dir)).select(
        "corpus_id", "line_no", "line_id", "line"
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into case-folded words, removing stop words."""
    return counts.tokenize(repartition_small_scan(_load_lines(spark, data_dir)))


def word_frequencies_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, write it as text and return the ranking."""
    return counts.rank_vocabulary(
        repartition_small_scan(_load_lines(spark, data_dir)),
        scratch_folder(spark, "vocabulary"),
    )


def top_words_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus's exact top 20 words, counted up to its first empty line."""
    return counts.top_words_with_share(
        build_corpus_sequences(_load_lines(spark, data_dir)).rows()
    )


def document_top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words per language, counted over full documents."""
    return counts.top_words_by_language(
        repartition_small_scan(load_table(spark, data_dir, "documents"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the total word count, with error within 0.02% of that total."""
    return approx_frequent_values(
        counts.explode_words(repartition_small_scan(_load_lines(spark, data_dir))),
        "word",
        share=0.001,
        error=0.0002,
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per corpus and across all corpora."""
    return counts.estimate_vocabulary_sizes(
        repartition_small_scan(_load_lines(spark, data_dir))
    )


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus's topic distribution, with the top words for each topic."""
    return themes.fit_topic_model(_load_lines(spark, data_dir))
