"""Topic modeling across corpora, based on their word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptally.operators.clustering import cluster_by_terms
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary, repartition_small_scan
from hoptally.operators.ranking import top_k
from hoptally.plans.words.counts import count_words
from hoptally.sources.scratch import materialize

# A word is overrepresented when its count is this many standard deviations above what its global rate predicts.
OVERREPRESENTATION_THRESHOLD = 2.0


def fit_topic_model(
    lines_df: DataFrame, themes: int = 8, words_per_topic: int = 10
) -> DataFrame:
    """Fit up to `themes` topics and return each corpus's `share` of each `topic`, with its `top_words`.

    Words used at the same rate in all corpora carry no topic signal, so only a corpus's excess over
    each word's global rate is used. Corpora are clustered by these excess counts, and each cluster's
    summed excess defines a topic. A corpus's own excess is then allocated to the topics that explain
    it, with shares summing to 1. A corpus too small or generic to have any excess falls back to its
    raw word counts, and one with no words in any topic gets a single row with a null topic.
    """
    counts_df = materialize(
        count_words(repartition_small_scan(lines_df), "corpus_id"), "word-counts"
    )
    excess_df = materialize(_excess_counts(counts_df), "excess-counts")
    clusters_df = materialize_summary(
        cluster_by_terms(excess_df, "corpus_id", "word", "excess", themes), "members"
    )
    topic_terms = lookup_join(excess_df, clusters_df, ["corpus_id"], "inner").groupBy(
        F.col("cluster").alias("topic"), "word"
    )
    topic_terms = materialize(
        topic_terms.agg(F.sum("excess").alias("pooled")), "themes"
    )
    # Both have one row per topic, so they are safe to broadcast.
    totals_df = F.broadcast(
        topic_terms.groupBy("topic").agg(F.sum("pooled").alias("total"))
    )
    top_words_df = F.broadcast(_top_words(topic_terms, words_per_topic))

    weight = F.col("pooled") / F.col("total")
    word_shares_df = topic_terms.join(totals_df, "topic").select(
        "topic",
        "word",
        (weight / F.sum(weight).over(Window.partitionBy("word"))).alias("claim"),
    )
    unclustered_df = lookup_join(
        counts_df, clusters_df, ["corpus_id"], "left_anti"
    ).withColumnRenamed("n", "excess")
    scores_df = (
        lookup_join(
            excess_df.unionByName(unclustered_df), word_shares_df, ["word"], "inner"
        )
        .groupBy("corpus_id", "topic")
        .agg(F.sum(F.col("excess") * F.col("claim")).alias("explained"))
    )
    share = F.col("explained") / F.sum("explained").over(
        Window.partitionBy("corpus_id")
    )
    mixtures_df = scores_df.join(top_words_df, "topic").select(
        "corpus_id", "topic", share.alias("share"), "top_words"
    )
    return (
        lines_df.select("corpus_id")
        .distinct()
        .join(mixtures_df, "corpus_id", "left")
        .fillna({"share": 1.0})
    )


def _excess_counts(counts_df: DataFrame) -> DataFrame:
    """Return each corpus's overrepresented words, with the `excess` of their counts over the threshold."""
    # Counts at or below OVERREPRESENTATION_THRESHOLD cannot have an excess, and most are that small.
    candidates_df = counts_df.where(F.col("n") > OVERREPRESENTATION_THRESHOLD)
    for key, total_col in (("corpus_id", "corpus_n"), ("word", "word_n")):
        totals_df = materialize_summary(
            counts_df.groupBy(key).agg(F.sum("n").alias(total_col)), "totals"
        )
        candidates_df = lookup_join(
            candidates_df, totals_df, [key], keys_from=counts_df
        )
    expected = F.col("corpus_n") / counts_df.agg(F.sum("n")).scalar() * F.col("word_n")
    # Add 1 as smoothing, so a rare word is not flagged merely because it had to occur in some corpus.
    excess = F.col("n") - expected - OVERREPRESENTATION_THRESHOLD * F.sqrt(expected + 1)
    return candidates_df.select("corpus_id", "word", excess.alias("excess")).where(
        "excess > 0"
    )


def _top_words(topic_terms_df: DataFrame, k: int) -> DataFrame:
    """Return each topic's `top_words` as a space-separated string in rank order."""
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    ranked_df = top_k(topic_terms_df, ["topic"], [F.desc("pooled"), "word"], k)
    return ranked_df.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
