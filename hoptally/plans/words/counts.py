"""Word counts and rankings. Words are ranked by descending count, then in code point order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptally.functions.columns import once
from hoptally.functions.text import is_stop_word, tokens, words
from hoptally.operators.ordered import OrderedGroups
from hoptally.operators.ranking import top_k
from hoptally.sources.text_files import write_lines

TOP_WORDS = 20

# 2**14 HyperLogLog registers give a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14


def frequency_order() -> list[Column]:
    return [F.desc("n"), F.asc("word")]


def explode_words(lines: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Explode `line` into one row per `word` occurrence, dropping stop words and retaining `keep_columns`."""
    return lines.select(
        *keep_columns, F.explode(tokens(F.col("line"))).alias("word")
    ).where(~is_stop_word("word"))


def count_words(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Count each word's occurrences per group as `n`."""
    return (
        explode_words(lines, *group_columns)
        .groupBy(*group_columns, "word")
        .agg(F.count("*").alias("n"))
    )


def top_words(
    word_counts: DataFrame, group_column: str, k: int = TOP_WORDS
) -> DataFrame:
    """Return the `k` most frequent words per group, with `rank` as the second column."""
    other_columns = [name for name in word_counts.columns if name != group_column]
    return top_k(word_counts, [group_column], frequency_order(), k).select(
        group_column, "rank", *other_columns
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Return each line's space-separated `words` in their original order, with the word count."""
    tokenized = lines.select("line_id", once(words(F.col("line"))).alias("tokens"))
    return tokenized.select(
        "line_id",
        F.array_join("tokens", " ").alias("words"),
        F.size("tokens").alias("n_words"),
    )


def top_words_with_share(lines: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the `k` most frequent words per corpus, with their `share` of its total word count."""
    # Store the corpus total under a null word. It ranks first, so the top-k filter always retains it.
    counts_with_totals = (
        count_words(lines, "corpus_id")
        .withColumn("word", F.explode(F.array("word", F.lit(None))))
        .groupBy("corpus_id", "word")
        .agg(F.sum("n").alias("n"))
    )
    share = F.col("n") / F.max("n").over(Window.partitionBy("corpus_id"))
    ranked = top_words(counts_with_totals, "corpus_id", k + 1)
    return ranked.withColumns({"rank": F.col("rank") - 1, "share": share}).where(
        "word IS NOT NULL"
    )


def top_words_by_language(documents: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the `k` most frequent words per language, with their term and document frequencies.

    Appending each document's distinct tokens to its token array yields both counts in one
    aggregation, whereas counting distinct IDs would shuffle a row for every word of every document.
    """
    tokenized = documents.select("lang", once(tokens(F.col("text"))).alias("tokens"))
    exploded = tokenized.select(
        "lang",
        F.size("tokens").alias("length"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "position", "word"
        ),
    )
    is_occurrence = F.col("position") < F.col("length")
    word_counts = (
        exploded.where(~is_stop_word("word"))
        .groupBy("lang", "word")
        .agg(
            F.count_if(is_occurrence).alias("n"),
            F.count_if(~is_occurrence).alias("n_docs"),
        )
    )
    return top_words(word_counts, "lang", k)


def rank_vocabulary(lines: DataFrame, output_path: str) -> DataFrame:
    """Rank all words by frequency and write them to `output_path`, one per line in rank order."""
    word_counts = count_words(lines).withColumn("rarity", -F.col("n"))
    ranked = (
        OrderedGroups.of(word_counts, [], ["rarity", "word"])
        .with_running_count("rank", F.lit(True))
        .rows()
    )
    write_lines(ranked.orderBy("rarity", "word"), "word", output_path)
    return ranked.select("rank", "word", "n")


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Count `words` and estimate `distinct_words` per corpus, plus a grand total row with a null `corpus_id`."""
    # Replace stop words with nulls instead of filtering them out, so a corpus with no words keeps its row.
    word = F.when(~is_stop_word("piece"), F.col("piece"))
    sketches = (
        lines.select("corpus_id", F.explode_outer(tokens(F.col("line"))).alias("piece"))
        .select("corpus_id", word.alias("word"))
        .groupBy("corpus_id")
        .agg(
            F.count("word").alias("words"),
            F.hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
    )
    grand_total = sketches.agg(
        F.lit(None), F.coalesce(F.sum("words"), F.lit(0)), F.hll_union_agg("sketch")
    )
    return sketches.union(grand_total).select(
        "corpus_id", "words", F.hll_sketch_estimate("sketch").alias("distinct_words")
    )
