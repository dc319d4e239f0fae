"""Word counts and daily rankings over a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptally.plans.words.counts import TOP_WORDS, count_words, top_words, explode_words
from hoptally.streaming.job import StreamJob
from hoptally.streaming.sinks import UpsertTable


def word_counts(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain each word's running count `n` and latest event time `last_seen`."""
    schema = "word STRING, n BIGINT, last_seen TIMESTAMP_NTZ"
    table = UpsertTable(lines.sparkSession, f"{folder}/counts", schema, ["word"])
    counts = (
        explode_words(lines, "written_at")
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.max("written_at").alias("last_seen"))
    )
    return StreamJob(counts, folder, table.upsert, table.read)


def daily_top_words(lines: DataFrame, folder: str, k: int = TOP_WORDS) -> StreamJob:
    """Maintain the `k` most frequent words per day, updating past days when late data arrives.

    Counts only increase, so the only candidates are a day's previous top `k` and the words updated
    in this batch. The rest of the day's vocabulary stays untouched in the state store.
    """
    schema = "day DATE, rank INT, word STRING, n BIGINT"
    table = UpsertTable(
        lines.sparkSession, f"{folder}/rankings", schema, ["day", "rank"]
    )
    dated_lines = lines.where("written_at IS NOT NULL").withColumn(
        "day", F.col("written_at").cast("date")
    )

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        previous_rankings = table.read(before=batch_id).selectExpr(
            "day", "word", "n", "false AS is_updated"
        )
        candidates = (
            previous_rankings.unionByName(
                batch_df.withColumn("is_updated", F.lit(True))
            )
            .groupBy("day", "word")
            .agg(F.max("n").alias("n"), F.max("is_updated").alias("is_updated"))
        )
        rankings = top_words(candidates, "day", k)
        rankings = rankings.withColumn(
            "is_updated", F.max("is_updated").over(Window.partitionBy("day"))
        )
        table.upsert(rankings.where("is_updated").drop("is_updated"), batch_id)

    return StreamJob(
        count_words(dated_lines, "day"), folder, update_rankings, table.read
    )
