"""Top-k and latest-record selection per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptally.operators.partitioning import task_count


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    Spark turns the filter on the rank into a partial limit before the shuffle, so a skewed group
    shuffles at most `k` rows from each input partition. This optimization only applies up to a
    threshold; for a larger `k`, a salted first pass has the same effect.
    """

    def rank_and_limit(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates_df.withColumn("rank", rank).where(F.col("rank") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(task_count(spark)))
        )
    return rank_and_limit(df, *group_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)
