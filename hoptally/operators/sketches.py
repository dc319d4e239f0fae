"""Approximate frequent values (heavy hitters) in a single pass with bounded memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The error of Spark's frequent-items sketch is less than this factor * total count / number of counters.
_ERROR_FACTOR = 3

# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 1000


def approx_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return the non-null values that make up at least `share` of `column`, each with a count `estimate`.

    For T total values, an estimate never undercounts and overcounts by less than `error` * T, so no
    value with fewer than (`share` - `error`) * T occurrences is reported. Each task keeps one fixed-size
    sketch, so neither memory use nor shuffle size grows with the column's cardinality.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must lie between 0 and half of share")
    num_counters = ceil(_ERROR_FACTOR / error)
    max_results = ceil(1 / (share - error))
    return (
        df.dropna(subset=[column])
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters}) AS sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (`{column}`, estimate)",
        )
        .where(F.col("estimate") / F.col("total") >= share)
        .drop("total")
    )
