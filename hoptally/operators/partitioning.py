"""DataFrame size estimation and partition sizing helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.session import SHUFFLE_PARTITIONS, is_local
from hoptally.sources.scratch import materialize

# Approximate minimum size of the input splits that Spark creates for a scan.
_MIN_SPLIT_BYTES = 4 << 20


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost cannot be estimated from its input size."""
    conf_keys = (
        SHUFFLE_PARTITIONS,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    configured_counts = [int(spark.conf.get(key, None) or 0) for key in conf_keys]
    # A cluster still acquiring executors reports few cores, so use the shuffle partition count as a lower bound.
    min_tasks = 1 if is_local(spark) else int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(spark.sparkContext.defaultParallelism, min_tasks, *configured_counts)


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`. For materialized data, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small to produce one input split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_summary(summary: DataFrame, label: str) -> DataFrame:
    """Materialize a large table's summary, unless already broadcastable, so joins are planned with its actual size.

    Adaptive query execution would also determine that size, but only after shuffling the other side.
    """
    return summary if fits_broadcast(summary) else materialize(summary, label)
