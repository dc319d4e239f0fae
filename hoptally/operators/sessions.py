"""Sessionization: group each key's events into sessions using an inactivity timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("turns").alias("turns"),
    ]


def merge_sessions(spans_df: DataFrame, key: str, idle_seconds: int) -> DataFrame:
    """Merge `key, started_at, ended_at, turns` rows that are at most `idle_seconds` apart.

    A span is a single event or a previously computed session. Spans that start in the same tumbling
    window of `idle_seconds` always share a session, so they are pre-aggregated before the shuffle. This
    limits a hot key's window partition to one row per time bucket: 288 a day for a five-minute timeout.
    """
    time_buckets_df = spans_df.groupBy(
        key, F.window("started_at", f"{idle_seconds} seconds")
    ).agg(*_span_aggregates())
    ordered_window = Window.partitionBy(key).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        time_buckets_df.withColumn(
            "opens",
            F.col("started_at") > previous_end + F.lit(timedelta(seconds=idle_seconds)),
        )
        .withColumn("session", F.count_if("opens").over(ordered_window))
        .groupBy(key, "session")
        .agg(*_span_aggregates())
        .drop("session")
    )
