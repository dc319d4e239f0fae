"""Ordered string concatenation within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _concat_in_order(order_by: Sequence[str], text: Column, separator: str) -> Column:
    items = F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))
    return F.array_join(items["text"], separator).alias("text")


def concat_segments(
    df: DataFrame,
    group_col: str,
    segment: Column,
    order_by: Sequence[str],
    text: Column,
    separator: str = ",",
) -> DataFrame:
    """Concatenate texts per group and segment, returning the group column plus `segment, text, items`.

    `segment` must split each group into consecutive ranges of `order_by`. This scales to groups of any
    size, because a hot key's segments are sorted and concatenated by different tasks.
    """
    return df.groupBy(group_col, segment.alias("segment")).agg(
        _concat_in_order(order_by, text, separator), F.count("*").alias("items")
    )


def merge_segments(
    segments: DataFrame, group_col: str, separator: str = ","
) -> DataFrame:
    """Concatenate segments into one row per group, with `text` and `items`. Spark limits a value to 2 GB."""
    return segments.groupBy(group_col).agg(
        _concat_in_order(["segment"], F.col("text"), separator),
        F.sum("items").alias("items"),
    )
