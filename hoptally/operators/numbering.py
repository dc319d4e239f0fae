"""Consecutive row numbering for rows with a unique integer id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ids are grouped into blocks of 2**16, and blocks into runs of 2**24, which leaves 2**24 runs.
BLOCK_BITS, _RUN_BITS = 16, 24


def number_rows(
    df: DataFrame, group_cols: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the zero-based row number within each group, ordered by `id_col`.

    Equivalent to `row_number() - 1` over the group, without sending a whole group to one task. Rows
    are numbered within blocks of adjacent ids, and block offsets are computed recursively from the
    blocks' row counts. Because ids are unique within a group, every window partition has a bounded
    size for any distribution of 64-bit ids. The input rows are shuffled once.
    """
    with_counts = df.withColumn("_count", F.lit(1))
    return _count_preceding(
        with_counts, group_cols, id_col, output_col, (BLOCK_BITS, _RUN_BITS)
    ).select(*df.columns, output_col)


def add_block_offsets(
    blocks: DataFrame, group_cols: Sequence[str], block_col: str, output_col: str
) -> DataFrame:
    """Given one summary row per block of ids, add `output_col` with the total `_count` of the preceding blocks."""
    return _count_preceding(
        blocks, group_cols, block_col, output_col, (_RUN_BITS,)
    ).select(*blocks.columns, output_col)


def _count_preceding(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    output_col: str,
    level_bits: Sequence[int],
) -> DataFrame:
    """Add `output_col` with the exclusive prefix sum of `_count` within each group, ordered by `id_col`."""

    def sum_preceding(*partition_cols: str):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(id_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_count").over(window) - F.col("_count")

    if not level_bits:
        return df.withColumn(output_col, sum_preceding(*group_cols))

    block_col = f"_block_{len(level_bits)}"
    offset_col = f"_offset_{len(level_bits)}"
    with_blocks = df.withColumn(block_col, F.shiftright(id_col, level_bits[0]))
    totals = with_blocks.groupBy(*group_cols, block_col).agg(
        F.sum("_count").alias("_count")
    )
    offsets = _count_preceding(
        totals, group_cols, block_col, offset_col, level_bits[1:]
    ).select(*group_cols, block_col, offset_col)
    return with_blocks.join(offsets, [*group_cols, block_col]).withColumn(
        output_col, F.col(offset_col) + sum_preceding(*group_cols, block_col)
    )
