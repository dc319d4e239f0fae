"""Read and write text files while preserving line order."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary, task_count
from hoptally.sources.files import overwrite_writer
from hoptally.sources.scratch import materialize

InputUnit = Literal["file", "folder"]

# When selected directly from a file scan, these form a sort key that reproduces the stored row order.
FILE_POSITION_EXPRS = (
    "_metadata.file_path",
    "_metadata.file_block_start",
    "monotonically_increasing_id() AS read_no",
)


def write_lines(df: DataFrame, line_col: Column | str, folder: str) -> None:
    """Write one value per line. A sorted `df` keeps its order across the numbered part files."""
    overwrite_writer(df.select(line_col)).text(folder)


def write_lines_per_group(
    df: DataFrame, group_col: str, order_col: str, line_col: str, folder: str
) -> None:
    """Write one sorted file per group, under `<folder>/<group_col>=<value>`. Groups must be small."""
    # File creation dominates the cost, so set the partition count to keep this small output from being coalesced.
    sorted_df = df.repartition(
        task_count(df.sparkSession), group_col
    ).sortWithinPartitions(group_col, order_col)
    overwrite_writer(sorted_df.select(group_col, line_col), [group_col]).text(folder)


def read_numbered_lines(
    spark: SparkSession, path: str, per: InputUnit = "file"
) -> DataFrame:
    """Read the files under `path` as `input, line_no, line`, numbered consecutively from 0 within each input.

    An input, identified by its URI, is a file or a folder of files in name order. Only LF terminates a line.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return number_rows_in_file_order(lines_df, "line_no", per).withColumnRenamed(
        "value", "line"
    )


def number_rows_in_file_order(
    scan_df: DataFrame, index_col: str, per: InputUnit
) -> DataFrame:
    """Prepend two columns to a file scan: `input` and `index_col`, the consecutive row number within that input.

    Large files are still split, and no text is shuffled: a row's number is its index within its split plus
    the row counts of the preceding splits.
    """
    lines_df = scan_df.selectExpr(*FILE_POSITION_EXPRS, "*")
    # The generated IDs depend on how the scan is planned, so materialize them before using them twice.
    lines_df = materialize(lines_df, "lines")
    split_key = ["file_path", "file_block_start"]
    cumulative_window = Window.partitionBy("input").orderBy(*split_key)
    offsets_df = (
        lines_df.groupBy(*split_key)
        .agg(F.max("read_no").alias("last_read_no"), F.count("*").alias("size"))
        .withColumn(
            "input",
            (
                F.col("file_path")
                if per == "file"
                else F.regexp_replace("file_path", "/[^/]*$", "")
            ),
        )
        .select(
            *split_key,
            "input",
            (F.sum("size").over(cumulative_window) - 1 - F.col("last_read_no")).alias(
                "offset"
            ),
        )
    )
    joined_df = lookup_join(
        lines_df, materialize_summary(offsets_df, "splits"), split_key, "inner"
    )
    return joined_df.selectExpr(
        "input", f"read_no + offset AS {index_col}", *scan_df.columns
    )
