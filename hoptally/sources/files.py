"""Parquet output and the overwrite behavior shared by all file writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites all partitions and writes `_SUCCESS`, regardless of session defaults."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to Parquet and read it back, so that downstream steps do not recompute it."""
    overwrite_writer(df, partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
