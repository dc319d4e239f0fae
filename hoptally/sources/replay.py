"""Replay stored rows unchanged as file or streaming input, for backfills and reruns."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hoptally.operators.partitioning import estimated_bytes
from hoptally.sources.scratch import scratch_folder
from hoptally.sources.tables import SCHEMAS, load_table, table_path

REPLAY_BATCHES = 3
_MIN_FILE_BYTES = 1 << 20
_RESTORED_PART_PATTERN = "/restored=-([^/]*)/[^/]+$"


def files_per_batch(num_files: int, num_batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size that splits `num_files` files into about `num_batches` micro-batches."""
    return max(1, ceil(num_files / num_batches))


def stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, with the schema of input table `name`."""
    return stream_reader(spark, max_files).schema(SCHEMAS[name]).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a stored input table in about `num_batches` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into more
    files, so that each batch's parallelism scales with its size, up to the number of cores.
    """
    df = load_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    if (num_input_files := len(df.inputFiles())) >= num_batches:
        return stream_table(
            spark, folder, name, files_per_batch(num_input_files, num_batches)
        )
    max_files = min(
        spark.sparkContext.defaultParallelism,
        1 + estimated_bytes(df) // (num_batches * _MIN_FILE_BYTES),
    )
    folder = scratch_folder(spark, name)
    df.repartition(num_batches * max_files).write.parquet(folder)
    return stream_table(spark, folder, name, max_files=max_files)


def restore_files(lines_df: DataFrame, order: str | None = None) -> str:
    """Restore archived `file_name, line` rows to text files, sorted by `order` if given, and return their folder.

    Each file becomes a `restored=-<name>` folder of part files, so that large files are written in parallel.
    """
    folder = scratch_folder(lines_df.sparkSession, "files")
    keyed_df = lines_df.withColumn(
        "restored", F.concat(F.lit("-"), F.url_encode("file_name"))
    )
    # Without clustering by file name, every task would write a part of every file.
    clustered_df = (
        keyed_df.orderBy("restored", order)
        if order
        else keyed_df.hint("rebalance", "restored")
    )
    clustered_df.select("restored", "line").write.partitionBy("restored").text(
        folder, lineSep="\r\n"
    )
    return folder


def original_file_name(file_uri: Column) -> Column:
    """Extract the file name from `file_uri`, or the original name if it is a part of a restored file."""
    encoded_name = F.regexp_extract(file_uri, _RESTORED_PART_PATTERN, 1)
    basename = F.url_decode(
        F.replace(F.substring_index(file_uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    # A restored name is encoded three times: by `restore_files`, as a partition value and as part of a URI.
    return F.when(
        file_uri.rlike(_RESTORED_PART_PATTERN),
        F.url_decode(F.url_decode(F.url_decode(encoded_name))),
    ).otherwise(basename)
