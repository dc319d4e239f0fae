"""The input tables of the training-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.sources.filesystem import hadoop_path
from hoptally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    filesystem, path = hadoop_path(spark, table_path(data_dir, name))
    return filesystem.exists(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which has at least the columns in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, name))
