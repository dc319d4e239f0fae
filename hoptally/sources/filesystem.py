"""Path and folder utilities built on Hadoop's FileSystem API, to support any URI Spark can write to."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the JVM FileSystem and the fully qualified JVM Path for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative one against the warehouse directory."""
    return hadoop_path(spark, path)[1].toString()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its absolute path."""
    filesystem, folder = hadoop_path(spark, path)
    filesystem.mkdirs(folder)
    return folder.toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    return (
        [child.getPath().getName() for child in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def list_completed_write_ids(
    spark: SparkSession, folder: str, prefix: str
) -> list[int]:
    """Return, in ascending order, the IDs N for which `<folder>/<prefix>N` has a `_SUCCESS` marker."""
    filesystem, pattern = hadoop_path(spark, f"{folder}/{prefix}*/_SUCCESS")
    markers = filesystem.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().removeprefix(prefix))
        for marker in markers
    )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ValueError if any paths are equal or nested, since overwriting one would destroy the other."""
    for outer, inner in permutations([qualify_path(spark, path) for path in paths], 2):
        if f"{inner}/".startswith(f"{outer.rstrip('/')}/"):
            raise ValueError(f"{inner} must lie outside {outer}")


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under `folder` recursively, without listing them."""
    filesystem, path = hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getFileCount()
